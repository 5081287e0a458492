"""Arrow text columns as numpy bytes, and polynomial hashes over them.

Everything here works on one Arrow batch inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, so that powers of it can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins (and the last ends).

    A null counts as an empty text.
    """
    texts = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most_bytes` of text, so that memory does not follow the row count.

    A longer text forms a batch of its own; texts are never cut.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def powers(count: int, base: int = BASE) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(max(count, 1), base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte string; any substring's hash then takes one subtraction.

    Equal substrings have equal hashes wherever they start. Different ones can agree with a chance of
    about 2**-64 a pair, so callers that must be exact compare the bytes of what agrees.
    """

    def __init__(self, data: np.ndarray):
        self.prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[: len(data)], out=self.prefixes[1:])
        self.undo = powers(len(data) + 1, BASE_INVERSE)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.prefixes[starts + lengths] - self.prefixes[starts]) * self.undo[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of `length` bytes, by its start."""
        count = max(len(self.prefixes) - length, 0)
        return (self.prefixes[length:] - self.prefixes[:count]) * self.undo[:count]

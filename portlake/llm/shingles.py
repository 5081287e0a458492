"""Word shingles of many texts at once, as weighted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from portlake.llm.arrays import PrefixHashes, mix, powers, utf8_bytes

#: ASCII letters in lower case; white space, control characters and punctuation end a word; all other bytes stay.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops in the bytes of all texts; `ends` is where each text begins (and the last ends)."""
    inside = _IN_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[ends[:-1][ends[:-1] < len(data)]] = False  # words don't run on into the next text
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[ends[1:-1][ends[1:-1] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word, the same in upper and lower case of ASCII letters."""
    return mix(PrefixHashes(_FOLD[data]).of(starts, stops - starts) + (stops - starts).astype(np.uint64))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, in order, and where each text's words begin (and the last end)."""
    data, ends = utf8_bytes(column)
    starts, stops = word_spans(data, ends)
    return span_hashes(data, starts, stops), np.searchsorted(starts, ends)


def shingle_weights(words: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of `width` words of each text: the text's index, the run's hash, its count.

    A text of fewer words has one run of all its words; a text without words has none. Sorted by
    text, then hash.
    """
    counts = np.diff(ends)
    factors = powers(width, 0xC2B2AE3D27D4EB4F)
    texts = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(ends[1:], counts) - np.arange(len(words))  # words from here to the text's end
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(width, len(words))):
        many = len(words) - i
        runs[:many] += np.where(left[:many] > i, words[i:] * factors[i], np.uint64(0))
    first = np.zeros(len(words), bool)
    first[ends[:-1][counts > 0]] = True
    whole = (left >= width) | (first & (left < width))
    texts, runs = texts[whole], mix(runs[whole])
    order = np.lexsort((runs, texts))
    texts, runs = texts[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (runs[1:] != runs[:-1])
    at = np.flatnonzero(new)
    return texts[at], runs[at], np.diff(np.append(at, len(runs)))

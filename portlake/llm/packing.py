"""Pack tokenised documents into training sequences without padding and without crossing documents.

Each document's token count is written as a sum of powers of two, at most the sequence capacity,
and the document is cut into pieces of these lengths, longest first. Pieces of one length form a bucket, from which
equal-length batches are drawn. A piece is a whole sequence: no attention runs across
documents and no token is padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.llm.arrays import slices

#: Splits a text into words before byte pairs are merged; part of the published vocabulary's format.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token that closes every document.
END_OF_DOCUMENT = 0
#: Sequence ids hold the bucket above this bit, so that a bucket is one range of ids.
BUCKET_SHIFT = 58


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or the next one free from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts, as the tokenizers library gives them for a byte-level BPE `tokenizer.json`, given as text.

    tiktoken yields the same ids at several times the speed, but knows no special tokens here and fails on
    about a million white-space characters in a row. The tokenizers library encodes such texts.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        found, as_byte = json.loads(tokenizer_json), _byte_of_character()
        self.special = [t["content"] for t in found["added_tokens"]]
        ranks = {}
        for token, rank in found["model"]["vocab"].items():
            if all(c in as_byte for c in token) and token not in self.special:
                ranks[bytes(as_byte[c] for c in token)] = rank
        self.fast = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_json = tokenizer_json

    @cached_property
    def complete(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> np.ndarray:
        if not any(token in text for token in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # too much white space in a row
                pass
        return np.array(self.complete.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def binary_lengths(tokens: int, capacity: int) -> list[int]:
    """`tokens` as a sum of powers of two of at most `capacity`, longest first."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(capacity.bit_length() - 1)) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Cut the tokens of each row of `docs` (doc_id, text) into sequences with power-of-two lengths.

    Returns one row for each piece: doc_id, start (the document's tokens before it), length, doc_tokens
    (with the closing token), bucket (log2 of the length), tokens (unsigned 32-bit little-endian ids),
    sequence_id and offset. A piece fills its sequence, so offset is 0. Sequence ids are unique;
    those of a bucket form one range.

    A null or empty text is one closing token. Rows with the same or a null doc_id are packed each
    on its own. Other columns are not read. `tokenizer_file` is read where the job starts, so
    executors need no copy. Memory holds a few MB of text and its tokens, or one document.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer.value)
        for batch in slices(batches, "text"):
            ids, rows, starts, lengths, totals = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if text:
                    ids.append(encoder.encode(text))
                ids.append(np.array([END_OF_DOCUMENT], np.uint32))
                total = 1 + (len(ids[-2]) if text else 0)
                start = 0
                for length in binary_lengths(total, capacity):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    start += length
            sizes = np.array(lengths, np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(sizes), pa.array(totals, pa.int64()), tokens],
                ["doc_id", "start", "length", "doc_tokens", "tokens"],
            )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
    ])
    bucket = F.log2("length").cast("int")
    return (
        docs.select("doc_id", "text")
        .mapInArrow(pieces, schema)
        .withColumn("bucket", bucket)
        .withColumn("sequence_id", F.shiftleft(F.col("bucket").cast("long"), BUCKET_SHIFT) + F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )

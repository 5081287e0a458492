"""Turn documents into fill-in-the-middle examples with piece tables.

A document is never copied while it is cut and rearranged. It becomes a list of pieces, each a stretch of one
of two buffers that never change: the document's text and the sentinels. Cutting splits a piece, an
arrangement permutes the pieces, the inverse permutation restores the document, and a digest reads
the pieces one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from portlake.llm.arrays import slices

#: Mark the prefix, the middle and the suffix in the output.
SENTINELS = (b"<P>", b"<M>", b"<S>")
#: For each form the order in which prefix (0), middle (1) and suffix (2) are written.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
TEXT, MARKS = 0, 1


class Piece(NamedTuple):
    buffer: int
    start: int
    length: int


class PieceTable:
    """Pieces over a text and the sentinels, both as UTF-8 bytes."""

    def __init__(self, text: bytes, pieces: Sequence[Piece] | None = None):
        self.buffers = (memoryview(text), memoryview(b"".join(SENTINELS)))
        self.pieces = [Piece(TEXT, 0, len(text))] if pieces is None else list(pieces)

    def cut(self, *places: int) -> PieceTable:
        """Split pieces of the text at these bytes, in ascending order; a part may be empty."""
        pieces, rest = self.pieces[:-1], self.pieces[-1]
        for place in places:
            pieces.append(Piece(rest.buffer, rest.start, place - rest.start))
            rest = Piece(rest.buffer, place, rest.start + rest.length - place)
        return PieceTable(self.buffers[TEXT], [*pieces, rest])

    def permuted(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers[TEXT], [self.pieces[i] for i in order])

    def marked(self, order: Sequence[int]) -> PieceTable:
        """A sentinel before each piece; `order` says which part each piece is."""
        starts = np.cumsum([0, *map(len, SENTINELS)]).tolist()
        marks = [Piece(MARKS, starts[part], len(SENTINELS[part])) for part in order]
        return PieceTable(self.buffers[TEXT], [p for pair in zip(marks, self.pieces, strict=True) for p in pair])

    def stretches(self) -> Iterator[memoryview]:
        for buffer, start, length in self.pieces:
            yield self.buffers[buffer][start : start + length]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch)
        return digest.hexdigest()

    def content(self) -> bytes:
        return b"".join(self.stretches())


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]


def arranged(text: str, numbers: Sequence[int], plain_percent: int, suffix_first_percent: int) -> tuple[str, int | None, int | None, PieceTable]:
    """The form of a text, the code points of its prefix and middle, and its pieces in output order."""
    data = text.encode()
    table = PieceTable(data)
    if not text or any(mark in data for mark in SENTINELS) or numbers[2] % 100 >= 100 - plain_percent:
        return "plain", None, None, table
    first, second = sorted(n % (len(text) + 1) for n in numbers[:2])
    prefix = len(text[:first].encode())
    form = "spm" if numbers[3] % 100 < suffix_first_percent else "psm"
    order = ARRANGEMENTS[form]
    return form, first, second - first, table.cut(prefix, prefix + len(text[first:second].encode())).permuted(order).marked(order)


def restored(output: bytes, form: str) -> PieceTable:
    """The document's pieces, in its own order, over the bytes of an output."""
    table = PieceTable(output)
    if form == "plain":
        return table
    order, marks, at = ARRANGEMENTS[form], [], 0
    for part in order:
        at = output.index(SENTINELS[part], at)
        marks.append(at)
        at += len(SENTINELS[part])
    ends = [*marks[1:], len(output)]
    parts = [Piece(TEXT, mark + len(SENTINELS[part]), end - mark - len(SENTINELS[part])) for part, mark, end in zip(order, marks, ends, strict=True)]
    return PieceTable(output, parts).permuted(np.argsort(order))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange each row of `docs` (doc_id, text) so that a model learns to fill in its middle.

    Two places drawn from the seed and doc_id cut the text into prefix, middle and suffix. Returns doc_id, n (code points),
    form, prefix_chars, middle_chars, pieces (what the output consists of, in bytes of the text or of the sentinels), output and
    output_sha256. Forms: psm writes prefix, suffix, middle; spm suffix, prefix, middle; plain is the text as it is, for
    `plain_percent` of the documents, empty and null texts and those that hold a sentinel.

    Rows with the same doc_id are cut at places drawn from the same numbers; a null doc_id is a value of its own. Other columns are not read.
    Memory holds a few MB of text, or one document.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                form, prefix, middle, table = arranged(text or "", draws(seed, doc_id), plain_percent, suffix_first_percent)
                pieces = [p._asdict() for p in table.pieces]
                rows.append((len(text or ""), form, prefix, middle, pieces, table.content(), table.sha256()))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[5] = columns[5].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    piece = pa.struct([("buffer", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(piece), pa.binary(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "pieces", "output", "output_sha256"]
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, "
        "pieces array<struct<buffer: int, start: long, length: long>>, output string, output_sha256 string"
    )
    return docs.select("doc_id", "text").mapInArrow(rearrange, schema)


def restore_documents(examples: DataFrame) -> DataFrame:
    """All rows and columns of `examples` (output, form), with the restored text and its restored_sha256. Columns of these names are replaced."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            tables = [restored(o.encode(), f) for o, f in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist(), strict=True)]
            texts = pa.array([t.content() for t in tables], pa.binary()).cast(pa.string())
            digests = pa.array([t.sha256() for t in tables], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, digests], [*batch.schema.names, "text", "restored_sha256"])

    examples = examples.drop("text", "restored_sha256")
    added = [T.StructField("text", T.StringType()), T.StructField("restored_sha256", T.StringType())]
    return examples.mapInArrow(rebuild, T.StructType([*examples.schema.fields, *added]))

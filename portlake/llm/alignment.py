"""Align the tokens of two vocabularies over a corpus, and count which ids stand for each other.

Both vocabularies cut the same bytes. Where a token of each ends at the same byte, the text is cut into groups;
all tokens of a group are linked. Most groups are one token of each side with the same bytes. An array made
once maps each id to the other side's id for these bytes, so such links are counted in vectors as long as
the vocabulary. Only the rest is shuffled as pairs of ids.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.arrays import slices
from portlake.llm.packing import TextEncoder
from portlake.plans.lake import shared_dir

#: Bytes of text encoded at a time; a longer text is encoded by itself.
BATCH_BYTES = 1 << 20


class PlainTextEncoder(TextEncoder):
    """Encodes the strings of special tokens like any other text."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.special = []
        self.complete.encode_special_tokens = True


class Vocabularies:
    """The byte-level vocabulary A and the piece vocabulary B, with the bytes of their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = PlainTextEncoder(tokenizer_json)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        size_a, size_b = self.encoder.complete.get_vocab_size(), self.pieces.get_piece_size()
        a = [self._bytes_of_a(i) for i in range(size_a)]
        b = [self._bytes_of_b(i) for i in range(size_b)]
        self.bytes_a, self.bytes_b = pa.array(a, pa.large_binary()), pa.array(b, pa.large_binary())
        self.lengths_a, self.lengths_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        # A single byte that is also a piece keeps the piece's id.
        ids = {content: i for i, content in sorted(enumerate(b), key=lambda x: self.pieces.is_byte(x[0]), reverse=True)}
        self.same = np.array([ids.get(content, -1) for content in a], np.int64)
        self.written = pa.array([f"{i}{end}" for size, ends in ((size_a, ",|"), (size_b, ",;")) for end in ends for i in range(size)], pa.large_string())

    def _bytes_of_a(self, i: int) -> bytes:
        try:
            return self.encoder.fast.decode_single_token_bytes(i)
        except KeyError:  # a special token, which no text gives
            return b""

    def _bytes_of_b(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.pieces.is_control(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        a = [self.encoder.encode(" " + text).astype(np.int64) for text in texts]
        return list(zip(a, (np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)), strict=True))


@lru_cache(maxsize=1)
def vocabularies(tokenizer_json: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(tokenizer_json, piece_model)


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The entries of `table` at `ids`, end to end, and where each begins (and the last ends)."""
    if not len(ids):
        return memoryview(b""), np.zeros(1, np.int64)
    _, starts, content = table.take(pa.array(ids)).buffers()
    starts = np.frombuffer(starts, np.int64, len(ids) + 1)
    return memoryview(content)[: starts[-1]], starts


def _counted(*keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of `keys`, sorted, with the sum of their `times`."""
    if not len(times):
        return *keys, times
    # One number for a row sorts several times faster than its columns.
    row = keys[0]
    for k in keys[1:]:
        row = row * (k.max() + 1) + k
    order = np.argsort(row)
    row = row[order]
    at = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    return *(k[order[at]] for k in keys), np.add.reduceat(times[order], at)


def _groups(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The group of each token that ends at `ends`: how many of these places before it are also among `others`."""
    marked = np.zeros(max(ends[-1], others[-1]) + 1 if len(ends) and len(others) else 1, bool)
    marked[others] = True
    shared = marked[ends]
    return np.cumsum(shared) - shared


class Aligned:
    """The groups of several texts, each with tokens (ids of A, ids of B) that cover the same bytes."""

    def __init__(self, vocabulary: Vocabularies, tokens: list[tuple[np.ndarray, np.ndarray]]):
        none = [np.zeros(0, np.int64)]
        self.vocabulary, self.texts = vocabulary, len(tokens)
        self.a, self.b = (np.concatenate([t[side] for t in tokens] or none) for side in (0, 1))
        self.n_a, self.n_b = (np.array([len(t[side]) for t in tokens], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(vocabulary.lengths_a[self.a]), np.cumsum(vocabulary.lengths_b[self.b])
        self.group_a, self.group_b = _groups(ends_a, ends_b), _groups(ends_b, ends_a)
        self.size_a, self.size_b = np.bincount(self.group_a), np.bincount(self.group_b)
        # Where each text's groups begin, and the last one's end: every text ends with a group.
        self.bounds = np.concatenate([[0], self.group_a[np.cumsum(self.n_a) - 1] + 1]) if tokens else np.zeros(1, np.int64)
        self.text_of_group = np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def links(self) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(self.size_a * self.size_b)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written like `a1,a2|b1;a3|b2,b3`."""
        before_a, before_b = (np.concatenate([[0], np.cumsum(s)]) for s in (self.size_a, self.size_b))
        order = np.empty(len(self.a) + len(self.b), np.int64)
        size_a, size_b = len(self.vocabulary.bytes_a), len(self.vocabulary.bytes_b)
        at_a, at_b = np.arange(len(self.a)), np.arange(len(self.b))
        order[at_a + before_b[self.group_a]] = self.a + size_a * (at_a == before_a[self.group_a + 1] - 1)
        order[at_b + before_a[self.group_b + 1]] = 2 * size_a + self.b + size_b * (at_b == before_b[self.group_b + 1] - 1)
        content, starts = _joined(self.vocabulary.written, order)
        ends = starts[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])].tolist()
        return [hashlib.sha256(content[s : e - 1]).hexdigest() for s, e in zip(ends, ends[1:])]

    def pairs(self) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """How often each text links each pair of ids: (text, a, times) for pairs with the same bytes, (text, a, b, times) for others."""
        single = (self.size_a == 1) & (self.size_b == 1)
        in_a, in_b = single[self.group_a], single[self.group_b]
        text, a, b = self.text_of_group[single], self.a[in_a], self.b[in_b]
        same = self.vocabulary.same[a] == b
        # A group's repeated tokens are counted before its sides are combined.
        group, more_a, times_a = _counted(self.group_a[~in_a], self.a[~in_a], times=np.ones((~in_a).sum(), np.int64))
        group_b, more_b, times_b = _counted(self.group_b[~in_b], self.b[~in_b], times=np.ones((~in_b).sum(), np.int64))
        first, last = np.searchsorted(group_b, group), np.searchsorted(group_b, group, "right")
        left = np.repeat(np.arange(len(group)), last - first)
        right = np.arange(len(left)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[left]
        texts = np.concatenate([text[~same], self.text_of_group[group[left]]])
        others_a, others_b = np.concatenate([a[~same], more_a[left]]), np.concatenate([b[~same], more_b[right]])
        times = np.concatenate([np.ones((~same).sum(), np.int64), times_a[left] * times_b[right]])
        equal = self.vocabulary.same[others_a] == others_b
        found = _counted(np.concatenate([text[same], texts[equal]]), np.concatenate([a[same], others_a[equal]]), times=np.concatenate([np.ones(same.sum(), np.int64), times[equal]]))
        return found, _counted(texts[~equal], others_a[~equal], others_b[~equal], times=times[~equal])


def _covers(vocabulary: Vocabularies, text: str, tokens: tuple[np.ndarray, np.ndarray]) -> bool:
    content = (" " + text).encode()
    return all(_joined(table, ids)[0].tobytes() == content for table, ids in zip((vocabulary.bytes_a, vocabulary.bytes_b), tokens, strict=True))


def _lists(texts: np.ndarray, count: int, *values: np.ndarray) -> list[pa.Array]:
    ends = pa.array(np.searchsorted(texts, np.arange(count + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """The aligned groups of each row of `docs` (doc_id, text), stored below the session's shared folder.

    Vocabulary A (`tokenizer_file`, a byte-level BPE) encodes a space and the text, vocabulary B (`piece_file`, a
    sentencepiece model) the text, to which it adds that space. Returns row (unique), doc_id, n_a, n_b, n_groups,
    n_links, groups_sha256, and the text's distinct links with their occurrences: same_a and same_times for pairs with equal
    bytes, other_a, other_b and other_times for the rest. A text has no tokens if it is null, empty, or changed by a
    vocabulary, for instance by its normalisation. Repeated rows count each on their own. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabularies(*files.value)
        for batch in slices(batches, "text", BATCH_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens = vocabulary.encode(texts)
            usable = np.array([bool(text) and _covers(vocabulary, text, t) for text, t in zip(texts, tokens, strict=True)])
            at = np.flatnonzero(usable)
            found = Aligned(vocabulary, [tokens[i] for i in at])
            counts = np.zeros((4, len(batch)), np.int64)
            counts[:, at] = found.n_a, found.n_b, np.diff(found.bounds), found.links()
            digests = np.full(len(batch), "", object)
            digests[at] = found.digests()
            same, others = found.pairs()
            columns = [*map(pa.array, counts), pa.array(digests, pa.string())]
            columns += _lists(at[same[0]], len(batch), same[1].astype(np.int32), same[2])
            columns += _lists(at[others[0]], len(batch), others[1].astype(np.int32), others[2].astype(np.int32), others[3])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same_a", "same_times", "other_a", "other_b", "other_times"]
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "same_a array<int>, same_times array<long>, other_a array<int>, other_b array<int>, other_times array<long>"
    )
    folder = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    docs.select("doc_id", "text").mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _same_counts(aligned: DataFrame) -> np.ndarray:
    """For each id of A how many texts link it to the id of B with its bytes; one sum for each task and id is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column("same_a").flatten().to_numpy(), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["a", "texts"])

    rows = aligned.select("same_a").mapInArrow(count, "a long, texts long").groupBy("a").agg(F.sum("texts").alias("texts")).toPandas()
    counts = np.zeros(int(rows["a"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["a"].to_numpy(np.int64)] = rows["texts"]
    return counts


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """In how many texts each pair of ids is linked: a vector over A for pairs with the same bytes, rows (a, b, texts, best) for others.

    `best` says whether no other pair of the same id of A is linked in more texts. Rows are stored in the checkpoint folder.
    """
    same = _same_counts(aligned)
    links = aligned.select(F.explode(F.arrays_zip("other_a", "other_b")).alias("p")).select("p.other_a", "p.other_b")
    others = links.groupBy(F.col("other_a").alias("a"), F.col("other_b").alias("b")).agg(F.count("*").alias("texts")).checkpoint()
    vector = aligned.sparkSession.createDataFrame([(int(a), int(same[a])) for a in np.flatnonzero(same)], "a int, texts long")
    highest = others.select("a", "texts").union(vector).groupBy("a").agg(F.max("texts").alias("highest"))
    return same, others.join(highest, "a").select("a", "b", "texts", (F.col("texts") == F.col("highest")).alias("best")).checkpoint()


def score_links(aligned: DataFrame) -> DataFrame:
    """All rows of `aligned` with n_best and count_sum.

    A pair's count is the number of texts that link it. count_sum adds the counts of all links of a text, and n_best is how
    many of its links have the highest count of their id of A, ties included.
    """
    same, others = link_counts(aligned)
    beaten = np.zeros(len(same), bool)
    # At most one row for each id of A.
    for row in others.groupBy("a").agg(F.max("texts").alias("texts")).toLocalIterator():
        if row.a < len(same):
            beaten[row.a] = row.texts > same[row.a]
    vectors = aligned.sparkSession.sparkContext.broadcast((same, ~beaten))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = vectors.value
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same_a", "same_times"))
            ends = np.concatenate([[0], np.cumsum(batch.column("same_a").value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(times * weight[ids])])[ends] for weight in (best, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(np.diff(s)) for s in sums)], ["row", "n_best", "count_sum"])

    links = aligned.select("row", F.explode(F.arrays_zip("other_a", "other_b", "other_times")).alias("p"))
    links = links.select("row", F.col("p.other_a").alias("a"), F.col("p.other_b").alias("b"), F.col("p.other_times").alias("times"))
    rest = links.join(others, ["a", "b"]).select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("texts")).alias("count_sum"))
    sums = aligned.select("row", "same_a", "same_times").mapInArrow(add, "row long, n_best long, count_sum long").union(rest)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row")

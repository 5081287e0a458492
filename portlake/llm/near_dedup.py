"""Group near-copies of documents: dart min-hash signatures, banded joining, exact confirmation.

Documents are near-copies when the weighted Jaccard similarity of their five-word shingles is 0.8 or more. Each
class is a connected component of such links.

Texts that share a band of their signatures are compared inside tasks, and only links that join two classes leave a task. First each text
meets the others of its fullest band. Then every band that still holds several classes is searched for links between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.llm.arrays import mix, slices
from portlake.llm.darts import signatures
from portlake.llm.shingles import shingle_weights, word_hashes
from portlake.operators.components import connected_components

#: With five coordinates in each of 25 bands, two texts with a similarity of 0.8 share a band in 99.995 % of cases.
BANDS, COORDINATES_PER_BAND = 25, 5
#: So many shingles are compared in one task at a time; a band with more is split.
GROUP_SHINGLES = 1 << 20


def _binary_rows(table: np.ndarray) -> pa.Array:
    width = table.shape[1] * table.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(table), [None, pa.py_buffer(np.ascontiguousarray(table))]).cast(pa.binary())


def _text_keys(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """128 bits for each text, from its words in their order; null for a text without words."""
    places = mix(np.arange(len(hashes), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64) + np.uint64(1))
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * np.uint64(odd) + places))]) for odd in (1, 3)]
    keys = _binary_rows(np.stack([s[ends[1:]] - s[ends[:-1]] for s in sums], axis=1))
    return pc.if_else(pa.array(np.diff(ends) == 0), pa.scalar(None, pa.binary()), keys)


def text_signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, text_hash, text_key (128 bits that texts with equal words share), size (shingles) and bands of each row of `docs` (doc_id, text).

    Words are runs of letters and digits, in ASCII lower case. Texts without words, null ones too,
    have no key.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            hashes, ends = word_hashes(batch.column("text"))
            texts, runs, counts = shingle_weights(hashes, ends, words)
            darts = signatures(texts, runs, counts, len(batch), BANDS * COORDINATES_PER_BAND)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(batch), BANDS)).copy()
            for i in range(COORDINATES_PER_BAND):
                bands = mix(bands * np.uint64(31) + darts[:, i::COORDINATES_PER_BAND])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
            sizes = pa.array(np.bincount(texts, counts, minlength=len(batch)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), _text_keys(hashes, ends), sizes, lists], names)

    names = ["doc_id", "text_hash", "text_key", "size", "bands"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, text_key binary, size long, bands array<long>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """text_key and the shingles of each row, as 32-bit hashes.

    A shingle that occurs n times gives n different hashes, so the plain Jaccard similarity of two sets is the weighted one
    of the texts.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            hashes, starts = word_hashes(batch.column("text"))
            texts, runs, counts = shingle_weights(hashes, starts, words)
            first = np.concatenate([[0], np.cumsum(counts)])
            nth = np.arange(first[-1]) - np.repeat(first[:-1], counts)
            values = (mix(np.repeat(runs, counts) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ends = np.searchsorted(np.repeat(texts, counts), np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([_text_keys(hashes, starts), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["text_key", "shingles"])

    return docs.select("text").mapInArrow(hashed, "text_key binary, shingles array<int>")


def joining_links(texts: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) of similar texts that join the classes of a group; no more than it has texts.

    `texts` has text_key, root (the class so far) and shingles. Texts outside the largest class are compared one by one with
    all texts of other classes, so all pairs of texts in different classes are covered.
    """
    texts = texts.combine_chunks()
    sizes = texts["shingles"].combine_chunks().value_lengths().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    known, shingles = np.unique(texts["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    classes = texts["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    waiting, inside, left, right = np.ones(len(texts), bool), np.zeros(len(known), bool), [], []
    while True:
        waiting &= classes != np.bincount(classes).argmax()
        if not waiting.any():
            return pa.table({"a": texts["text_key"].take(pa.array(left, pa.int64())), "b": texts["text_key"].take(pa.array(right, pa.int64()))})
        one = int(waiting.argmax())
        waiting[one] = False
        own = shingles[ends[one] : ends[one + 1]]
        inside[own] = True
        shared = np.add.reduceat(inside[shingles].astype(np.int64), ends[:-1])
        inside[own] = False
        alike = np.flatnonzero((classes != classes[one]) & (shared >= threshold * (sizes + sizes[one] - shared)))
        _, first = np.unique(classes[alike], return_index=True)
        for other in alike[first]:
            left.append(one)
            right.append(int(other))
            classes[classes == classes[other]] = classes[one]


def _links(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The joining links within each `place` of the texts in `placed` (place, text_key, root)."""
    groups = placed.join(sets, "text_key").select("place", "text_key", "root", "shingles").groupBy("place")
    return groups.applyInArrow(lambda texts: joining_links(texts, threshold), "a binary, b binary")


def _part(weight: str | Column, most: int) -> tuple[Column, Column]:
    """In how many parts a group of so many shingles is split, and in which one a text lies."""
    parts = F.greatest(F.ceil((F.col(weight) if isinstance(weight, str) else weight) / most), F.lit(1)).cast("int")
    return parts, F.pmod(F.xxhash64("text_key"), parts).cast("int")


def first_places(shared: DataFrame, most: int = GROUP_SHINGLES) -> DataFrame:
    """Each text with the others of its fullest band. Two texts of a band go to all its parts and so connect them."""
    fullest = shared.groupBy("text_key").agg(F.max(F.struct("texts", "band", "weight", "first", "last")).alias("b")).select("text_key", "b.*")
    parts, part = _part("weight", most)
    everywhere = (F.col("text_key") == F.col("first")) | (F.col("text_key") == F.col("last"))
    at = F.when(everywhere, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(part))
    return fullest.select("text_key", F.col("text_key").alias("root"), "band", F.explode(at).alias("part")).select(F.struct("band", "part").alias("place"), "text_key", "root")


def remaining_places(shared: DataFrame, classes: DataFrame, most: int = GROUP_SHINGLES) -> DataFrame:
    """The texts of all bands that hold several classes, placed so that any two of different classes meet.

    Each part of a band's largest class meets each part of the rest, and the parts of the rest meet each other.
    """
    rooted = shared.select("text_key", "size", "band").join(classes.select(F.col("node").alias("text_key"), "root"), "text_key", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "text_key")).checkpoint()
    weights = rooted.groupBy("band", "root").agg(F.sum("size").alias("weight"))
    bands = weights.groupBy("band").agg(F.max(F.struct("weight", "root")).alias("largest"), F.sum("weight").alias("total"), F.count("*").alias("classes"))
    # Joined on a hash, not on the grouping's column, so that Spark deals both sides anew and can split a frequent band.
    mixed = bands.filter("classes > 1").select(F.xxhash64("band").alias("at"), "largest", "total")
    held = rooted.withColumn("at", F.xxhash64("band")).join(mixed, "at")
    main_parts, main_part = _part(F.col("largest.weight"), most)
    rest_parts, rest_part = _part(F.col("total") - F.col("largest.weight"), most)
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    in_main = F.transform(F.sequence(F.lit(0), rest_parts - 1), lambda j: pair(main_part, j))
    with_main = F.transform(F.sequence(F.lit(0), main_parts - 1), lambda i: pair(i, rest_part))
    with_rest = F.transform(F.sequence(F.lit(0), rest_parts - 1), lambda k: pair(-1 - F.greatest(k, rest_part), F.least(k, rest_part)))
    in_rest = F.when(rest_parts > 1, F.concat(with_main, with_rest)).otherwise(with_main)
    parts = F.when(F.col("root") == F.col("largest.root"), in_main).otherwise(in_rest)
    return held.select("text_key", "root", "band", F.explode(parts).alias("part")).select(F.struct("band", "part.i", "part.j").alias("place"), "text_key", "root")


def near_copies(docs: DataFrame, threshold: float = 0.8, words: int = 5, most: int = GROUP_SHINGLES) -> DataFrame:
    """The near-copy class of each row of `docs` (doc_id, text).

    Returns doc_id, text_hash, class_id (the smallest doc_id of the class), class_size (rows) and kept, which is true for one text of the class: that
    of its smallest doc_id, null ones last. Texts with the same words are joined into one before anything is compared, so large
    groups of copies cost as much as one text. A text of fewer than `words` words is one shingle. Rows whose text is null, empty or
    without words are alone in their class. Repeated rows are alike in all columns. Other columns are not read.
    """
    signed = text_signatures(docs, words).checkpoint()
    texts = signed.filter("text_key is not null").groupBy("text_key").agg(F.first("size").alias("size"), F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    banded = texts.select("text_key", "size", "doc_id", F.explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(F.count("*").alias("texts"), F.sum("size").alias("weight"), F.min("text_key").alias("first"), F.max("text_key").alias("last"))
    bands = bands.filter("texts > 1").select(F.xxhash64("band").alias("at"), "texts", "weight", "first", "last")
    shared = banded.withColumn("at", F.xxhash64("band")).join(bands, "at").drop("at").checkpoint()
    # Only texts that share a band need shingles; they are made from the text again, which is less than keeping all.
    chosen = shared.select(F.col("doc_id").alias("_id")).distinct()
    chosen = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = shingle_sets(chosen, words).dropDuplicates(["text_key"]).checkpoint()
    links = _links(first_places(shared, most), sets, threshold).checkpoint()
    classes = connected_components(links)
    more = _links(remaining_places(shared, classes, most), sets, threshold)
    classes = connected_components(links.union(more))
    rooted = signed.select("doc_id", "text_hash", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "text_key")).select("doc_id", "text_hash", "root").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    summary = rooted.filter("root is not null").groupBy("root").agg(F.min(order).alias("best"), F.count("*").alias("class_size")).filter("class_size > 1")
    return rooted.join(summary, "root", "left").select(
        "doc_id",
        "text_hash",
        F.coalesce("best.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("best").isNull() | (F.col("best") == order)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near-copies: of each class the text that near_copies keeps, with all columns. Repeated rows are kept or dropped together."""
    dropped = near_copies(docs).filter("not kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(dropped, same, "left_anti")

"""Remove passages that repeat earlier text, byte by byte, wherever they stand.

A suffix of a document is a repeat if its first `length` bytes also start earlier in the corpus. Sorting all suffixes would
move every byte many times over the network, so suffixes meet by an anchor: the smallest hash of the
short substrings in their first bytes. Equal beginnings have the same anchor. Runs of suffixes with one anchor travel as one row.
In a task, suffixes are sorted by polynomial prefix hashes, which compare any two substrings in one
step, and what these hashes call equal is confirmed by its bytes. Runs that agree in two 64-bit hashes, of the anchor and of all
their bytes, count as equal without that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.llm.arrays import PrefixHashes, mix, slices, utf8_bytes

#: Anchors are hashes of so many bytes.
SEED = 32
_LAST = 2**63 - 1
#: A document's offsets leave this many bits below the number of its copy.
_COPY_SHIFT = 40


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    lowest, reach = values, 1
    while reach * 2 <= width:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    rest = width - reach
    return np.minimum(lowest[:-rest], lowest[rest:]) if rest else lowest


def anchored_runs(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same anchor.

    Returns for each run the text's index, the anchor's hash, a hash of all bytes of the run's beginnings, the first suffix's
    offset in its text and the number of suffixes.
    """
    data, ends = utf8_bytes(column)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = PrefixHashes(data)
    seeds = mix(hashes.windows(SEED))
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    anchors = (_lowest(ranked, length - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(ends))[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= ends[1:][text]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(anchors)))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    texts = text[starts]
    context = mix(hashes.of(starts, counts + length - 1) + counts.astype(np.uint64))
    return texts, seeds[anchors[starts]].view(np.int64), context.view(np.int64), starts - ends[texts], counts


def _sort_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, context and position: whole repeats, and runs whose anchor has several contexts."""
    names = ["anchor", "doc", "place", "whole"]
    before, waiting, sure = None, None, False
    for batch in batches:
        anchor, context, doc, place = (batch.column(i).to_numpy() for i in range(4))
        if not len(anchor):
            continue
        same = np.zeros(len(anchor), bool)
        same[1:] = (anchor[1:] == anchor[:-1]) & (context[1:] == context[:-1])
        same[0] = (anchor[0], context[0]) == before
        before = (anchor[-1], context[-1])
        first = np.stack([anchor, doc, place])[:, ~same]
        if waiting is not None:
            first = np.concatenate([waiting, first], axis=1)
        twin = first[0, 1:] == first[0, :-1]
        mixed = np.concatenate([[sure], twin]) | np.concatenate([twin, [False]])
        waiting, sure = first[:, -1:], bool(mixed[-1])
        out = first[:, :-1][:, mixed[:-1]]
        rows = [np.concatenate([x[same], y]) for x, y in zip((anchor, doc, place), out, strict=True)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(np.arange(len(rows[0])) < same.sum())], names)
    if sure:
        yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in waiting), pa.array([False])], names)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes begin with the `length` bytes of an earlier one of their group. They come in the order of the corpus."""
    hashes = PrefixHashes(data).of(starts, length)
    order = np.lexsort((hashes, group))  # stable: equal suffixes stay in the order of the corpus
    new = np.ones(len(order), bool)
    new[1:] = (group[order[1:]] != group[order[:-1]]) | (hashes[order[1:]] != hashes[order[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later, first = order[~new], first[~new]
    views = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else data
    repeated = np.zeros(len(starts), bool)
    for at in range(0, len(later), 1 << 14):
        a, b = later[at : at + (1 << 14)], first[at : at + (1 << 14)]
        equal = (views[starts[a]] == views[starts[b]]).all(axis=1)
        repeated[a[equal]] = True
        for i in np.flatnonzero(~equal):  # a collision: look for the same bytes among all that share the hash
            alike = np.flatnonzero((hashes == hashes[a[i]]) & (group == group[a[i]]) & (np.arange(len(starts)) < a[i]))
            repeated[a[i]] = any((views[starts[j]] == views[starts[a[i]]]).all() for j in alike)
    return repeated


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """The passages of each row of `docs` (doc_id, text) that repeat earlier text, and what is left.

    A byte of the UTF-8 text repeats if it lies in `length` bytes that also start earlier: in a
    row with a smaller doc_id, or before in the same text. Repeats may overlap, never cross documents, and are found on the input, not on what is left of it.
    Returns doc_id, n_bytes, spans (start and end of the removed parts, in bytes) and kept (the other bytes).

    A null text is empty. Rows with a null doc_id come last; rows with the same doc_id follow each other in a
    fixed order. Other columns are not read. `length` lies between 33 and 287.
    """
    if not SEED < length < SEED + 256:
        raise ValueError(f"length must lie between {SEED} and {SEED + 256}")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), "text")
    copy = F.lit(0)
    if not texts.groupBy("doc").count().filter("count > 1").isEmpty():
        copy = F.row_number().over(Window.partitionBy("doc").orderBy(F.xxhash64("text"))) - 1
    texts = texts.repartition("doc").withColumn("copy", F.shiftleft(copy.cast("long"), _COPY_SHIFT))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            text, anchor, context, start, count = anchored_runs(batch.column("text"), length)
            place = ((batch.column("copy").to_numpy()[text] + start) << 8) + count - 1 if len(text) else text
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(context), pa.array(batch.column("doc").to_numpy()[text]), pa.array(place)], ["anchor", "context", "doc", "place"])

    def bytes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            data, ends = utf8_bytes(batch.column("text"))
            marks = batch.column("marks")
            text = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(marks).to_numpy())
            anchor, place = (x.to_numpy() for x in marks.flatten().flatten())
            own = place >> (8 + _COPY_SHIFT) == batch.column("copy").to_numpy()[text] >> _COPY_SHIFT
            text, anchor, place = text[own], anchor[own], place[own]
            start = ends[text] + ((place >> 8) & ((1 << _COPY_SHIFT) - 1))
            sizes = (place & 255) + length
            stops = np.concatenate([[0], np.cumsum(sizes)])
            picked = data[np.repeat(start - stops[:-1], sizes) + np.arange(stops[-1])]
            found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(picked)])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(batch.column("doc").to_numpy()[text]), pa.array(place), found], ["anchor", "doc", "place", "bytes"])

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            column = rows["bytes"].chunk(0)
            stops = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
            data = np.frombuffer(column.buffers()[2], np.uint8)[stops[0] : stops[-1]]
            place, counts = rows["place"].to_numpy(), np.diff(stops) - length + 1
            run = np.repeat(np.arange(len(place)), counts)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            hit = repeated_suffixes(data, stops[run] - stops[0] + nth, rows["anchor"].to_numpy()[run], length)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
            first, last = edge[::2], edge[1::2] - 1  # a stretch may run over several rows of one or more documents
            cuts = np.flatnonzero(np.diff(run) != 0) + 1
            inner = cuts[hit[cuts - 1] & hit[cuts]]
            first, last = np.sort(np.concatenate([first, inner])), np.sort(np.concatenate([last, inner - 1]))
            at = run[first]
            return pa.RecordBatch.from_arrays([pa.array(rows["doc"].to_numpy()[at]), pa.array((((place[at] >> 8) + nth[first]) << 8) + nth[last] - nth[first])], ["doc", "place"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            anchor = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchor[0]):
                if ready := [*held, batch.slice(0, cut)]:
                    yield found(pa.Table.from_batches(ready))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield found(pa.Table.from_batches(held))

    def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, kept, sizes = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("text", "places", "copy"))
            for text, places, copy in zip(*columns, strict=True):
                data, merged = (text or "").encode(), []
                own = np.sort(np.array([p for p in places or () if p >> (8 + _COPY_SHIFT) == copy >> _COPY_SHIFT], np.int64))
                starts = ((own >> 8) & ((1 << _COPY_SHIFT) - 1)).tolist()
                for start, end in zip(starts, (np.array(starts, np.int64) + (own & 255) + length).tolist(), strict=True):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                spans.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    anchored = texts.select("doc", "copy", "text").mapInArrow(runs, "anchor long, context long, doc long, place long")
    sorted_runs = anchored.repartition("anchor").sortWithinPartitions("anchor", "context", "doc", "place")
    marks = sorted_runs.mapInArrow(_sort_repeats, "anchor long, doc long, place long, whole boolean")
    by_doc = marks.groupBy("doc").agg(
        F.collect_list(F.when(F.col("whole"), F.col("place"))).alias("places"),
        F.collect_list(F.when(~F.col("whole"), F.struct("anchor", "place"))).alias("marks"),
    ).checkpoint()
    contexts = texts.select("doc", "copy", "text").join(by_doc.select("doc", "marks").filter(F.size("marks") > 0), "doc").select("doc", "copy", "text", "marks")
    contexts = contexts.mapInArrow(bytes_of_runs, "anchor long, doc long, place long, bytes binary").repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
    more = contexts.mapInArrow(resolved, "doc long, place long").groupBy("doc").agg(F.collect_list("place").alias("more"))
    places = F.concat(F.coalesce("places", F.array().cast("array<long>")), F.coalesce("more", F.array().cast("array<long>")))
    marked = texts.join(by_doc.select("doc", "places"), "doc", "left").join(more, "doc", "left").select("doc_id", "copy", "text", places.alias("places"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(without_repeats, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")

"""Find personal data, and the words that give it away even when it is masked.

Patterns find e-mail and IP addresses, payment cards and phone numbers: the protected entities. A name or customer number beside them
has no pattern, but the corpus shows what it reveals: where a word occurs, does the entity too? The
information that a word gives about an entity (their pointwise mutual information) is compared with all that there is to know
about it (its information content). Words that disclose much of an entity are cut to their first letter,
and those that disclose nearly all are removed, wherever the text holds that entity.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.llm.arrays import mix, slices, utf8_bytes
from portlake.llm.shingles import span_hashes, word_hashes, word_spans
from portlake.plans.lake import shared_dir

KINDS = ("email", "ip", "card", "phone", "term")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits: the one before takes the whole run.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Extends each domain to the left, so that a long run without an @ is never searched."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > last and text[start - 1] in _BEFORE_AT:
                start -= 1
            if start < at:
                yield start, domain.end()
                last = domain.end()
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def protected_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data that a pattern finds, in code points, by kind and start."""
    found = [(0, *span) for span in _emails(text)]
    for m in _ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split(".")):
            found.append((1, *m.span()))
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = _DIGITS.sub("", m.group())
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word and where it starts and ends, in code points."""
    data, ends = utf8_bytes(pa.array([text]))
    starts, stops = word_spans(data, ends)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return span_hashes(data, starts, stops).view(np.int64), points[starts], points[stops]


def _entity(kind: int, value: str) -> int:
    value = value.lower() if kind == 0 else _DIGITS.sub("." if kind == 1 else "", value)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little", signed=True)


def _contexts(text: str, spans: list[tuple[int, int, int]], reach: int) -> tuple[list[dict], list[dict]]:
    """For each protected span of a text the `reach` words on either side, and all words outside the spans.

    A context is named by the lowest hash of its word pairs, which a copy mostly keeps when some of its words are edited.
    """
    terms, starts, ends = _words(text)
    free = np.ones(len(terms), bool)
    for _, start, end in spans:
        free[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = False
    terms, starts, ends = terms[free], starts[free], ends[free]
    near = []
    for kind, start, end in spans:
        at = np.searchsorted(starts, start)
        around = terms[max(at - reach, 0) : at + reach]
        pairs = mix(around[:-1].view(np.uint64) * np.uint64(3) + around[1:].view(np.uint64)).view(np.int64)
        near.append({"entity": _entity(kind, text[start:end]), "context": int(pairs.min()) if len(pairs) else 0, "terms": np.unique(around)})
    return near, [{"term": t, "start": s, "end": e} for t, s, e in zip(terms.tolist(), starts.tolist(), ends.tolist(), strict=True)]


def scan_protected(docs: DataFrame, reach: int = 10) -> DataFrame:
    """The protected spans of each row of `docs` (doc_id, text), stored below the session's shared folder.

    Returns row (unique), doc_id, text_key (a hash of the text), spans (kind, start, end), near (entity, context and the terms around it) and words (term, start, end).
    Only texts with protected spans have words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, near, words = [], [], []
            for text in batch.column("text").to_pylist():
                found = protected_spans(text or "")
                around, free = _contexts(text, found, reach) if found else ([], [])
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                near.append(around)
                words.append(free)
            columns = [pa.array(v, kind) for v, kind in ((spans, span), (near, context), (words, word))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], ["doc_id", "text_key", "spans", "near", "words"])

    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    context = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("terms", pa.list_(pa.int64()))]))
    word = pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, spans array<struct<kind: int, start: long, end: long>>, "
        "near array<struct<entity: long, context: long, terms: array<long>>>, words array<struct<term: long, start: long, end: long>>"
    )
    folder = f"{shared_dir(docs.sparkSession)}/protected-{uuid.uuid4().hex}"
    docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def text_terms(docs: DataFrame) -> DataFrame:
    """One row for each text and distinct word in it: the word's hash, as `term`."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, ends = word_hashes(batch.column("text"))
            texts = np.repeat(np.arange(len(batch)), np.diff(ends))
            order = np.lexsort((hashes, texts))
            hashes, texts = hashes[order], texts[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], ["term"])

    return docs.select("text").mapInArrow(distinct, "term long")


def disclosing_terms(docs: DataFrame, scanned: DataFrame, least: float = 0.7, contexts: int = 5) -> DataFrame:
    """Which terms disclose which entities: columns entity, term and disclosure, from `least` to 1.

    With N texts, disclosure is log(N * both / (with_term * with_entity)) / log(N / with_entity): the share of the entity's information
    content that the term gives away. `both` counts the texts where the term stands near the entity, the others count all
    texts. A pair proves nothing where one context makes up more than 1 in `contexts` of its texts, as copies of a passage do.
    """
    near = scanned.select("row", F.explode("near").alias("n")).select("row", "n.*")
    once = near.select("row", "entity", "context", F.explode("terms").alias("term")).groupBy("row", "entity", "term").agg(F.min("context").alias("context"))
    pairs = once.groupBy("entity", "term", "context").count().groupBy("entity", "term").agg(F.sum("count").alias("both"), F.max("count").alias("most"))
    pairs = pairs.filter(F.col("both") >= contexts * F.col("most")).drop("most").checkpoint()
    entities = near.groupBy("entity").agg(F.countDistinct("row").alias("with_entity"))
    terms = text_terms(docs).groupBy("term").agg(F.count("*").alias("with_term"))
    total = F.lit(float(scanned.count()))
    known = F.log(total / F.col("with_entity"))
    disclosure = F.log(total * F.col("both") / F.col("with_term") / F.col("with_entity")) / F.when(known > 0, known)
    found = pairs.join(entities, "entity").join(terms, "term").select("entity", "term", disclosure.alias("disclosure"))
    return found.filter(F.col("disclosure") >= least).checkpoint()


def find_personal_data(docs: DataFrame, reach: int = 10, generalise: float = 0.7, remove: float = 0.9, contexts: int = 5) -> DataFrame:
    """The personal data in each row of `docs` (doc_id, text): doc_id, text_key and spans, an array of (kind, start, end, action).

    Spans are sorted by kind (see KINDS) and start; places are code points, the end exclusive. Patterned data has the action `label`. Terms that
    disclose at least `generalise` of an entity in the same text have `initial`, from `remove` on `remove`. Null and empty texts have no
    spans; repeated rows get the same ones. Other columns are not read.
    """
    scanned = scan_protected(docs, reach)
    disclosed = disclosing_terms(docs, scanned, generalise, contexts)
    held = scanned.filter(F.size("near") > 0)
    entities = held.select("row", F.explode(F.array_distinct(F.transform("near", lambda n: n["entity"]))).alias("entity"))
    masked = entities.join(disclosed, "entity").groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))
    words = held.select("row", F.explode("words").alias("w")).select("row", "w.*")
    action = F.when(F.col("disclosure") >= remove, "remove").otherwise("initial")
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end", action.alias("action"))
    terms = words.join(masked, ["row", "term"]).groupBy("row").agg(F.sort_array(F.collect_list(term)).alias("terms"))
    labelled = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit("label").alias("action")))
    every = F.when(F.col("terms").isNull(), labelled).otherwise(F.concat(labelled, "terms"))
    named = F.transform(every, lambda s: F.struct(F.array(*map(F.lit, KINDS))[s["kind"]].alias("kind"), s["start"], s["end"], s["action"]))
    return scanned.select("row", "doc_id", "text_key", "spans").join(terms, "row", "left").select("doc_id", "text_key", named.alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(text: str, spans: list[dict]) -> str:
    """The text with patterned data replaced by its kind, like `<email>`, and terms cut to their first letter or removed."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= last:
            kept = {"label": f"<{span['kind']}>", "initial": f"{text[span['start']]}.", "remove": ""}[span["action"]]
            parts += [text[last : span["start"]], kept]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])


def sanitise_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All rows and columns of `docs`, their texts without the personal data `found` in them by find_personal_data.

    Null texts stay null. Texts are shuffled only where `found` is too large to broadcast.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True)
            texts = pa.array([sanitised(text, spans) if spans else text for text, spans in rows], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts).select(columns)

    columns = docs.columns
    held = found.filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    held = held.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    same = (F.xxhash64("text") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])
    return docs.join(held, same, "left").drop("_id", "_key").mapInArrow(rewrite, schema)

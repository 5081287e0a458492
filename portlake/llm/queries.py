"""The corpus operators over a folder of tables, one function (spark, tables_dir) each.

A folder holds `documents` (doc_id, text, lang, source, n_chars) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.llm import (
    alignment,
    exact_dedup,
    fill_middle,
    html_text,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    privacy,
    quality,
    substring_dedup,
    url_rules,
)
from portlake.plans.lake import landed_table

#: Which hosts and paths the crawl may use; the longest rule wins.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(landed_table(tables_dir, "documents"))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(landed_table(tables_dir, "pages"))


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file(folder: str | None = None) -> str:
    """The sentencepiece vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens: where each piece comes from and a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), tokenizer_file(), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, tables_dir)
    model = language.fit_language_model(docs.filter(~language.held_out()))
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice quoted in a document."""
    return licenses.license_notices(_documents(spark, tables_dir))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-copies of every document."""
    return near_dedup.near_copies(_documents(spark, tables_dir), threshold=0.8, words=5).drop("text_hash")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, of those equal but for white space."""
    copies = exact_dedup.exact_copies(_documents(spark, tables_dir))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_pages(spark, tables_dir).select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    found = substring_dedup.repeated_passages(_documents(spark, tables_dir), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with sources weighted 5, 2, 1 in turn."""
    mix = mixing.mix_sources(_documents(spark, tables_dir), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_main_text(_pages(spark, tables_dir).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe each document's quality, and whether it is kept."""
    docs = _documents(spark, tables_dir)
    judged = quality.judge_quality(docs.select("doc_id", "text"), quality.language_references(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document, and how common its links are in the corpus."""
    aligned = alignment.align_tokens(_documents(spark, tables_dir), tokenizer_file(), piece_file())
    return alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts of each pattern, a digest of their places, and all spans."""
    found = privacy.find_personal_data(_documents(spark, tables_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    patterned = privacy.written_spans(F.filter("spans", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *counts[:4], F.sha2(patterned, 256).alias("base_sha256"), privacy.written_spans(F.col("spans")).alias("spans"), counts[4])


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it is cut, and digests of the output and of the text restored from it."""
    examples = fill_middle.restore_documents(fill_middle.fill_in_middle(_documents(spark, tables_dir)))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")

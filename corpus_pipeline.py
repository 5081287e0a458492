"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its stored result is the next one's docs. All but the
last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.llm import exact_dedup, language, mixing, near_dedup, packing
from portlake.llm.queries import tokenizer_file
from portlake.plans.lake import landed_table, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language; those without a letter go."""
    model = language.fit_language_model(docs.filter(~language.held_out()))
    texts = language.identify_language(docs, model)
    return texts.filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns) if model else docs


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-copies."""
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the mix: some not at all, some repeated, a few cut where their source's share ends."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of token ids whose lengths are powers of two."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's `documents`. Stage results are stored below the session's shared folder."""
    docs = spark.read.parquet(landed_table(tables_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

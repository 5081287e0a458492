"""End-to-end runs: landed archives to stored facts and their database copies, and the refresh.

``run_berthing``  expand archives, read the berthing and times files, build, store, load
``run_cargo``     expand archives, read cargo and item files, join the stored berthing fact, store, load
``run_full``      both, expanding the archives once
``refresh_facts`` rebuild both facts from landed feed tables and replace every stored copy

Stored facts are replaced, never appended, so a rerun or a restart after a failure gives what a
first run gives. The database copy is optional: without a :class:`JdbcTarget` the load is skipped.
The run-level ``append`` of the loads mirrors how the facts were historically exported; the
refresh replaces the database tables instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.operators import facts as fact_ops
from portlake.plans.lake import Lake
from portlake.plans.sinks import scan_parquet, scan_parquet_partitioned, sink_jdbc, sink_parquet, sink_parquet_partitioned
from portlake.schemas import (
    BERTHING_FACT_TABLE,
    BERTHING_TIMES,
    BERTHINGS,
    CARGO,
    CARGO_FACT_TABLE,
    CONTAINER_ITEMS,
    PERIOD_COLUMNS,
    berthing_fact_schema,
    cargo_fact_schema,
)
from portlake.sources import archives, feeds, tables


@dataclass(frozen=True)
class JdbcTarget:
    """Where the facts are loaded: a JDBC URL, connection properties and the two table names."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    berthing_table: str = BERTHING_FACT_TABLE
    cargo_table: str = CARGO_FACT_TABLE
    batch_size: int = 10_000
    num_partitions: int | None = None

    def load(self, df: DataFrame, table: str, mode: str) -> None:
        sink_jdbc(df, self.url, table, self.properties, mode=mode, batch_size=self.batch_size,
                  num_partitions=self.num_partitions)


def expand_archives(spark: SparkSession, listing: DataFrame, lake: Lake) -> DataFrame:
    """Expand accepted archives into the lake's raw zone; returns the stored member statuses."""
    return archives.archive_extract(spark, listing, lake.raw_unzipped, lake.zone("raw", "manifest"))


def read_expanded_feed(spark: SparkSession, members: DataFrame, lake: Lake, feed) -> DataFrame:
    """Typed rows of one feed from the expanded files."""
    return tables.type_feed(feeds.read_feed(spark, members, lake.raw_unzipped, feed), feed)


def store_berthing_fact(spark: SparkSession, fact: DataFrame, lake: Lake) -> DataFrame:
    sink_parquet(fact, lake.berthing_fact)
    return scan_parquet(spark, lake.berthing_fact, berthing_fact_schema())


def store_cargo_fact(spark: SparkSession, fact: DataFrame, lake: Lake) -> DataFrame:
    sink_parquet_partitioned(fact, lake.cargo_fact, PERIOD_COLUMNS)
    return scan_parquet_partitioned(spark, lake.cargo_fact, cargo_fact_schema())


def listing_mark(listing: DataFrame) -> str:
    """Stands for the archives of a listing: their number and a sum of hashes of path, size and time."""
    known = [c for c in ("path", "length", "modification_time") if c in listing.columns]
    row = listing.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*known).cast("decimal(38,0)"))).first()
    return f"{row[0]} {row[1]}"


def _set_mark(spark: SparkSession, lake: Lake, mark: str) -> None:
    spark.createDataFrame([(mark,)], "mark string").coalesce(1).write.mode("overwrite").parquet(f"{lake.berthing_fact}-inputs")


def stored_berthing_fact(spark: SparkSession, lake: Lake, mark: str) -> DataFrame | None:
    """The stored berthing fact, if it was written to the end and from the archives that ``mark`` stands for."""
    try:
        marks = spark.read.schema("mark string").parquet(f"{lake.berthing_fact}-inputs").collect()
    except AnalysisException:
        return None
    return scan_parquet(spark, lake.berthing_fact, berthing_fact_schema()) if [r.mark for r in marks] == [mark] else None


def _berthing_from(spark: SparkSession, members: DataFrame, lake: Lake, jdbc: JdbcTarget | None, mark: str) -> DataFrame:
    fact = fact_ops.berthing_fact(
        read_expanded_feed(spark, members, lake, BERTHINGS),
        read_expanded_feed(spark, members, lake, BERTHING_TIMES),
    )
    _set_mark(spark, lake, "")  # a write that stops midway leaves no valid mark
    stored = store_berthing_fact(spark, fact, lake)
    _set_mark(spark, lake, mark)
    if jdbc is not None:
        jdbc.load(stored, jdbc.berthing_table, "append")
    return stored


def _cargo_from(spark: SparkSession, members: DataFrame, lake: Lake, berthing: DataFrame,
                jdbc: JdbcTarget | None) -> DataFrame:
    fact = fact_ops.cargo_fact(
        read_expanded_feed(spark, members, lake, CARGO),
        berthing,
        read_expanded_feed(spark, members, lake, CONTAINER_ITEMS),
    )
    stored = store_cargo_fact(spark, fact, lake)
    if jdbc is not None:
        jdbc.load(stored, jdbc.cargo_table, "append")
    return stored


def run_berthing(spark: SparkSession, listing: DataFrame, lake: Lake, jdbc: JdbcTarget | None = None) -> DataFrame:
    """Archives to the stored berthing fact (and its database copy); returns the stored fact."""
    return _berthing_from(spark, expand_archives(spark, listing, lake), lake, jdbc, listing_mark(listing))


def run_cargo(spark: SparkSession, listing: DataFrame, lake: Lake, jdbc: JdbcTarget | None = None) -> DataFrame:
    """Archives to the stored cargo fact, joined to the berthing fact stored by the berthing run.

    The stored berthing fact is read back, not rebuilt; when the lake has none that is complete and from the same
    archives, the berthing run goes first.
    """
    members, mark = expand_archives(spark, listing, lake), listing_mark(listing)
    berthing = stored_berthing_fact(spark, lake, mark)
    if berthing is None:
        berthing = _berthing_from(spark, members, lake, jdbc, mark)
    return _cargo_from(spark, members, lake, berthing, jdbc)


def fact_counts(berthing: DataFrame, cargo: DataFrame, count_name: str) -> DataFrame:
    """One row per fact: its table name and row count."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy().agg(F.count(F.lit(1)).alias(count_name)).select(
            F.lit(name).alias("table_name"), count_name)

    return one(berthing, BERTHING_FACT_TABLE).unionByName(one(cargo, CARGO_FACT_TABLE))


def run_full(spark: SparkSession, listing: DataFrame, lake: Lake, jdbc: JdbcTarget | None = None) -> DataFrame:
    """Both facts from one expansion of the archives; returns rows written per fact."""
    members = expand_archives(spark, listing, lake)
    berthing = _berthing_from(spark, members, lake, jdbc, listing_mark(listing))
    cargo = _cargo_from(spark, members, lake, berthing, jdbc)
    return fact_counts(berthing, cargo, "rows_written")


def refresh_facts(spark: SparkSession, berthings: DataFrame, times: DataFrame, cargo: DataFrame,
                  items: DataFrame, lake: Lake, jdbc: JdbcTarget | None = None) -> DataFrame:
    """Rebuild both facts from typed feeds and replace the stored facts and database tables.

    The berthing fact is stored first and the cargo fact built from the stored copy, so the
    second step starts from a cut lineage. Every write replaces its target whole, so running
    again, or again after a run stopped midway, leaves exactly a first-time build.
    """
    _set_mark(spark, lake, "")  # this fact comes from feeds, not from an archive listing
    berthing = store_berthing_fact(spark, fact_ops.berthing_fact(berthings, times), lake)
    cargo_fact = store_cargo_fact(spark, fact_ops.whole_cargo_fact(cargo, berthing, items), lake)
    if jdbc is not None:
        jdbc.load(berthing, jdbc.berthing_table, "overwrite")
        jdbc.load(cargo_fact, jdbc.cargo_table, "overwrite")
    return fact_counts(berthing, cargo_fact, "rows")

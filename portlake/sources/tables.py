"""Typed scans of the landed feeds.

A landed feed is a Parquet table holding one feed's rows as they arrived: keys and years typed,
every other value as raw text, plus ``arquivo``, the yearly file a row came from. It is read with
a declared schema (never inferred), so Parquet pushes filters and prunes columns, and then typed
by the rules in :mod:`portlake.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions.parsing import is_present, parse_instant, parse_key, parse_number
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS, Feed


def read_landed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a landed feed table with its declared schema."""
    return spark.read.schema(feed.landed_schema()).parquet(path)


def _typed_column(feed: Feed, name: str) -> Column:
    kind = next(c.kind for c in feed.columns if c.name == name)
    col = F.col(name)
    if kind == "instant":
        return parse_instant(col).alias(name)
    if kind == "number":
        return parse_number(col).alias(name)
    if kind == "ref":
        return parse_key(col).alias(name)
    return col


def type_feed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's parsing rules; column names and order are kept."""
    return raw.select(*[_typed_column(feed, n) if n in feed.names else F.col(n) for n in raw.columns])


def type_berthings(raw: DataFrame) -> DataFrame:
    return type_feed(raw, BERTHINGS)


def type_berthing_times(raw: DataFrame) -> DataFrame:
    return type_feed(raw, BERTHING_TIMES)


def type_cargo(raw: DataFrame) -> DataFrame:
    return type_feed(raw, CARGO)


def type_container_items(raw: DataFrame) -> DataFrame:
    return type_feed(raw, CONTAINER_ITEMS)


def scan_berthings(spark: SparkSession, path: str) -> DataFrame:
    """Berthings with typed keys and zone-less instants; all years, repeats kept."""
    return type_berthings(read_landed(spark, path, BERTHINGS))


def scan_berthing_times(spark: SparkSession, path: str) -> DataFrame:
    """Berthing durations in hours as ``decimal(18,6)``; repeats and orphans kept."""
    return type_berthing_times(read_landed(spark, path, BERTHING_TIMES))


def scan_cargo(spark: SparkSession, path: str) -> DataFrame:
    """Cargo with an integer berthing key and decimal measures; codes stay text."""
    return type_cargo(read_landed(spark, path, CARGO))


def scan_container_items(spark: SparkSession, path: str) -> DataFrame:
    """Container items with text commodity codes and a decimal item weight."""
    return type_container_items(read_landed(spark, path, CONTAINER_ITEMS))


def checked_columns(feed: Feed) -> list[str]:
    """Columns whose present values must pass a parsing rule."""
    return [c.name for c in feed.columns if c.kind in ("instant", "number", "ref")]


def invalid_columns(raw: DataFrame, feed: Feed) -> Column:
    """Array of the checked columns whose value is present but parses to null."""
    flags = [
        F.when(is_present(name) & _typed_column(feed, name).isNull(), F.lit(name))
        for name in checked_columns(feed)
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(raw: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows holding at least one present value that fails its rule, with the failing columns."""
    return (
        raw.select("*", invalid_columns(raw, feed).alias("invalid_columns"))
        .where(F.size("invalid_columns") > 0)
    )


def write_quarantine(raw: DataFrame, feed: Feed, path: str) -> None:
    """Replace the quarantine of one feed at ``path``."""
    quarantine(raw, feed).write.mode("overwrite").parquet(path)


def _typed_feed_sql(feed: Feed) -> str:
    from portlake.functions.parsing import INSTANT_RULE_SQL, KEY_RULE_SQL, NUMBER_RULE_SQL, rule_sql

    rules = {"instant": INSTANT_RULE_SQL, "number": NUMBER_RULE_SQL, "ref": KEY_RULE_SQL}
    names = feed.landed_names()
    kinds = {c.name: c.kind for c in feed.columns}
    cols = [f"{rule_sql(rules[kinds[n]], n)} AS {n}" if kinds.get(n) in rules else n for n in names]
    return f"SELECT {', '.join(cols)} FROM {feed.name}"


# Independent SQL forms of the typed scans in SQL (DuckDB dialect) over the landed tables.
SCAN_BERTHINGS_SQL = _typed_feed_sql(BERTHINGS)
SCAN_BERTHING_TIMES_SQL = _typed_feed_sql(BERTHING_TIMES)
SCAN_CARGO_SQL = _typed_feed_sql(CARGO)
SCAN_CONTAINER_ITEMS_SQL = _typed_feed_sql(CONTAINER_ITEMS)

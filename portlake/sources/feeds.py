"""Reading the raw yearly feed files of the raw zone.

Files are headed, ``;``-separated UTF-8 text; a byte-order mark and CRLF line ends need no
handling, fields may be double-quoted (a quote inside doubled, backslashes literal) and empty
fields are null. Columns are matched by header
name, never position: the header of every file is known from the archive listing, files are
grouped by header (a handful of layouts, so the grouping is small metadata), each group is read
by Spark's splittable CSV reader with a positional all-text schema, and the groups are united by
name. Unknown headers are ignored and missing ones give nulls. The result has the shape of the
landed feed table, ``arquivo`` included, so the typed scans and fact builds apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.functions.parsing import parse_key
from portlake.schemas import Feed


def _landed_value(feed: Feed, name: str, raw: F.Column | None) -> F.Column:
    kind = next(c.kind for c in feed.columns if c.name == name)
    if raw is None:
        return F.lit(None).cast(next(c.landed_type for c in feed.columns if c.name == name)).alias(name)
    if kind == "key":
        return parse_key(raw).alias(name)
    if kind == "year":
        return parse_key(raw).try_cast("int").alias(name)
    return raw.alias(name)


def read_feed_group(spark: SparkSession, paths: list[str], header: list[str], feed: Feed) -> DataFrame:
    """Files sharing one header line, as landed rows of ``feed``."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(header))])
    raw = (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    position = {}
    for i, name in enumerate(header):
        position.setdefault(name, i)
    cols = []
    for c in feed.columns:
        src = F.col(f"_c{position[c.header]}") if c.header in position else None
        cols.append(_landed_value(feed, c.name, src))
    cols.insert(feed.file_position, F.col("_metadata.file_name").alias("arquivo"))
    return raw.select(*cols)


def feed_files(members: DataFrame, feed: Feed) -> DataFrame:
    """Expanded members of one feed: ``folder``, ``member``, ``header``."""
    return members.where(F.col("stored") & F.col("member").rlike(feed.file_regex())).select(
        "folder", "member", "header")


def read_feed(spark: SparkSession, members: DataFrame, raw_root: str, feed: Feed) -> DataFrame:
    """All expanded files of ``feed`` under ``raw_root``, aligned by header name."""
    groups = (
        feed_files(members, feed)
        .groupBy("header")
        .agg(F.collect_list(F.concat_ws("/", F.lit(raw_root.rstrip("/")), "folder", "member")).alias("paths"))
        .collect()
    )
    parts = [read_feed_group(spark, sorted(g.paths), list(g.header or []), feed) for g in groups]
    if not parts:
        return spark.createDataFrame([], feed.landed_schema())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

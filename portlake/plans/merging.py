"""Merge yearly files into a stored table of current berthings.

The store keeps every distinct feed row it has seen, by source file, and the current table: each call in its
newest version. A merge finds the rows that are new, rebuilds only the calls they touch and copies all
others. Merging the same files again finds nothing new and writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.functions.parsing import INSTANT_RULE_SQL, NUMBER_RULE_SQL, parse_instant, rule_sql
from portlake.operators.facts import project_berthing_fact
from portlake.schemas import BERTHING_FACT_COLUMNS, BERTHING_TIMES, BERTHINGS, DURATIONS, INSTANTS, Feed, berthing_fact_schema
from portlake.sources.tables import type_feed

CURRENT_SCHEMA = T.StructType([*berthing_fact_schema().fields, T.StructField("arquivo", T.StringType()), T.StructField("versions", T.LongType())])
KEY = "id_atracacao"


def newest(rows: DataFrame, feed: Feed, *first: Column, by: Sequence[str] = ()) -> DataFrame:
    """Of each call's rows (and each value of the columns ``by``) the greatest by file, then by ``first``, then column by column; text by code point, null lowest."""
    columns = feed.landed_names()
    order = F.struct(F.col("arquivo").alias("file"), *(c.alias(f"first{i}") for i, c in enumerate(first)), F.struct(*columns).alias("row"))
    best = rows.groupBy(KEY, *by).agg(F.max(order).alias("best"), F.count("*").alias("versions"))
    return best.select(*(F.col(f"best.row.{c}").alias(c) for c in columns), "versions", *by)


def newest_berthings(berthings: DataFrame) -> DataFrame:
    """Each call once, typed, in its newest version."""
    return type_feed(newest(berthings, BERTHINGS, parse_instant("data_desatracacao")), BERTHINGS)


def current_berthings(berthings: DataFrame, times: DataFrame) -> DataFrame:
    """Each call once, in its newest version with its newest durations, from distinct raw rows of both feeds.

    Adds the chosen row's ``arquivo`` and ``versions``, the call's distinct rows. Rows are taken whole: a null in the
    newest version isn't filled from an older one.
    """
    calls = newest_berthings(berthings)
    durations = type_feed(newest(times, BERTHING_TIMES), BERTHING_TIMES).select(KEY, *(F.col(a).alias(b) for a, b in DURATIONS))
    return project_berthing_fact(calls.join(durations, KEY, "left"), ("arquivo", "versions"))


class CurrentBerthings:
    """The store below ``folder``: rows seen of both feeds, and two places for the current table, used in turn."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _seen(self, feed: Feed) -> DataFrame:
        schema = T.StructType([*feed.landed_schema().fields, T.StructField("file", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/seen/{feed.name}")
        except AnalysisException:  # nothing merged yet
            return self.spark.createDataFrame([], schema)

    def _unseen(self, rows: DataFrame, feed: Feed) -> DataFrame:
        """Distinct new rows. Only the folders of the files they come from are read."""
        rows = rows.select(*feed.landed_names(), F.xxhash64("arquivo").alias("file"))
        files = [row.file for row in rows.select("file").distinct().collect()]
        return rows.subtract(self._seen(feed).where(F.col("file").isin(files))).checkpoint()

    def _place(self) -> int | None:
        try:
            rows = self.spark.read.schema("place int").parquet(f"{self.folder}/place").collect()
        except AnalysisException:
            return None
        return rows[0].place if rows else None

    def read(self) -> DataFrame:
        """The current table."""
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(f"{self.folder}/current-{self._place()}")

    def merge(self, berthings: DataFrame, times: DataFrame) -> DataFrame:
        """Merge raw rows of both feeds and return the current table.

        The rows are marked as seen last. A merge that stops halfway leaves the old table or the new one in use, and running it
        again completes it.
        """
        new = {feed: self._unseen(rows, feed) for feed, rows in ((BERTHINGS, berthings), (BERTHING_TIMES, times))}
        place = self._place()
        if place is not None and all(rows.isEmpty() for rows in new.values()):
            return self.read()
        known = [self._seen(feed).unionByName(rows).select(*feed.landed_names()) for feed, rows in new.items()]
        if place is None:
            table = current_berthings(*(rows.distinct() for rows in known))
        else:
            touched = new[BERTHINGS].select(KEY).union(new[BERTHING_TIMES].select(KEY)).distinct()
            rebuilt = current_berthings(*(_held(rows, touched, "left_semi").distinct() for rows in known))
            table = _held(self.read(), touched, "left_anti").unionByName(rebuilt)
        following = 1 - (place or 0)
        table.write.mode("overwrite").parquet(f"{self.folder}/current-{following}")
        self.spark.createDataFrame([(following,)], "place int").coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/place")
        for feed, rows in new.items():
            rows.write.mode("append").partitionBy("file").parquet(f"{self.folder}/seen/{feed.name}")
        return self.read()


def _held(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(keys.withColumnRenamed(KEY, "_key"), F.col(KEY).eqNullSafe(F.col("_key")), how)


def _current_sql() -> str:
    instants, numbers = ({c: rule_sql(rule, f"{t}.{c}") for c in columns} for rule, t, columns in (
        (INSTANT_RULE_SQL, "b", INSTANTS), (NUMBER_RULE_SQL, "t", [a for a, _ in DURATIONS])))
    named = {
        **instants, **{b: numbers[a] for a, b in DURATIONS}, "tipo_navegacao_atracao": "b.tipo_navegacao_atracacao",
        "ano_data_inicio_operacao": f"CAST(year({instants['data_inicio_operacao']}) AS INTEGER)",
        "mes_data_inicio_operacao": f"CAST(month({instants['data_inicio_operacao']}) AS INTEGER)",
    }
    order = {feed: ", ".join(f"{c} DESC NULLS LAST" for c in feed.landed_names()) for feed in (BERTHINGS, BERTHING_TIMES)}
    left = rule_sql(INSTANT_RULE_SQL, "data_desatracacao")
    return f"""
WITH d AS (SELECT DISTINCT * FROM atracacao),
b AS (
  SELECT *, count(*) OVER (PARTITION BY id_atracacao) AS versions FROM d
  QUALIFY row_number() OVER (PARTITION BY id_atracacao ORDER BY arquivo DESC NULLS LAST, {left} DESC NULLS LAST, {order[BERTHINGS]}) = 1),
t AS (
  SELECT * FROM tempos_atracacao
  QUALIFY row_number() OVER (PARTITION BY id_atracacao ORDER BY arquivo DESC NULLS LAST, {order[BERTHING_TIMES]}) = 1)
SELECT {", ".join(f"{named.get(c, f'b.{c}')} AS {c}" for c in BERTHING_FACT_COLUMNS)}, b.arquivo, b.versions
FROM b LEFT JOIN t ON b.id_atracacao = t.id_atracacao
"""


# The current table over the landed tables, by ranking all versions of each call.
CURRENT_BERTHINGS_SQL = _current_sql()

"""A star schema of the two facts for BI tools: narrow facts whose keys point to small dimension tables.

Keys follow from the values alone, so facts get them without a join, and a rerun that stops halfway leaves no key pointing
to another member.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.operators.facts import BERTHING_FACT_SQL, CARGO_FACT_SQL
from portlake.plans.sinks import scan_parquet_partitioned, sink_parquet, sink_parquet_partitioned
from portlake.schemas import BERTHING_FACT_TABLE, CARGO_FACT_TABLE, PERIOD_COLUMNS, berthing_fact_schema, cargo_fact_schema

#: The columns that each dimension holds.
DIMENSIONS = {"porto": ("porto_atracacao",), "mes": PERIOD_COLUMNS, "navio": ("numero_imo",), "mercadoria": ("cd_mercadoria",)}
#: The dimensions of each fact.
USES = {BERTHING_FACT_TABLE: ("porto", "mes", "navio"), CARGO_FACT_TABLE: ("porto", "mes", "mercadoria")}
#: The key of every dimension's member for null.
NO_VALUE = 0
_WIDE = {BERTHING_FACT_TABLE: berthing_fact_schema, CARGO_FACT_TABLE: cargo_fact_schema}


def key_name(dimension: str) -> str:
    return f"chave_{dimension}"


def member_key(dimension: str) -> Column:
    """The key of a row's member: the month as a number like 202103, or a 64-bit hash of the exact text."""
    if dimension == "mes":
        year, month = map(F.col, PERIOD_COLUMNS)
        key = (year * 100 + month).cast("long")
    else:
        (text,) = DIMENSIONS[dimension]
        key = F.when(F.col(text).isNotNull(), F.xxhash64(text))
    return F.coalesce(key, F.lit(NO_VALUE).cast("long")).alias(key_name(dimension))


class StarSchema:
    """Dimensions and facts stored below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def dimension(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/dimensions/{name}")

    def fact(self, table: str) -> DataFrame:
        moved = {c for d in USES[table] for c in DIMENSIONS[d]}
        keys = [T.StructField(key_name(d), T.LongType()) for d in USES[table]]
        schema = T.StructType([*keys, *(f for f in _WIDE[table]().fields if f.name not in moved)])
        return scan_parquet_partitioned(self.spark, f"{self.folder}/facts/{table}", schema)

    def wide_fact(self, table: str, columns: list[str]) -> DataFrame:
        """The fact as it was before its columns moved to dimensions."""
        joined = reduce(lambda rows, d: rows.join(self.dimension(d), key_name(d)), USES[table], self.fact(table))
        return joined.select(*columns)

    def store(self, facts: Mapping[str, DataFrame]) -> DataFrame:
        """Replace all tables and return how each fact uses its dimensions.

        Facts are read twice, so pass stored ones. Two values with the same key end the run before any fact is replaced.
        """
        for name, columns in DIMENSIONS.items():
            values = [fact.select(*columns) for table, fact in facts.items() if name in USES[table]]
            null = self.spark.createDataFrame([(None,) * len(columns)], values[0].schema)
            sink_parquet(reduce(DataFrame.union, values, null).distinct().select(member_key(name), *columns), f"{self.folder}/dimensions/{name}")
            if not self.dimension(name).groupBy(key_name(name)).count().where("count > 1").isEmpty():
                raise ValueError(f"two members of dimension {name} have the same key")
        for table, fact in facts.items():
            moved = [c for d in USES[table] for c in DIMENSIONS[d]]
            narrow = fact.select(*map(member_key, USES[table]), *(c for c in fact.columns if c not in moved))
            sink_parquet_partitioned(narrow, f"{self.folder}/facts/{table}", [key_name("mes")])
        return self.usage()

    def usage(self) -> DataFrame:
        """For each fact and dimension: the fact's rows, those without a value, and the distinct members that the others point to."""
        def keys(table: str) -> DataFrame:
            one = [F.struct(F.lit(table).alias("table_name"), F.lit(d).alias("dimension"), F.col(key_name(d)).alias("key")) for d in USES[table]]
            return self.fact(table).select(F.inline(F.array(*one)))

        counted = reduce(DataFrame.union, map(keys, USES)).groupBy("table_name", "dimension", "key").agg(F.count("*").alias("n"))
        null = F.col("key") == NO_VALUE
        used = counted.groupBy("table_name", "dimension").agg(
            F.sum("n").alias("fact_rows"), F.sum(F.when(null, F.col("n"))).alias("null_rows"), F.count_if(~null).alias("members"))
        # Facts without rows are reported too.
        pairs = self.spark.createDataFrame([(t, d) for t, ds in USES.items() for d in ds], "table_name string, dimension string")
        return pairs.join(used, ["table_name", "dimension"], "left").na.fill(0)


def _usage_sql() -> str:
    def one(table: str, dimension: str) -> str:
        columns = DIMENSIONS[dimension]
        value = columns[0] if len(columns) == 1 else f"({', '.join(columns)})"
        return f"""SELECT '{table}' AS table_name, '{dimension}' AS dimension, count(*) AS fact_rows, count(*) - count({columns[0]}) AS null_rows,
  count(DISTINCT {value}) FILTER ({columns[0]} IS NOT NULL) AS members FROM {table}"""

    facts = f"WITH {BERTHING_FACT_TABLE} AS ({BERTHING_FACT_SQL}), {CARGO_FACT_TABLE} AS ({CARGO_FACT_SQL})\n"
    return facts + "\nUNION ALL ".join(one(t, d) for t, ds in USES.items() for d in ds)


# The same counts over the wide facts.
STAR_USAGE_SQL = _usage_sql()

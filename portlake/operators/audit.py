"""Trace what a load made of each feed file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.functions.parsing import KEY_RULE_SQL, parse_key, rule_sql
from portlake.operators.facts import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, filter_year_range
from portlake.operators.joins import left_join_null_spread


def _or(column: str, otherwise: int) -> Column:
    return F.coalesce(F.col(column), F.lit(otherwise))


def _per_file(table: str, rows: DataFrame, used: Column, made: Column) -> DataFrame:
    """Rows read, used and made per file, from ``rows`` that each stand for ``n`` feed rows; ``made`` counts for all of them."""
    return rows.groupBy("arquivo").agg(
        F.sum("n").cast("long").alias("rows_read"),
        F.sum(F.when(used, F.col("n")).otherwise(0)).cast("long").alias("rows_used"),
        F.sum(made).cast("long").alias("fact_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def fact_load_audit(berthings: DataFrame, times: DataFrame, cargo: DataFrame, items: DataFrame) -> DataFrame:
    """For each file of the four raw feeds: rows read, rows that reached a fact, and the fact rows they became.

    The facts are not built. How many rows a feed row becomes follows from how often its key occurs on the other side of each join, so
    only keys and counts are joined, one row per file and key. Copies of a row count each, as in the facts.
    """
    berthing_keys = berthings.groupBy("arquivo", "id_atracacao", "ano").agg(F.count("*").alias("n"))
    time_keys = times.groupBy("arquivo", "id_atracacao").agg(F.count("*").alias("n"))
    in_fact = filter_year_range(berthing_keys).groupBy("id_atracacao").agg(F.sum("n").alias("berthings"))
    timed = time_keys.groupBy("id_atracacao").agg(F.sum("n").alias("times"))

    used = F.coalesce(F.col("ano").between(DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR), F.lit(False))
    of_berthings = berthing_keys.join(timed, "id_atracacao", "left")
    of_times = time_keys.join(in_fact, "id_atracacao", "left")

    # A cargo row meets every fact row of its berthing, and gives one row for each of them and each item.
    fact_keys = in_fact.join(timed, "id_atracacao", "left").select("id_atracacao", (F.col("berthings") * _or("times", 1)).alias("met"))
    cargo_keys = cargo.groupBy("arquivo", "id_carga", parse_key("id_atracacao").alias("id_atracacao")).agg(F.count("*").alias("n"))
    met = left_join_null_spread(cargo_keys, fact_keys, "id_atracacao", spread=["id_carga"])
    met = met.groupBy("arquivo", "id_carga").agg(F.sum("n").alias("n"), F.sum(F.col("n") * _or("met", 1)).alias("met"))
    item_keys = items.groupBy("arquivo", "id_carga").agg(F.count("*").alias("n"))
    of_cargo = met.join(item_keys.groupBy("id_carga").agg(F.sum("n").alias("items")), "id_carga", "left")
    of_items = item_keys.join(met.groupBy("id_carga").agg(F.sum("met").alias("met")), "id_carga", "left")

    return reduce(DataFrame.union, [
        _per_file("atracacao", of_berthings, used, F.when(used, F.col("n") * _or("times", 1)).otherwise(0)),
        _per_file("tempos_atracacao", of_times, F.col("berthings").isNotNull(), F.col("n") * _or("berthings", 0)),
        _per_file("carga", of_cargo, F.lit(True), F.col("met") * _or("items", 1)),
        _per_file("carga_conteinerizada", of_items, F.col("met").isNotNull(), F.col("n") * _or("met", 0)),
    ])


# The same, row by row: every feed row gets a number, and the facts' joins are made on the numbered rows.
FACT_LOAD_AUDIT_SQL = f"""
WITH b AS (SELECT arquivo, id_atracacao, ano BETWEEN {DEFAULT_FIRST_YEAR} AND {DEFAULT_LAST_YEAR} AS kept, row_number() OVER () AS rb FROM atracacao),
t AS (SELECT arquivo, id_atracacao, row_number() OVER () AS rt FROM tempos_atracacao),
c AS (SELECT arquivo, id_carga, {rule_sql(KEY_RULE_SQL, 'id_atracacao')} AS k, row_number() OVER () AS rc FROM carga),
i AS (SELECT arquivo, id_carga, row_number() OVER () AS ri FROM carga_conteinerizada),
bf AS (SELECT b.id_atracacao, rb, rt FROM b LEFT JOIN t USING (id_atracacao) WHERE kept),
cf AS (SELECT rc, ri FROM c LEFT JOIN bf ON c.k = bf.id_atracacao LEFT JOIN i ON c.id_carga = i.id_carga),
u AS (
  SELECT 'atracacao' AS table_name, arquivo, m FROM b LEFT JOIN (SELECT rb, count(*) AS m FROM bf GROUP BY 1) USING (rb)
  UNION ALL SELECT 'tempos_atracacao', arquivo, m FROM t LEFT JOIN (SELECT rt, count(*) AS m FROM bf GROUP BY 1) USING (rt)
  UNION ALL SELECT 'carga', arquivo, m FROM c LEFT JOIN (SELECT rc, count(*) AS m FROM cf GROUP BY 1) USING (rc)
  UNION ALL SELECT 'carga_conteinerizada', arquivo, m FROM i LEFT JOIN (SELECT ri, count(*) AS m FROM cf GROUP BY 1) USING (ri))
SELECT table_name, arquivo, count(*) AS rows_read, count(m) AS rows_used, CAST(coalesce(sum(m), 0) AS BIGINT) AS fact_rows FROM u GROUP BY 1, 2
"""

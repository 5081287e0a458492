"""The master list of port installations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.rules import locality_bucket

LABELS = (
    "porto_atracacao", "apelido_instalacao_portuaria", "complexo_portuario", "tipo_autoridade_portuaria", "terminal",
    "municipio", "uf", "sguf", "regiao_geografica",
)


def installation_registry(berthings: DataFrame) -> DataFrame:
    """One row per installation (``cdtup``) with the labels that most of its berthings carry.

    Each label is chosen on its own, from exact texts; blank ones don't compete and ties go to the smallest. A berthing
    counts once for a value, however often its row is repeated. Also gives the report's locality for the chosen
    labels, and how many berthings and berths the installation has.

    Berthings are gathered once by installation and key; the values that follow are counted in each task before they move.
    """
    filled = (F.when(~F.col(c).rlike(r"^\s*\z"), F.col(c)) for c in LABELS)
    calls = berthings.groupBy("cdtup", "id_atracacao").agg(
        *(F.collect_set(value).alias(c) for c, value in zip(LABELS, filled, strict=True)), F.collect_set("id_berco").alias("id_berco"))

    def labelled(c: str) -> F.Column:
        return F.transform(c, lambda v: F.struct(F.lit(c).alias("label"), v.alias("value")))

    call = F.array(F.struct(F.lit("id_atracacao").alias("label"), F.lit("").alias("value")))
    values = calls.select("cdtup", F.inline(F.concat(call, *map(labelled, (*LABELS, "id_berco")))))
    counted = values.groupBy("cdtup", "label", "value").agg(F.count("*").alias("n"))

    def usual(c: str) -> F.Column:
        return F.min(F.when(F.col("label") == c, F.struct(-F.col("n"), "value")))["value"].alias(c)

    chosen = counted.groupBy("cdtup").agg(
        *map(usual, LABELS),
        F.sum(F.when(F.col("label") == "id_atracacao", F.col("n"))).alias("berthings"),
        F.count_if(F.col("label") == "id_berco").alias("berths"),
    )
    return chosen.select("cdtup", *LABELS, locality_bucket().alias("localidade"), "berthings", "berths")


def _usual_sql(c: str) -> str:
    return f"""(SELECT v FROM (SELECT {c} AS v, count(DISTINCT id_atracacao) AS n FROM atracacao a
      WHERE a.cdtup = i.cdtup AND regexp_matches({c}, '[^\\s]') GROUP BY 1) ORDER BY n DESC, encode(v) LIMIT 1) AS {c}"""


# The same, label by label.
INSTALLATION_REGISTRY_SQL = f"""
WITH i AS (SELECT cdtup, count(DISTINCT id_atracacao) AS berthings, count(DISTINCT id_berco) AS berths FROM atracacao GROUP BY 1),
c AS (SELECT cdtup, {', '.join(map(_usual_sql, LABELS))}, berthings, berths FROM i)
SELECT * EXCLUDE (berthings, berths),
  CASE WHEN uf = 'CE' OR sguf = 'CE' THEN 'Ceará' WHEN regiao_geografica = 'Nordeste' THEN 'Nordeste' ELSE 'Brasil' END AS localidade,
  berthings, berths
FROM c
"""

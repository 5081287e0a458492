"""Comparisons between localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.packed import row_digest
from portlake.functions.parsing import KEY_RULE_SQL, NUMBER_RULE_SQL, parse_key, parse_number, rule_sql
from portlake.operators.facts import BERTHING_FACT_SQL


def main_cargo_kinds(cargo: DataFrame) -> DataFrame:
    """The nature of cargo with the greatest gross weight in each berthing, from raw cargo rows; repeated rows count once."""
    weight = F.coalesce(parse_number("vl_peso_carga_bruta"), F.lit(0))
    known = cargo.where("natureza_carga is not null").select(
        parse_key("id_atracacao").alias("id_atracacao"), "natureza_carga", weight.alias("weight"), row_digest(cargo).alias("row"))
    once = known.where("id_atracacao is not null").distinct()
    totals = once.groupBy("id_atracacao", "natureza_carga").agg(F.sum("weight").alias("weight"))
    return totals.groupBy("id_atracacao").agg(F.min(F.struct(-F.col("weight"), "natureza_carga"))["natureza_carga"].alias("kind"))


def cargo_adjusted_locality_times(base: DataFrame, cargo: DataFrame) -> DataFrame:
    """Mean hours at berth per locality and year, as they are and as if every locality handled the same kinds of cargo.

    ``base`` holds the report's rows (id_atracacao, localidade, ano, tempo_atracado), ``cargo`` raw cargo rows. For the adjusted
    mean, a locality's mean for each kind of cargo weighs as much as that kind does in all localities of the year together; kinds
    that the locality lacks are left out. Berthings without known cargo are a kind of their own.
    """
    timed = base.where("tempo_atracado is not null").select("id_atracacao", "localidade", "ano", "tempo_atracado")
    cells = timed.join(main_cargo_kinds(cargo), "id_atracacao", "left").groupBy("localidade", "ano", "kind").agg(
        F.count("*").alias("n"), F.sum("tempo_atracado").alias("hours"))
    # From here on, there is one row for each locality, year and kind.
    weighed = cells.withColumn("share", F.sum("n").over(Window.partitionBy("ano", "kind")))
    mean = F.col("hours").cast("double") / F.col("n")
    return weighed.groupBy("localidade", "ano").agg(
        F.sum("n").alias("berthings"),
        (F.sum("hours").cast("double") / F.sum("n")).alias("mean_berthed"),
        (F.sum(mean * F.col("share")) / F.sum("share")).alias("adjusted_berthed"),
    )


# The same, with each berthing row weighted instead of each kind's mean.
CARGO_ADJUSTED_LOCALITY_TIMES_SQL = f"""
WITH w AS (
  SELECT {rule_sql(KEY_RULE_SQL, 'id_atracacao')} AS k, natureza_carga AS kind, sum(coalesce({rule_sql(NUMBER_RULE_SQL, 'vl_peso_carga_bruta')}, 0)) AS weight
  FROM (SELECT DISTINCT * FROM carga) WHERE natureza_carga IS NOT NULL GROUP BY 1, 2),
m AS (SELECT k, kind FROM w WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY weight DESC, encode(kind)) = 1),
b AS (
  SELECT CASE WHEN uf = 'CE' OR sguf = 'CE' THEN 'Ceará' WHEN regiao_geografica = 'Nordeste' THEN 'Nordeste' ELSE 'Brasil' END AS localidade,
         ano_data_inicio_operacao AS ano, CAST(tempo_atracado AS DOUBLE) AS hours, coalesce('=' || kind, '') AS kind
  FROM ({BERTHING_FACT_SQL}) f LEFT JOIN m ON f.id_atracacao = m.k
  WHERE ano_data_inicio_operacao IN (2021, 2023) AND tempo_atracado IS NOT NULL),
r AS (
  SELECT localidade, ano, hours, count(*) OVER (PARTITION BY ano, kind) / count(*) OVER (PARTITION BY localidade, ano, kind) AS weight FROM b)
SELECT localidade, ano, count(*) AS berthings, avg(hours) AS mean_berthed, sum(hours * weight) / sum(weight) AS adjusted_berthed
FROM r GROUP BY 1, 2
"""

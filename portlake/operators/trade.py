"""Trade between places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.operators.facts import CARGO_FACT_SQL, berthing_periods
from portlake.operators.joins import left_join_null_spread


def trade_lane_balance(typed_cargo: DataFrame, fact: DataFrame) -> DataFrame:
    """Tonnage moved each way between every two places and year, and how one-sided it is.

    Each cargo counts once per direction and year, with its largest weight there. Container items
    only repeat a cargo, so they are not joined. Weights are first taken per cargo, then summed, both combined
    before their shuffle. ``imbalance`` runs from -1 (all from b to a) to 1 (all from a to b).
    """
    placed = typed_cargo.where("origem is not null and destino is not null")
    rows = left_join_null_spread(
        placed.select("id_carga", "id_atracacao", "origem", "destino", "vl_peso_carga_bruta"), berthing_periods(fact), "id_atracacao", spread=["id_carga"])
    cargo = rows.groupBy("origem", "destino", F.col("ano_data_inicio_operacao").alias("ano"), "id_carga").agg(F.max("vl_peso_carga_bruta").alias("weight"))
    forth = F.col("origem") <= F.col("destino")

    def count(way: F.Column) -> F.Column:
        return F.count(F.when(way, F.col("id_carga")))

    def weight(way: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(way, F.col("weight"))), F.lit(0)).cast("decimal(38,6)")

    lanes = cargo.groupBy(F.least("origem", "destino").alias("place_a"), F.greatest("origem", "destino").alias("place_b"), "ano").agg(
        count(forth).alias("cargo_ab"), count(~forth).alias("cargo_ba"), weight(forth).alias("weight_ab"), weight(~forth).alias("weight_ba"))
    ab, ba = F.col("weight_ab").cast("double"), F.col("weight_ba").cast("double")
    return lanes.select("*", F.when(F.col("weight_ab") + F.col("weight_ba") != 0, (ab - ba) / (ab + ba)).alias("imbalance"))


TRADE_LANE_BALANCE_SQL = f"""
WITH cf AS ({CARGO_FACT_SQL}),
c AS (
  SELECT origem, destino, ano_data_inicio_operacao AS ano, id_carga, max(vl_peso_carga_bruta) AS w
  FROM cf WHERE origem IS NOT NULL AND destino IS NOT NULL GROUP BY ALL),
l AS (
  SELECT least(origem, destino) AS place_a, greatest(origem, destino) AS place_b, ano,
         count(*) FILTER (origem <= destino) AS cargo_ab, count(*) FILTER (origem > destino) AS cargo_ba,
         CAST(coalesce(sum(w) FILTER (origem <= destino), 0) AS DECIMAL(38,6)) AS weight_ab,
         CAST(coalesce(sum(w) FILTER (origem > destino), 0) AS DECIMAL(38,6)) AS weight_ba
  FROM c GROUP BY 1, 2, 3)
SELECT *, CASE WHEN weight_ab + weight_ba <> 0 THEN
  (CAST(weight_ab AS DOUBLE) - CAST(weight_ba AS DOUBLE)) / (CAST(weight_ab AS DOUBLE) + CAST(weight_ba AS DOUBLE)) END AS imbalance
FROM l
"""

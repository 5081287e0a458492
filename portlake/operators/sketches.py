"""Approximate summaries with mergeable per-task state.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), distinct counts
HyperLogLog++ (``approx_count_distinct``); both are partial aggregates merged after the shuffle,
so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.plans.reports import REPORT_YEARS, STATE_COLUMNS, report_base

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_wait_quantiles(fact: DataFrame, years: Sequence[int] = REPORT_YEARS,
                          state_cols: Sequence[str] = STATE_COLUMNS,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of wait to berth per report locality and month.

    ``accuracy`` bounds the rank error by ``n / accuracy``; each returned value occurs in its group.
    """
    base = report_base(fact, years, state_cols)
    wait = F.col("tempo_espera_atracacao").cast("double")
    q = F.percentile_approx(wait, [0.5, 0.9], accuracy)
    return (
        base.groupBy("localidade", "ano", "mes")
        .agg(F.count(wait).alias("n_values"), q.alias("__q"))
        .select("localidade", "ano", "mes", "n_values",
                F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
    )


def port_wait_p90_by_year(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Mean and approximate 90th percentile of wait to berth per port and operation year.

    The percentile occurs in its group and its rank is off by at most ``n / accuracy``. Groups without a wait have nulls.
    """
    wait = F.col("tempo_espera_atracacao")
    return fact.groupBy("porto_atracacao", F.col("ano_data_inicio_operacao").alias("ano")).agg(
        F.count(wait).alias("n_values"),
        (F.sum(wait).cast("double") / F.nullif(F.count(wait), F.lit(0))).alias("mean_wait"),
        F.percentile_approx(wait.cast("double"), 0.9, accuracy).alias("p90_wait"),
    )


def approx_distinct_vessels_by_port(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Berthings and an estimate of distinct vessels per port and berthing year."""
    imo = F.col("numero_imo")
    vessel = F.when(imo.isNotNull() & (imo != F.lit("0")), imo)
    return (
        fact.where(F.col("porto_atracacao").isNotNull() & F.col("data_atracacao").isNotNull())
        .groupBy("porto_atracacao", F.year("data_atracacao").alias("ano"))
        .agg(F.count(F.lit(1)).alias("berthings"), F.approx_count_distinct(vessel, rsd).alias("__v"))
        .select("porto_atracacao", "ano", "berthings", F.least("__v", "berthings").alias("vessels"))
    )


def approx_top_commodities(raw_cargo: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Commodity codes declared on at least ``min_share`` of the cargo rows that name one.

    Counts are exact, from one partial and final aggregate: each task keeps one counter per code
    it sees (a code domain of thousands), so the shuffle carries a few rows per task and the
    estimate error is zero, within any error bound. The total comes from a scalar subquery.
    """
    named = raw_cargo.where(F.col("cd_mercadoria").isNotNull())
    counts = named.groupBy("cd_mercadoria").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = named.select(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total.scalar())

"""Forecast the berthings of each port."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def port_calls_forecast(typed_berthings: DataFrame, year: int = 2023, history: int = 4, pooled: int = 200) -> DataFrame:
    """Each port's berthings per month of ``year``, beside a forecast from earlier berthings alone.

    The forecast is the port's level times its share of the month. The level is the mean of its yearly totals over up to ``history``
    years since its first berthing, where each year weighs half the next. The shares are those of its own berthings in these years, to
    which ``pooled`` more are added with the months of all ports, so that a small port follows the common season and a
    large one its own. One row per port with a berthing before ``year`` and month; months without berthings count 0.
    """
    counts = typed_berthings.where("porto_atracacao is not null and data_atracacao is not null").groupBy(
        "porto_atracacao", F.year("data_atracacao").alias("ano"), F.month("data_atracacao").alias("mes")
    ).agg(F.countDistinct("id_atracacao").alias("calls"))
    counts = counts.checkpoint()  # one row per port and month
    past, start = counts.where(F.col("ano") < year), year - history
    recent = past.where(F.col("ano") >= start)
    first = F.greatest(F.min("ano"), F.lit(start))
    weighed = F.sum(F.when(F.col("ano") >= start, F.col("calls") * F.pow(F.lit(2.0), F.col("ano") - (year - 1))).otherwise(0.0))
    ports = past.groupBy("porto_atracacao").agg(
        (weighed / (2 - F.pow(F.lit(2.0), first - (year - 1)))).alias("level"),
        F.sum(F.when(F.col("ano") >= start, F.col("calls")).otherwise(0)).alias("own"))
    by_month = {row.mes: row.calls for row in recent.groupBy("mes").agg(F.sum("calls").alias("calls")).collect()}
    season = [by_month.get(m, 0) / max(sum(by_month.values()), 1) for m in range(1, 13)]
    mine = recent.groupBy("porto_atracacao", "mes").agg(F.sum("calls").alias("mine"))
    actual = counts.where(F.col("ano") == year).select("porto_atracacao", "mes", F.col("calls").alias("actual"))
    # Twelve rows for each port.
    grid = ports.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
    grid = grid.join(mine, ["porto_atracacao", "mes"], "left").join(actual, ["porto_atracacao", "mes"], "left")
    common = F.array(*map(F.lit, season))[F.col("mes") - 1]
    share = (F.coalesce("mine", F.lit(0)) + pooled * common) / (F.col("own") + pooled)
    return grid.select("porto_atracacao", "mes", F.coalesce("actual", F.lit(0)).alias("actual"), (F.col("level") * share).alias("forecast"))

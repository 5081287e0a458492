"""Estimate on a vessel's arrival how long it will wait for a berth."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PORT = "porto_atracacao"
BEFORE = (Window.unboundedPreceding, -1)


def _queued_arrivals(typed_berthings: DataFrame) -> DataFrame:
    """Each call with its wait in hours and ``queue``, the size class of the queue it met: none, 1 to 2, 3 to 6, 7 to 14 vessels...

    A vessel queues from its arrival until it has berthed. Running sums see the events of one port and day, or one row per port and day.
    """
    calls = typed_berthings.select("id_atracacao", PORT, "data_chegada", "data_atracacao").dropna().where("data_chegada <= data_atracacao")

    def event(instant: str, step: int) -> Column:
        at = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {instant})")
        return F.struct(F.to_date(instant).alias("dia"), at.alias("at"), F.lit(step).alias("step"))

    events = calls.select("*", F.explode(F.array(event("data_chegada", 1), event("data_atracacao", -1))).alias("e")).select("*", "e.*")
    days = events.groupBy(PORT, "dia").agg(F.sum("step").alias("change"))
    carried = F.sum("change").over(Window.partitionBy(PORT).orderBy("dia").rowsBetween(*BEFORE))
    days = days.select(PORT, "dia", F.coalesce(carried, F.lit(0)).alias("carried"))
    in_day = F.sum("step").over(Window.partitionBy(PORT, "dia").orderBy("at").rangeBetween(*BEFORE))
    arrivals = events.withColumn("in_day", F.coalesce(in_day, F.lit(0))).where("step = 1").join(days, [PORT, "dia"])
    return arrivals.select(
        "id_atracacao", PORT, "dia", F.to_date("data_atracacao").alias("berthed"),
        F.floor(F.log2(F.col("carried") + F.col("in_day") + 1)).alias("queue"),
        (F.expr("timestampdiff(SECOND, data_chegada, data_atracacao)") / 3600).alias("waited"))


def _known_before(daily: DataFrame, keys: Sequence[str], level: str) -> DataFrame:
    """Number, mean and variance of the waits that had ended before each day, per value of ``keys``."""
    totals = daily.groupBy(*keys, "dia").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("dia").rowsBetween(*BEFORE)
    n, total, squares = (F.sum(c).over(before) for c in ("n", "total", "squares"))
    known = totals.select(*keys, "dia", F.coalesce(n, F.lit(0)).alias("n"), total.alias("total"), squares.alias("squares"))
    mean = F.try_divide("total", "n")
    spread = F.greatest(F.try_divide("squares", "n") - mean * mean, F.lit(0.0))
    return known.select(*keys, "dia", F.col("n").alias(f"n_{level}"), mean.alias(f"mean_{level}"), spread.alias(f"spread_{level}"))


def _refined(rows: DataFrame, level: str, wider: str, pooled: int) -> DataFrame:
    """Draw a level's mean towards that of the wider one, as if ``pooled`` more waits were known; fewer where its own waits vary less."""
    n, mean, spread = (F.coalesce(f"{c}_{level}", F.lit(0.0)) for c in ("n", "mean", "spread"))
    rows = rows.withColumn(f"spread_{level}", (n * spread + pooled * F.col(f"spread_{wider}")) / (n + pooled))
    weight = pooled * F.coalesce(F.try_divide(f"spread_{level}", f"spread_{wider}"), F.lit(1.0))
    return rows.withColumn(f"mean_{level}", F.coalesce(F.try_divide(n * mean + weight * F.col(f"mean_{wider}"), n + weight), mean))


def arrival_wait_estimate(typed_berthings: DataFrame, year: int = 2023, pooled: int = 20, share: float = 0.9) -> DataFrame:
    """Each call arriving in ``year`` with its wait, the wait expected on arrival, and one it exceeds with a chance of 1 - ``share``.

    Takes each call once. The expected wait is the mean of the waits that had ended before the day of arrival at the port, for vessels
    that met a queue of similar size; where few are known, the port's mean and that of all ports weigh in. The high wait is the
    expected one, widened by the factor that covered ``share`` of the calls of the year before. Without any
    earlier wait both are 0. All statistics have one row per port, queue size and day at most.
    """
    arrivals = _queued_arrivals(typed_berthings).checkpoint()
    wanted = arrivals.where(F.year("dia").isin(year - 1, year))
    ended = arrivals.select(
        PORT, "queue", F.col("berthed").alias("dia"), F.lit(1).alias("n"), F.col("waited").alias("total"), (F.col("waited") * F.col("waited")).alias("squares"))
    asked = wanted.select(PORT, "queue", "dia", F.lit(0).alias("n"), F.lit(0.0).alias("total"), F.lit(0.0).alias("squares"))
    cell = [PORT, "queue", "dia"]
    daily = ended.union(asked).groupBy(*cell).agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).checkpoint()

    known = _known_before(daily, [PORT, "queue"], "queue").join(_known_before(daily, [PORT], "port"), [PORT, "dia"]).join(
        _known_before(daily, [], "all"), "dia")
    known = _refined(_refined(known, "port", "all", pooled), "queue", "port", pooled)
    expected = F.coalesce("mean_queue", F.lit(0.0)).alias("expected_wait")
    estimates = wanted.join(known.select(*cell, expected), cell).checkpoint()

    # An hour is added to both sides, so that short waits don't decide the factor.
    past = estimates.where((F.year("dia") < year) & (F.col("berthed") < F.lit(date(year, 1, 1))))
    factor = past.agg(F.percentile_approx((F.col("waited") + 1) / (F.col("expected_wait") + 1), share, 10_000)).first()[0]
    if factor is None:  # the factor of waits that end at a constant rate
        factor = -math.log(1 - share)
    high = F.greatest((F.col("expected_wait") + 1) * factor - 1, F.lit(0.0))
    return estimates.where(F.year("dia") == year).select(
        "id_atracacao", PORT, F.col("waited").alias("actual_wait"), "expected_wait", high.alias("high_wait"))

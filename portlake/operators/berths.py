"""What one more berth would save at each port, by replaying its calls."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PORT, PART = "porto_atracacao", "part"
_KNOWN = (PORT, "id_berco", "id_atracacao", "data_chegada", "data_atracacao", "data_desatracacao")
_PART_SCHEMA = """porto_atracacao string, part long, berths long, first long, busy_now array<long>, busy_extra array<long>,
    left_now array<long>, left_extra array<long>, wait_now long, wait_extra long"""


def serve(arrived: Sequence[int], held: Sequence[int], busy: Sequence[int], berths: int) -> tuple[int, list[int]]:
    """Give each call the berth that is free first. Returns the total wait and when each berth falls free.

    Calls come in order of arrival. ``busy`` holds the moments after the first arrival at which occupied berths fall free.
    """
    free = [arrived[0]] * (berths - len(busy)) + sorted(busy)
    waited = 0
    for at, hold in zip(arrived, held, strict=True):
        begin = max(at, free[0])
        waited += begin - at
        heapq.heapreplace(free, begin + hold)
    return waited, sorted(free)


def _replay_part(calls: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
    calls = calls.sort_values(["arrived", "id_atracacao"])
    arrived, held = calls["arrived"].tolist(), calls["held"].tolist()
    for name, more in (("now", 0), ("extra", 1)):
        waited, left = serve(arrived, held, list(part[f"busy_{name}"].iloc[0]), int(part["berths"].iloc[0]) + more)
        part = part.assign(**{f"left_{name}": [left], f"wait_{name}": waited})
    return part


def _replay(calls: DataFrame, parts: DataFrame) -> DataFrame:
    parts = parts.toDF(*parts.columns)  # columns of its own, as both sides come from the same calls
    return calls.groupBy(PORT, PART).cogroup(parts.groupBy(PORT, PART)).applyInPandas(_replay_part, _PART_SCHEMA)


def extra_berth_simulation(typed_berthings: DataFrame, part_calls: int = 50_000) -> DataFrame:
    """Mean hours of waiting per port: as recorded, replayed with its berths, and replayed with one more.

    Takes each call once. Calls are served in order of arrival and hold a berth as long as they did; calls without a port, a berth or
    instants in their natural order are left out.

    A port's calls are replayed in parts of whole days, about ``part_calls`` each, all at once and first with every berth free.
    A part is replayed again while the part before it leaves other berths occupied than it assumed. Queues
    that empty now and then settle in a round or two; one that never empties takes a round for each of its parts.
    """
    second = "timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {})".format
    calls = typed_berthings.select(*_KNOWN).dropna().where("data_chegada <= data_atracacao AND data_atracacao <= data_desatracacao").select(
        PORT, "id_berco", "id_atracacao", F.to_date("data_chegada").alias("dia"), F.expr(second("data_chegada")).alias("arrived"),
        F.expr("timestampdiff(SECOND, data_chegada, data_atracacao)").alias("waited"),
        F.expr("timestampdiff(SECOND, data_atracacao, data_desatracacao)").alias("held")).checkpoint()
    ports = calls.groupBy(PORT).agg(
        F.count("*").alias("calls"), F.countDistinct("id_berco").alias("berths"), F.sum("waited").alias("waited"))

    # One row for each port and day.
    days = calls.groupBy(PORT, "dia").agg(F.count("*").alias("n"), F.min("arrived").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy(PORT).orderBy("dia")) - F.col("n")
    days = days.select(PORT, "dia", "first", F.floor(earlier / part_calls).alias(PART))
    calls = calls.join(days.drop("first"), [PORT, "dia"]).select(PORT, PART, "id_atracacao", "arrived", "held")

    none = F.array().cast("array<long>")
    parts = days.groupBy(PORT, PART).agg(F.min("first").alias("first")).join(ports.select(PORT, "berths"), PORT).select(
        PORT, PART, "berths", "first", none.alias("busy_now"), none.alias("busy_extra"))
    replayed = _replay(calls, parts).checkpoint()  # one row for each part
    while True:
        def busy(name: str) -> F.Column:
            left = F.coalesce(F.lag(f"left_{name}").over(Window.partitionBy(PORT).orderBy(PART)), none)
            return F.filter(left, lambda free: free > F.col("first")).alias(f"found_{name}")

        found = replayed.select("*", busy("now"), busy("extra")).where("found_now != busy_now OR found_extra != busy_extra")
        found = found.select(PORT, PART, "berths", "first", F.col("found_now").alias("busy_now"), F.col("found_extra").alias("busy_extra"))
        if found.isEmpty():
            break
        again = _replay(calls.join(found.select(PORT, PART), [PORT, PART], "left_semi"), found)
        replayed = replayed.join(found.select(PORT, PART), [PORT, PART], "left_anti").unionByName(again).checkpoint()

    waits = replayed.groupBy(PORT).agg(F.sum("wait_now").alias("wait_now"), F.sum("wait_extra").alias("wait_extra"))

    def mean(total: str) -> F.Column:
        return F.col(total) / F.col("calls") / 3600

    return ports.join(waits, PORT).select(
        PORT, "calls", "berths", mean("waited").alias("recorded_wait"), mean("wait_now").alias("wait_now"), mean("wait_extra").alias("wait_extra"))

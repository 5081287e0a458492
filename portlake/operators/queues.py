"""Vessels waiting for a berth, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.parsing import INSTANT_RULE_SQL, rule_sql

DAY_SECONDS = 86_400


def port_queue_by_day(typed_berthings: DataFrame) -> DataFrame:
    """How many vessels waited at each port on each day, the most at one moment, and the hours they waited.

    A wait lasts from arrival to just before berthing; repeated and corrected lines with the same two instants are one.
    Waits are not spread over their days. Each is two events, +1 and -1, and a running sum over a port's
    days carries those still open, so a wait of a year costs as much as one of an hour. An end at midnight belongs to the day
    before. Running sums see one row per port, day and instant, or per port and day, whatever a port's traffic.
    """
    known = ["porto_atracacao", "id_atracacao", "data_chegada", "data_atracacao"]
    waits = typed_berthings.select(*known).dropna().where("data_chegada < data_atracacao").distinct()
    begin = F.struct(F.to_date("data_chegada").alias("dia"), F.col("data_chegada").alias("at"), F.lit(1).alias("step"))
    last = F.to_date(F.col("data_atracacao") - F.expr("INTERVAL 1 SECOND"))
    end = F.struct(last.alias("dia"), F.col("data_atracacao").alias("at"), F.lit(-1).alias("step"))
    events = waits.select("porto_atracacao", F.explode(F.array(begin, end)).alias("e")).select("porto_atracacao", "e.*")

    # Within a day: how far the queue rises above its length at midnight.
    instants = events.groupBy("porto_atracacao", "dia", "at").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("arrivals"))
    in_day = Window.partitionBy("porto_atracacao", "dia").orderBy("at")
    left = F.expr("timestampdiff(SECOND, at, CAST(date_add(dia, 1) AS TIMESTAMP_NTZ))")
    days = instants.select("*", F.sum("change").over(in_day).alias("above"), (left * F.col("change")).alias("seconds"))
    days = days.groupBy("porto_atracacao", "dia").agg(
        F.sum("change").alias("change"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("above"), F.lit(0)).alias("rise"), F.sum("seconds").alias("seconds"))

    by_day = Window.partitionBy("porto_atracacao").orderBy("dia")
    after = F.sum("change").over(by_day)
    days = days.select("*", after.alias("after"), (after - F.col("change")).alias("before"), F.lead("dia").over(by_day).alias("next"))
    busy = days.select(
        "porto_atracacao", "dia", (F.col("before") + F.col("arrivals")).alias("waits"), (F.col("before") + F.col("rise")).alias("peak"),
        ((F.col("before") * DAY_SECONDS + F.col("seconds")) / 3600).alias("hours_waited"))
    # Days without an event between two that have some.
    still = days.where((F.col("after") > 0) & (F.datediff("next", "dia") > 1)).select(
        "porto_atracacao", F.explode(F.sequence(F.date_add("dia", 1), F.date_sub("next", 1))).alias("dia"), "after")
    still = still.select("porto_atracacao", "dia", F.col("after").alias("waits"), F.col("after").alias("peak"), (F.col("after") * 24.0).alias("hours_waited"))
    return busy.union(still)


# The same over the landed table, with every wait spread over its days and every moment compared with every wait.
PORT_QUEUE_BY_DAY_SQL = f"""
WITH w AS (
  SELECT DISTINCT porto_atracacao, id_atracacao, {rule_sql(INSTANT_RULE_SQL, 'data_chegada')} AS a,
         {rule_sql(INSTANT_RULE_SQL, 'data_atracacao')} AS b FROM atracacao),
v AS (SELECT * FROM w WHERE porto_atracacao IS NOT NULL AND id_atracacao IS NOT NULL AND a < b),
d AS (
  SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day FROM v),
o AS (SELECT *, greatest(a, CAST(day AS TIMESTAMP)) AS s, least(b, day + INTERVAL 1 DAY) AS e FROM d),
n AS (
  SELECT x.porto_atracacao, x.day, x.s, x.id_atracacao, x.a, x.b, count(*) AS n
  FROM o x JOIN o y ON x.porto_atracacao = y.porto_atracacao AND x.day = y.day AND y.s <= x.s AND x.s < y.e GROUP BY ALL),
p AS (SELECT porto_atracacao, day, max(n) AS peak FROM n GROUP BY ALL)
SELECT o.porto_atracacao, CAST(o.day AS DATE) AS dia, count(*) AS waits, any_value(peak) AS peak,
       sum(date_diff('second', s, e)) / 3600.0 AS hours_waited
FROM o JOIN p USING (porto_atracacao, day) GROUP BY o.porto_atracacao, o.day
"""

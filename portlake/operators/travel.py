"""How long vessels travel between ports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.operators.analytics import vessel_port_sequence
from portlake.plans.merging import CURRENT_BERTHINGS_SQL


def port_pair_travel_times(calls: DataFrame) -> DataFrame:
    """Voyages between each two ports, with the hours from leaving one to arriving at the next.

    Takes each call once. A voyage joins two calls that follow each other in a vessel's order of berthing, at different ports; those
    that end before they begin are left out. A slow leg shows as a median far above the fastest voyage.
    """
    legs = vessel_port_sequence(calls).where("previous_porto <> porto_atracacao").select(
        "id_atracacao", F.col("previous_porto").alias("origem"), F.col("porto_atracacao").alias("destino"),
        F.round(F.col("hours_since_previous") * 3600).cast("long").alias("since"))
    waits = calls.select("id_atracacao", F.expr("timestampdiff(SECOND, data_chegada, data_atracacao)").alias("waited")).where("waited >= 0")
    hours = legs.join(waits, "id_atracacao").select("origem", "destino", (F.col("since") - F.col("waited")).alias("seconds")).where("seconds >= 0")
    return hours.groupBy("origem", "destino").agg(
        F.count("*").alias("voyages"), (F.min("seconds") / 3600).alias("fastest_hours"),
        (F.median("seconds") / 3600).alias("median_hours"), (F.sum("seconds") / F.count("*") / 3600).alias("mean_hours"))


# The same over the landed tables, straight from departures to arrivals.
PORT_PAIR_TRAVEL_TIMES_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_BERTHINGS_SQL}) WHERE numero_imo <> '0' AND data_atracacao IS NOT NULL),
s AS (
  SELECT lag(porto_atracacao) OVER w AS origem, porto_atracacao AS destino, date_diff('second', lag(data_desatracacao) OVER w, data_chegada) AS seconds,
         data_chegada <= data_atracacao AS ordered
  FROM c WINDOW w AS (PARTITION BY numero_imo ORDER BY data_atracacao, id_atracacao))
SELECT origem, destino, count(*) AS voyages, min(seconds) / 3600 AS fastest_hours, median(seconds) / 3600 AS median_hours, avg(seconds) / 3600 AS mean_hours
FROM s WHERE origem <> destino AND seconds >= 0 AND ordered GROUP BY 1, 2
"""

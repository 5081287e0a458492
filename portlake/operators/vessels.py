"""Vessels behind their registration numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.operators.components import connected_components

REGISTERS = {"imo": "numero_imo", "capitania": "numero_capitania"}


def registration(register: str) -> Column:
    """``register:number``; null where the number is missing, blank or all zeros."""
    number = F.col(REGISTERS[register])
    return F.when(~number.rlike(r"^(\s*|0+)\z"), F.concat(F.lit(f"{register}:"), number))


def vessel_identities(berthings: DataFrame) -> DataFrame:
    """Which registrations belong to one vessel, and in how many calls the vessel was seen.

    Two numbers in one berthing row name the same vessel, and so do numbers joined by a chain of rows.
    One row per registration: vessel (its smallest registration), registrations (how many it has) and calls. Only
    distinct pairs of numbers are searched for chains, so a vessel with many calls costs no more than one with few.
    """
    named = berthings.select("id_atracacao", registration("imo").alias("a"), registration("capitania").alias("b")).distinct()
    vessels = connected_components(named.select("a", "b").where("a is not null and b is not null"))
    calls = named.select("id_atracacao", F.explode(F.array_compact(F.array("a", "b"))).alias("registration"))
    known = calls.select("registration").distinct().join(vessels.withColumnRenamed("node", "registration"), "registration", "left")
    known = known.select("registration", F.coalesce("root", "registration").alias("vessel")).checkpoint()
    seen = calls.join(known, "registration").groupBy("vessel").agg(F.countDistinct("id_atracacao").alias("calls"))
    sizes = known.groupBy("vessel").agg(F.count("*").alias("registrations"))
    return known.join(sizes.join(seen, "vessel"), "vessel").select("registration", "vessel", "registrations", "calls")

"""Odd inputs that once gave wrong results. All rows and archives are made up for the tests."""

import io
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from portlake.functions.parsing import parse_instant, parse_number
from portlake.operators.quality import duplicate_rows
from portlake.operators.sketches import port_wait_p90_by_year
from portlake.plans.pipelines import _set_mark, listing_mark, stored_berthing_fact
from portlake.plans.lake import Lake
from portlake.plans.sinks import sink_parquet_partitioned
from portlake.schemas import berthing_fact_schema


def test_values_before_a_line_break_are_invalid(spark):
    rows = spark.createDataFrame([("12,5", "01/02/2022 03:04:05"), ("12,5\n", "01/02/2022 03:04:05\n")], "n string, t string")
    found = rows.select(parse_number("n").isNull(), parse_instant("t").isNull()).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]


def test_rebuild_leaves_no_old_partition(spark, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2021, 2022):
            sink_parquet_partitioned(spark.createDataFrame([(1, year)], "a int, ano int"), f"{scratch_dir}/fact", ["ano"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/fact").collect()] == [(1, 2022)]


def test_repeated_rows_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (1, None), (2, "a")], "id long, x string")
    assert sorted(tuple(r) for r in duplicate_rows(rows, "t").collect()) == [("t", 1, 2), ("t", 1, 3)]


def test_stored_fact_counts_only_for_its_own_archives(spark, scratch_dir):
    lake = Lake(scratch_dir)
    one = spark.createDataFrame([("a/2021.zip", 5)], "path string, length long")
    two = one.union(spark.createDataFrame([("a/2022.zip", 6)], "path string, length long"))
    assert stored_berthing_fact(spark, lake, listing_mark(one)) is None
    _set_mark(spark, lake, "")
    assert stored_berthing_fact(spark, lake, listing_mark(one)) is None
    _set_mark(spark, lake, listing_mark(one))
    assert stored_berthing_fact(spark, lake, listing_mark(two)) is None
    spark.createDataFrame([], berthing_fact_schema()).write.parquet(lake.berthing_fact)
    assert stored_berthing_fact(spark, lake, listing_mark(one)).count() == 0


def test_p90_wait_is_near_its_rank(spark):
    rows = spark.range(1000).select(F.lit("P").alias("porto_atracacao"), F.lit(2022).alias("ano_data_inicio_operacao"), F.col("id").cast("decimal(18,6)").alias("tempo_espera_atracacao"))
    rows = rows.union(spark.createDataFrame([("Q", 2021)], "p string, a int").select("*", F.lit(None).cast("decimal(18,6)")))
    found = {r.porto_atracacao: r for r in port_wait_p90_by_year(rows).collect()}
    assert found["P"].n_values == 1000 and found["P"].mean_wait == pytest.approx(499.5)
    assert abs(found["P"].p90_wait + 1 - math.ceil(900)) <= 10
    assert tuple(found["Q"])[1:] == (2021, 0, None, None)

"""Hot keys and null keys under AQE's skew-join splitting: results must not change.

The feeds are made up for the test: one berthing holds a third of all cargo rows and another
share of cargo has malformed keys.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from portlake.operators import analytics, facts, joins, quality
from portlake.operators.facts import CARGO_FACT_SQL
from portlake.plans import jobs
from portlake.plans.tuning import cluster_settings
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS
from tests.conftest import duck_over
from tests.golden import _table
from tests.helpers import assert_same_rows, write_tables


def write_skewed_tables(folder: str) -> str:
    berthings = [dict(id_atracacao=k, arquivo="2021Atracacao.txt", cdtup="BRA", ano=2021,
                      data_inicio_operacao=f"{1 + k % 28:02d}/03/2021 10:00:00", porto_atracacao=f"P{k % 7}")
                 for k in range(1, 400)]
    times = [dict(id_atracacao=k, arquivo="2021TemposAtracacao.txt", t_atracado="1,5") for k in range(1, 400)]
    cargo = []
    for c in range(6000):
        if c % 3 == 0:
            key = "7"
        elif c % 10 == 1:
            key = "x"
        else:
            key = str(1 + c % 399)
        cargo.append(dict(id_carga=c, id_atracacao=key, arquivo="2021Carga.txt",
                          conteiner_estado="Cheio" if c % 2 else None, cd_mercadoria="0901",
                          vl_peso_carga_bruta="10,5"))
    cargo += [dict(cargo[0]) for _ in range(2000)]
    items = [dict(id_carga=c, arquivo="2021Carga_Conteinerizada.txt", cd_mercadoria_conteinerizada="0203",
                  vl_peso_carga_conteinerizada="1,5") for c in range(1, 6000, 4)]
    write_tables(folder, {
        "atracacao": _table(BERTHINGS, berthings), "tempos_atracacao": _table(BERTHING_TIMES, times),
        "carga_conteinerizada": _table(CONTAINER_ITEMS, items)})
    # Many small row groups, so that the cargo scan runs as many map tasks, as it would at scale.
    pq.write_table(_table(CARGO, cargo), os.path.join(folder, "carga.parquet"), row_group_size=300)
    return folder


@pytest.fixture()
def skewed_dir(tmp_path):
    return write_skewed_tables(str(tmp_path))


FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2048",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture()
def forced_skew(spark):
    old = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_cargo_fact_hot_key_is_split(spark, skewed_dir, forced_skew):
    df = jobs.build_cargo_fact(spark, skewed_dir)
    rows = df.collect()
    assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows, duck_over(skewed_dir).execute(CARGO_FACT_SQL).fetchall())


def test_rows_without_a_match_stay_out_of_the_join(spark):
    """Made-up keys: nulls, repeats, negative numbers and a share without a match."""
    rows = spark.range(-2000, 20000).selectExpr("if(id % 10 = 0, null, id) AS k", "id AS v")
    keys = spark.range(-2000, 60000, 7).selectExpr("explode(array_repeat(cast(id AS int), 1 + cast(id % 2 = 0 AS int))) AS k")
    possible, others = joins.possible_matches(rows, keys)
    matching = {r.v for r in rows.join(keys, "k", "left_semi").collect()}
    moved, kept = ([r.v for r in part.collect()] for part in (possible, others))
    assert sorted(moved + kept) == list(range(-2000, 20000))
    assert matching <= set(moved) and len(moved) < len(matching) + 0.1 * len(kept)
    assert [part.count() for part in joins.possible_matches(rows, keys.limit(0))] == [0, 22000]


def test_cargo_fact_moves_only_rows_with_a_berthing_or_items(spark, skewed_dir, forced_skew, monkeypatch):
    seen, join = [], facts.left_join_null_spread

    def watched(left, right, key, spread):
        seen.append((key, left.count(), left.where(F.col(key).isNull()).count()))
        return join(left, right, key, spread)

    fact = jobs.build_berthing_fact(spark, skewed_dir)
    monkeypatch.setattr(facts, "left_join_null_spread", watched)
    rows = facts.whole_cargo_fact(jobs.cargo(spark, skewed_dir), fact, jobs.container_items(spark, skewed_dir)).collect()
    assert_same_rows(rows, duck_over(skewed_dir).execute(CARGO_FACT_SQL).fetchall())
    # 1,500 of the 8,000 rows have items, or 3,500 with the repeats of the first.
    assert max(n for key, n, _ in seen if key == "id_carga") < 4000
    assert min(nulls for key, _, nulls in seen if key == "id_atracacao") == 0


@pytest.mark.parametrize("name,sql", [
    ("orphan_references", quality.ORPHAN_REFERENCES_SQL),
    ("feed_duplicates", quality.FEED_DUPLICATES_SQL),
    ("conflicting_berthing_versions", quality.CONFLICTING_BERTHING_VERSIONS_SQL),
    ("cargo_tonnage_by_port_month", analytics.CARGO_TONNAGE_BY_PORT_MONTH_SQL),
])
def test_results_under_forced_skew_settings(spark, skewed_dir, forced_skew, name, sql):
    rows = getattr(jobs, name)(spark, skewed_dir).collect()
    assert_same_rows(rows, duck_over(skewed_dir).execute(sql).fetchall())


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 1024**3)
    big = cluster_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

import os
import re
from decimal import Decimal

import pytest

from portlake.operators.facts import BERTHING_FACT_SQL, CARGO_FACT_LEGACY_NAMES_SQL, CARGO_FACT_SQL
from portlake.plans import jobs
from portlake.schemas import BERTHING_FACT_COLUMNS, CARGO_FACT_COLUMNS, berthing_fact_schema, cargo_fact_schema
from tests.conftest import duck_over
from tests.golden import golden_tables
from tests.helpers import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("golden")), golden_tables())


def test_berthing_fact_golden(spark, golden_dir):
    fact = jobs.build_berthing_fact(spark, golden_dir)
    assert fact.schema == berthing_fact_schema()
    rows = {r.id_atracacao: r for r in fact.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    assert rows[7].tempo_espera_atracacao is None and rows[11].tempo_atracado is None
    assert rows[8].ano_data_inicio_operacao is None and rows[9].data_inicio_operacao is None
    assert rows[1].tempo_espera_atracacao == Decimal("1.5")
    assert rows[6].ano_data_inicio_operacao == 2021 and rows[6].mes_data_inicio_operacao == 12


def test_cargo_fact_golden(spark, golden_dir):
    fact = jobs.build_cargo_fact(spark, golden_dir)
    assert fact.schema == cargo_fact_schema()
    got = sorted(
        (r.id_carga, r.id_atracacao, r.cd_mercadoria, r.peso_liquido_carga, r.ano_data_inicio_operacao,
         r.mes_data_inicio_operacao, r.sguf)
        for r in fact.collect()
    )
    d = Decimal
    expected = sorted([
        (100, 1, "2601", d("1000.5"), 2021, 3, "CE"),
        (101, 1, "0203", d("13.5"), 2021, 3, "CE"),
        (101, 1, "0901", d("12.5"), 2021, 3, "CE"),
        (102, 3, "CT20", d("2.2"), 2021, 3, "PE"),
        (103, 4, None, None, 2021, 3, "SP"),
        (104, 10, "1005", d("500"), None, None, None),
        (105, None, "1201", d("70"), None, None, None),
        (106, 8, "2710", d("40"), None, None, "CE"),
        (107, 5, "CT40", d("4"), 2022, 6, "SP"),
        (107, 5, "CT40", d("4"), 2022, 6, "SP"),
        (108, 6, None, None, 2021, 12, "PA"),
    ])
    assert got == expected


def test_cargo_fact_legacy_names(spark, golden_dir):
    cols = jobs.cargo_fact_legacy_names(spark, golden_dir).columns
    assert cols[3] == "berco" and cols[:3] + cols[4:] == list(CARGO_FACT_COLUMNS[:3] + CARGO_FACT_COLUMNS[4:])


def test_stored_cargo_fact_partitions(spark, golden_dir):
    back = jobs.cargo_fact(spark, golden_dir)
    assert back.columns == list(CARGO_FACT_COLUMNS)
    assert back.count() == 11
    from portlake.plans.lake import lake_for
    root = lake_for(spark, golden_dir).cargo_fact.replace("file:", "")
    folders = sorted(os.listdir(root))
    assert "ano_data_inicio_operacao=__HIVE_DEFAULT_PARTITION__" in folders
    june = jobs.read_cargo_month(spark, lake_for(spark, golden_dir).cargo_fact, 2022, 6)
    june.createOrReplaceTempView("cargo_june")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM cargo_june").first()[0]
    pruning = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "= 2022)" in pruning and "= 6)" in pruning
    assert june.columns == list(CARGO_FACT_COLUMNS)
    assert june.count() == 2


def test_stored_berthing_fact_round_trip(spark, golden_dir):
    back = jobs.berthing_fact(spark, golden_dir)
    assert back.columns == list(BERTHING_FACT_COLUMNS)
    assert back.count() == 10


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_facts_match_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    con = duck_over(folder)
    assert_same_rows(jobs.build_berthing_fact(spark, folder).collect(), con.execute(BERTHING_FACT_SQL).fetchall())
    assert_same_rows(jobs.build_cargo_fact(spark, folder).collect(), con.execute(CARGO_FACT_SQL).fetchall())


def test_legacy_names_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duck_over(folder)
    assert_same_rows(jobs.cargo_fact_legacy_names(spark, folder).collect(),
                     con.execute(CARGO_FACT_LEGACY_NAMES_SQL).fetchall())

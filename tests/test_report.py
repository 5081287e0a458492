import os

import pytest

from portlake.plans import jobs
from portlake.plans.reports import MONTHLY_LOCALITY_REPORT_LITERAL_UF_SQL, MONTHLY_LOCALITY_REPORT_SQL
from tests.conftest import duck_over
from tests.golden import golden_tables
from tests.helpers import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("golden-report")), golden_tables())


def test_report_golden_in_order(spark, golden_dir):
    rows = [tuple(r) for r in jobs.monthly_locality_report(spark, golden_dir).collect()]
    assert rows == [
        ("Brasil", 2021, 3, 1, 0.0, 12.25),
        ("Ceará", 2021, 3, 3, 2.0, 15.25),
        ("Nordeste", 2021, 3, 1, 8.0, 30.0),
        ("Brasil", 2021, 12, 1, 4.0, None),
        ("Brasil", 2023, 1, 1, None, None),
    ]


def test_report_literal_uf_golden(spark, golden_dir):
    rows = [tuple(r) for r in jobs.monthly_locality_report_literal_uf(spark, golden_dir).collect()]
    march = [r for r in rows if r[1:3] == (2021, 3)]
    assert [r[0] for r in march] == ["Brasil", "Nordeste"]
    nordeste = march[1]
    assert nordeste[3] == 4 and nordeste[4] == 4.0 and abs(nordeste[5] - 60.5 / 3) < 1e-12


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql_in_order(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    con = duck_over(folder)
    assert_same_rows(jobs.monthly_locality_report(spark, folder).collect(),
                     con.execute(MONTHLY_LOCALITY_REPORT_SQL).fetchall(), ordered=True)
    assert_same_rows(jobs.monthly_locality_report_literal_uf(spark, folder).collect(),
                     con.execute(MONTHLY_LOCALITY_REPORT_LITERAL_UF_SQL).fetchall(), ordered=True)

import os

import pytest

from portlake.plans import steps
from tests.conftest import duck_over
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(steps.STEP_SQL))
def test_step_matches_sql(spark, data_root, sf, name):
    folder = os.path.join(data_root, sf)
    got = getattr(steps, name)(spark, folder).collect()
    assert_same_rows(got, duck_over(folder).execute(steps.STEP_SQL[name]).fetchall(),
                     ordered=name == "sort_by_period")


def test_archive_select_names(spark, data_root):
    rows = {r.file_name: r.accepted for r in steps.archive_select(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert rows["2021.zip"] and rows["abcd.zip"] and not rows["exemplo.zip"] and not rows["2021Carga.zip"]
    assert "leia-me.txt" not in rows and "2020.zip.part" not in rows


def test_union_yearly_files_aligns_by_header(spark, data_root):
    rows = steps.union_yearly_files(spark, os.path.join(data_root, "sf0.01")).collect()
    files = {r.arquivo for r in rows}
    assert {"2019Atracacao.txt", "2023Atracacao.txt", "2024Atracacao.txt"} <= files
    late = [r for r in rows if r.arquivo == "2023Atracacao.txt"]
    assert late and all(r.berco is None or not r.berco.startswith("BR") for r in late)
    assert all(r.id_atracacao is not None for r in rows)

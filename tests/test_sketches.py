"""Approximate summaries checked against exact answers computed by DuckDB."""

import math
import os
from collections import defaultdict

import pytest

from portlake.operators.facts import BERTHING_FACT_SQL
from portlake.plans import jobs
from tests.conftest import duck_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_wait_quantiles_within_rank_bound(spark, folder):
    con = duck_over(folder)
    exact = defaultdict(list)
    sql = f"""WITH fact AS ({BERTHING_FACT_SQL})
      SELECT CASE WHEN uf = 'CE' OR sguf = 'CE' THEN 'Ceará' WHEN regiao_geografica = 'Nordeste' THEN 'Nordeste'
                  ELSE 'Brasil' END, ano_data_inicio_operacao, mes_data_inicio_operacao,
             CAST(tempo_espera_atracacao AS DOUBLE)
      FROM fact WHERE ano_data_inicio_operacao IN (2021, 2023)"""
    groups = set()
    for loc, ano, mes, v in con.execute(sql).fetchall():
        groups.add((loc, ano, mes))
        if v is not None:
            exact[(loc, ano, mes)].append(v)
    rows = jobs.approx_wait_quantiles(spark, folder).collect()
    assert {(r.localidade, r.ano, r.mes) for r in rows} == groups
    for r in rows:
        vals = sorted(exact.get((r.localidade, r.ano, r.mes), []))
        assert r.n_values == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None
            continue
        slack = max(1, 0.01 * len(vals))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "quantile is not a value of its group"
            assert min(abs(k - target) for k in ranks) <= slack


def test_distinct_vessels_within_error(spark, folder):
    con = duck_over(folder)
    sql = f"""WITH fact AS ({BERTHING_FACT_SQL})
      SELECT porto_atracacao, CAST(year(data_atracacao) AS INTEGER), count(*),
             count(DISTINCT CASE WHEN numero_imo <> '0' THEN numero_imo END)
      FROM fact WHERE porto_atracacao IS NOT NULL AND data_atracacao IS NOT NULL GROUP BY 1, 2"""
    exact = {(p, y): (n, v) for p, y, n, v in con.execute(sql).fetchall()}
    rows = jobs.approx_distinct_vessels_by_port(spark, folder).collect()
    assert {(r.porto_atracacao, r.ano) for r in rows} == set(exact)
    good = 0
    for r in rows:
        n, v = exact[(r.porto_atracacao, r.ano)]
        assert r.berthings == n and r.vessels <= n
        good += abs(r.vessels - v) <= 0.05 * v
    assert good >= 0.95 * len(rows)


def test_top_commodities_bounds(spark, folder):
    con = duck_over(folder)
    counts = dict(con.execute(
        "SELECT cd_mercadoria, count(*) FROM carga WHERE cd_mercadoria IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    rows = {r.cd_mercadoria: r.approx_rows for r in jobs.approx_top_commodities(spark, folder).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in rows
        if c < 0.005 * n:
            assert code not in rows
    for code, est in rows.items():
        assert abs(est - counts[code]) <= 0.001 * n

"""Randomised dirty feeds: every fact, report and check must equal its independent SQL form.

The generated values are made up for the test; they mix valid text with the kinds of dirt the
feeds carry (impossible dates, ISO order, padding, grouping dots, dot decimals, junk, repeats).
"""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from portlake.operators import analytics, quality
from portlake.operators.facts import BERTHING_FACT_SQL, CARGO_FACT_SQL
from portlake.plans import jobs
from portlake.plans.reports import MONTHLY_LOCALITY_REPORT_SQL
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS
from tests.conftest import duck_over
from tests.golden import _table
from tests.helpers import assert_same_rows, write_tables

KEYS = st.integers(min_value=1, max_value=12)
TEXT = st.sampled_from([None, "", "A", "B", "Porto X", " padded ", "ç"])


def _instant():
    valid = st.builds(
        lambda d, m, y, h, mi, s: f"{d:02d}/{m:02d}/{y} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 31), st.integers(1, 12), st.sampled_from([2020, 2021, 2022, 2023, 2024]),
        st.integers(0, 24), st.integers(0, 59), st.integers(0, 60))
    junk = st.sampled_from([None, "", "2022-02-11 10:00:00", "01/02/2021", " 01/02/2021 10:00:00",
                            "1/2/2021 00:00:00", "n/a"])
    return st.one_of(valid, junk)


def _number():
    valid = st.builds(lambda i, f: f"{i},{f}" if f else str(i), st.integers(-5, 99999), st.sampled_from(
        ["", "5", "25", "1234567", "1234560", "000000000"]))
    junk = st.sampled_from([None, "", "1.234,5", "12.5", "n/a", "-", "#VALOR!", "1,2,3", "1.23,4", "-0"])
    return st.one_of(valid, junk)


def _key_text():
    return st.one_of(KEYS.map(str), st.sampled_from([None, "", "x", "N/D", "3.0", " 4 ", "+5", "-1"]))


berthing = st.fixed_dictionaries({
    "id_atracacao": KEYS, "arquivo": st.sampled_from(["2021Atracacao.txt", "2022Atracacao.txt"]),
    "cdtup": st.sampled_from(["BRA", "BRB"]), "id_berco": TEXT, "porto_atracacao": TEXT,
    "data_atracacao": _instant(), "data_desatracacao": _instant(), "data_inicio_operacao": _instant(),
    "ano": st.sampled_from([2020, 2021, 2022, 2023, 2024]),
    "uf": st.sampled_from([None, "CE", "Ceará", "ceará", " CE", "Pernambuco"]),
    "sguf": st.sampled_from([None, "CE", "PE", "SP"]),
    "regiao_geografica": st.sampled_from([None, "Nordeste", "Sudeste", "nordeste"]),
    "numero_imo": st.sampled_from([None, "0", "9001", "9002"]),
})
times = st.fixed_dictionaries({
    "id_atracacao": KEYS, "arquivo": st.just("2021TemposAtracacao.txt"),
    "t_espera_atracacao": _number(), "t_atracado": _number(), "t_estadia": _number(),
})
cargo = st.fixed_dictionaries({
    "id_carga": KEYS, "id_atracacao": _key_text(), "arquivo": st.just("2021Carga.txt"),
    "conteiner_estado": st.sampled_from([None, "Cheio", "Vazio", "vazio", " Cheio", "CHEIO"]),
    "cd_mercadoria": st.sampled_from([None, "0901", "901", "2601"]), "sentido": TEXT,
    "teu": _number(), "vl_peso_carga_bruta": _number(),
})
items = st.fixed_dictionaries({
    "id_carga": KEYS, "arquivo": st.just("2021Carga_Conteinerizada.txt"),
    "cd_mercadoria_conteinerizada": st.sampled_from(["0901", "0203", None]),
    "vl_peso_carga_conteinerizada": _number(),
})


def _with_repeats(rows):
    return rows + rows[: len(rows) // 3]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(berthing, min_size=1, max_size=25), st.lists(times, max_size=25),
       st.lists(cargo, max_size=30), st.lists(items, max_size=20))
def test_random_feeds_match_sql(spark, tmp_path_factory, b, t, c, i):
    folder = write_tables(str(tmp_path_factory.mktemp("prop")), {
        "atracacao": _table(BERTHINGS, _with_repeats(b)),
        "tempos_atracacao": _table(BERTHING_TIMES, _with_repeats(t)),
        "carga": _table(CARGO, _with_repeats(c)),
        "carga_conteinerizada": _table(CONTAINER_ITEMS, _with_repeats(i)),
    })
    con = duck_over(folder)
    checks = [
        (jobs.build_berthing_fact, BERTHING_FACT_SQL),
        (jobs.build_cargo_fact, CARGO_FACT_SQL),
        (jobs.monthly_locality_report, MONTHLY_LOCALITY_REPORT_SQL),
        (jobs.invalid_values_quarantine, quality.INVALID_VALUES_QUARANTINE_SQL),
        (jobs.feed_duplicates, quality.FEED_DUPLICATES_SQL),
        (jobs.cargo_period_gaps, quality.CARGO_PERIOD_GAPS_SQL),
        (jobs.cargo_tonnage_by_port_month, analytics.CARGO_TONNAGE_BY_PORT_MONTH_SQL),
        (jobs.vessel_port_sequence, analytics.VESSEL_PORT_SEQUENCE_SQL),
    ]
    for job, sql in checks:
        assert_same_rows(job(spark, folder).collect(), con.execute(sql).fetchall())


FIELD = st.text(alphabet=st.sampled_from(list("ab ;\"\\çÃ,.-0")), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=12), st.booleans(), st.booleans())
def test_raw_reader_matches_python_csv(spark, tmp_path_factory, rows, bom, crlf):
    import csv
    import io

    from portlake.sources.feeds import read_feed_group

    header = ["CDTUP", "Berço", "UF"]
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, delimiter=";", quotechar='"', lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    # Rows of made-up text; a lone empty first field would read as an empty line, so it is padded.
    data = [(a or "x", b, c) for a, b, c in rows]
    writer.writerows(data)
    path = tmp_path_factory.mktemp("csv") / "2021Atracacao.txt"
    path.write_bytes((("\ufeff" if bom else "") + buf.getvalue()).encode("utf-8"))
    got = [(r.cdtup, r.berco, r.uf) for r in read_feed_group(spark, [str(path)], header, BERTHINGS).collect()]
    expected = [tuple(v if v != "" else None for v in rec) for rec in data]
    assert got == expected

"""Merged berthings, audits, vessels, queues and forecasts over small hand-written tables. All values are made up for the tests."""

import os
import random
from datetime import date, datetime

import pytest

from portlake.operators import audit, queues, trade, vessels
from portlake.operators.components import connected_components
from portlake.operators.facts import berthing_fact
from portlake.operators.forecast import port_calls_forecast
from portlake.operators.installations import installation_registry
from portlake.operators.localities import cargo_adjusted_locality_times
from portlake.plans import jobs
from portlake.plans.merging import CurrentBerthings
from portlake.plans.revisions import locality_report_revisions
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS
from portlake.sources.tables import type_feed
from tests.conftest import duck_over


def feed_rows(spark, feed, rows):
    names = feed.landed_names()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], feed.landed_schema())


def call(i, year, left=None, **other):
    return dict(id_atracacao=i, arquivo=f"{year}Atracacao.txt", ano=year, data_desatracacao=left, **other)


def time(i, year, wait):
    return dict(id_atracacao=i, arquivo=f"{year}TemposAtracacao.txt", t_espera_atracacao=wait)


# -- merging

def merged(table):
    return {r.id_atracacao: (r.arquivo, r.data_desatracacao, r.berco, r.tempo_espera_atracacao and float(r.tempo_espera_atracacao), r.versions) for r in table.collect()}


def test_newer_versions_replace_older_ones(spark, scratch_dir):
    store = CurrentBerthings(spark, f"{scratch_dir}/merged")
    none = feed_rows(spark, BERTHING_TIMES, [])
    first = feed_rows(spark, BERTHINGS, [call(1, 2021, "01/01/2021 10:00:00", berco="B1"), call(2, 2021, berco="B1"), call(2, 2021, berco="B1"), call(3, 2021, "31/02/2021 10:00:00")])
    waits = feed_rows(spark, BERTHING_TIMES, [time(1, 2021, "1,5"), time(3, 2021, "n/a")])
    assert merged(store.merge(first, waits)) == {
        1: ("2021Atracacao.txt", datetime(2021, 1, 1, 10), "B1", 1.5, 1), 2: ("2021Atracacao.txt", None, "B1", None, 1), 3: ("2021Atracacao.txt", None, None, None, 1)}
    # A later file corrects call 1, without repeating its berth, and the same file brings another line of call 3.
    second = feed_rows(spark, BERTHINGS, [call(1, 2022, "01/01/2021 09:00:00"), call(3, 2021, "01/02/2021 00:00:00"), call(4, 2022)])
    expected = {
        1: ("2022Atracacao.txt", datetime(2021, 1, 1, 9), None, 1.5, 2), 2: ("2021Atracacao.txt", None, "B1", None, 1),
        3: ("2021Atracacao.txt", datetime(2021, 2, 1), None, None, 2), 4: ("2022Atracacao.txt", None, None, None, 1)}
    assert merged(store.merge(second, none)) == expected
    # An older file merged late replaces nothing; new durations replace those known.
    late = feed_rows(spark, BERTHINGS, [call(4, 2020, "05/05/2020 05:05:05")])
    expected[4] = ("2022Atracacao.txt", None, None, 2.0, 2)
    assert merged(store.merge(late, feed_rows(spark, BERTHING_TIMES, [time(4, 2020, "9"), time(4, 2022, "2")]))) == expected


def test_report_revisions(spark):
    start = dict(data_inicio_operacao="05/03/2021 00:00:00")
    calls = feed_rows(spark, BERTHINGS, [
        call(1, 2021, **start), call(1, 2021, **start), call(2, 2022, **start), call(3, 2022, **start), call(3, 2023, sguf="CE", **start), call(4, 2020),
        dict(call(5, 2021, **start), arquivo="x2021.txt"), call(6, 2024)])
    # The durations of call 1 are corrected by a file later than one that only has durations.
    waits = feed_rows(spark, BERTHING_TIMES, [time(1, 2021, "2"), time(1, 2023, "4"), time(2, 2019, "6"), time(9, 2021, "9")])
    found = {(r.edition, r.localidade): (r.ano, r.mes, r.numero_atracacoes, r.tempo_espera_medio, r.change) for r in locality_report_revisions(calls, waits).collect()}
    assert found == {
        (2021, "Brasil"): (2021, 3, 1, 2.0, None), (2022, "Brasil"): (2021, 3, 3, 4.0, 2), (2023, "Brasil"): (2021, 3, 2, 5.0, -1),
        (2023, "Cear\u00e1"): (2021, 3, 1, None, None), (2024, "Brasil"): (2021, 3, 2, 5.0, 0), (2024, "Cear\u00e1"): (2021, 3, 1, None, 0)}


def test_merging_again_writes_nothing(spark, data_root, scratch_dir):
    feeds = [jobs.raw_feed(spark, os.path.join(data_root, "sf0.001"), f) for f in (BERTHINGS, BERTHING_TIMES)]
    whole = CurrentBerthings(spark, f"{scratch_dir}/whole").merge(*feeds)
    store = CurrentBerthings(spark, f"{scratch_dir}/parts")
    for half in ("pmod(hash(arquivo), 2) = 1", "pmod(hash(arquivo), 2) = 0"):
        store.merge(*(f.where(half) for f in feeds))
    written = lambda: sorted((os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(scratch_dir) for f in names)
    before, rows = written(), store.read().count()
    again = store.merge(*feeds)
    assert written() == before and again.count() == rows == whole.count()
    assert again.exceptAll(whole).isEmpty() and whole.exceptAll(again).isEmpty()


# -- vessels

def test_components_match_a_search(spark):
    pick = random.Random(5)
    links = [(f"n{pick.randrange(60)}", f"n{pick.randrange(60)}") for _ in range(45)] + [(f"z{i}", f"z{i + 1}") for i in range(40)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    alone = {n for n in root if n not in found}
    assert found == {n: r for n, r in root.items() if n not in alone} and all(root[n] == n for n in alone)


def test_registrations_of_one_vessel(spark):
    rows = [(1, "9", "A"), (2, "9", "B"), (3, None, "B"), (3, None, "B"), (4, "8", "0"), (5, "8", " "), (6, "00", ""), (7, "7", "C"), (8, "007", "C"), (9, "0", None)]
    calls = feed_rows(spark, BERTHINGS, [call(i, 2021, numero_imo=imo, numero_capitania=port) for i, imo, port in rows])
    assert {tuple(r) for r in vessels.vessel_identities(calls).collect()} == {
        ("imo:9", "capitania:A", 3, 3), ("capitania:A", "capitania:A", 3, 3), ("capitania:B", "capitania:A", 3, 3), ("imo:8", "imo:8", 1, 2),
        ("imo:7", "capitania:C", 3, 2), ("imo:007", "capitania:C", 3, 2), ("capitania:C", "capitania:C", 3, 2)}


# -- queues

def test_waits_are_cut_at_midnight(spark):
    def wait(i, port, a, b):
        return call(i, 2021, porto_atracacao=port, data_chegada=f"{a}:00", data_atracacao=f"{b}:00")

    rows = [
        wait(1, "P", "01/03/2021 12:00", "05/03/2021 06:00"), wait(1, "P", "01/03/2021 12:00", "05/03/2021 06:00"),
        wait(2, "P", "01/03/2021 18:00", "02/03/2021 00:00"), wait(3, "P", "05/03/2021 06:00", "05/03/2021 07:00"),
        wait(4, "P", "09/03/2021 00:00", "09/03/2021 01:00"), wait(5, "P", "09/03/2021 05:00", "09/03/2021 05:00"), wait(6, None, "09/03/2021 05:00", "09/03/2021 06:00")]
    found = {(r.dia, r.waits, r.peak, r.hours_waited) for r in queues.port_queue_by_day(type_feed(feed_rows(spark, BERTHINGS, rows), BERTHINGS)).collect()}
    march = lambda d: date(2021, 3, d)
    assert found == {(march(1), 2, 2, 18.0), (march(2), 1, 1, 24.0), (march(3), 1, 1, 24.0), (march(4), 1, 1, 24.0), (march(5), 2, 1, 7.0), (march(9), 1, 1, 1.0)}


# -- audit and trade

def small_feeds(spark):
    berthings = [call(1, 2021), call(1, 2021), call(2, 2020), call(3, 2022)]
    times = [time(1, 2021, "1"), time(1, 2021, "1"), time(2, 2020, "1"), time(9, 2020, "1")]
    cargo = [dict(id_carga=c, id_atracacao=k, arquivo="2021Carga.txt", origem=o, destino=d, vl_peso_carga_bruta=w) for c, k, o, d, w in [
        (10, "1", "BR1", "BR2", "5"), (11, "2", "BR2", "BR1", "3,5"), (12, " 3 ", "BR2", "BR1", "1"), (13, "x", "BR3", "BR3", None), (13, "x", "BR3", None, "1")]]
    items = [dict(id_carga=c, arquivo=f"{y}Carga_Conteinerizada.txt") for c, y in [(10, 2021), (10, 2021), (12, 2021), (99, 2020)]]
    return [feed_rows(spark, f, rows) for f, rows in ((BERTHINGS, berthings), (BERTHING_TIMES, times), (CARGO, cargo), (CONTAINER_ITEMS, items))]


def test_audit_counts_rows_through_both_joins(spark):
    found = {(r.table_name, r.arquivo[:4]): (r.rows_read, r.rows_used, r.fact_rows) for r in audit.fact_load_audit(*small_feeds(spark)).collect()}
    assert found == {
        ("atracacao", "2021"): (2, 2, 4), ("atracacao", "2020"): (1, 0, 0), ("atracacao", "2022"): (1, 1, 1),
        ("tempos_atracacao", "2021"): (2, 2, 4), ("tempos_atracacao", "2020"): (2, 0, 0),
        ("carga", "2021"): (5, 5, 4 * 2 + 1 + 1 + 1 + 1),
        ("carga_conteinerizada", "2021"): (3, 3, 4 * 2 + 1), ("carga_conteinerizada", "2020"): (1, 0, 0)}


def test_trade_each_way(spark):
    berthings, times, cargo, _ = small_feeds(spark)
    fact = berthing_fact(type_feed(berthings, BERTHINGS), type_feed(times, BERTHING_TIMES))
    found = {tuple(r)[:5] + tuple(map(float, (r.weight_ab, r.weight_ba))) + (r.imbalance,) for r in trade.trade_lane_balance(type_feed(cargo, CARGO), fact).collect()}
    assert found == {("BR1", "BR2", None, 1, 2, 5.0, 4.5, 0.5 / 9.5), ("BR3", "BR3", None, 1, 0, 0.0, 0.0, None)}


# -- installations and localities

def test_usual_labels_of_an_installation(spark):
    rows = [call(i, 2021, cdtup=c, municipio=m, uf=uf, sguf=s, regiao_geografica="Nordeste", id_berco=b) for i, c, m, uf, s, b in [
        (1, "P", "Natal", "CE", None, "b1"), (1, "P", "Natal", "CE", None, "b1"), (1, "P", "Natal", "CE", None, "b1"),
        (2, "P", "natal", "RN", " ", "b1"), (3, "P", "natal", "RN", "", ""), (4, "P", None, "CE", None, None), (5, "p", "\u00e9", None, "CE", None), (6, "p", "z", None, None, None)]]
    found = {r.cdtup: (r.municipio, r.uf, r.sguf, r.terminal, r.localidade, r.berthings, r.berths) for r in installation_registry(feed_rows(spark, BERTHINGS, rows)).collect()}
    assert found == {"P": ("natal", "CE", None, None, "Cear\u00e1", 4, 2), "p": ("z", None, "CE", None, "Cear\u00e1", 2, 0)}


def test_times_adjusted_for_cargo(spark):
    # Locality A has three slow berthings and one fast one, B one of each: both take as long for the same cargo.
    kinds = {1: "slow", 2: "slow", 3: "slow", 4: "fast", 5: "slow", 6: "fast"}
    base = spark.createDataFrame([(i, "A" if i < 5 else "B", 2021, 10.0 if k == "slow" else 1.0) for i, k in kinds.items()] + [(7, "B", 2021, None), (8, "C", 2021, 4.0)],
                                 "id_atracacao long, localidade string, ano int, tempo_atracado double")
    rows = [dict(id_carga=i, id_atracacao=f" {i} ", natureza_carga=k, vl_peso_carga_bruta="5") for i, k in kinds.items()]
    rows += [dict(id_carga=9, id_atracacao="1", natureza_carga="fast", vl_peso_carga_bruta="3")] * 3 + [dict(id_carga=10, id_atracacao="8", natureza_carga=None, vl_peso_carga_bruta="3")]
    found = {r.localidade: (r.berthings, r.mean_berthed, r.adjusted_berthed) for r in cargo_adjusted_locality_times(base, feed_rows(spark, CARGO, rows)).collect()}
    assert found == {"A": (4, 7.75, 7.0), "B": (2, 5.5, 7.0), "C": (1, 4.0, 4.0)}


# -- forecast

def test_forecast_beats_last_year(spark, data_root):
    rows = jobs.port_calls_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    last = duck_over(os.path.join(data_root, "sf0.1")).execute("""
        SELECT porto_atracacao, CAST(substr(data_atracacao, 4, 2) AS INT), count(DISTINCT id_atracacao) FROM atracacao
        WHERE regexp_full_match(data_atracacao, '../../2022 ..:..:..') AND porto_atracacao IS NOT NULL GROUP BY ALL""").fetchall()
    last = {(port, month): n for port, month, n in last}
    assert len({(r.porto_atracacao, r.mes) for r in rows}) == len(rows) == 12 * len({r.porto_atracacao for r in rows})
    error = lambda guess: (sum((guess(r) - r.actual) ** 2 for r in rows) / len(rows)) ** 0.5
    assert error(lambda r: r.forecast) <= 0.95 * error(lambda r: last.get((r.porto_atracacao, r.mes), 0))


def test_forecast_ignores_the_forecast_year(spark):
    before = [call(i, 2022, porto_atracacao="P", data_atracacao=f"05/{1 + i % 12:02}/{2019 + i % 4} 00:00:00") for i in range(48)]
    later = [call(100 + i, 2023, porto_atracacao="PQ"[i % 2], data_atracacao="05/02/2023 00:00:00") for i in range(5)]
    one, two = ({(r.porto_atracacao, r.mes): r for r in port_calls_forecast(type_feed(feed_rows(spark, BERTHINGS, rows), BERTHINGS)).collect()} for rows in (before, before + later))
    assert one.keys() == two.keys() == {("P", m) for m in range(1, 13)}
    assert {k: r.forecast for k, r in one.items()} == {k: r.forecast for k, r in two.items()}
    assert sum(r.forecast for r in one.values()) == pytest.approx(12) and two["P", 2].actual == 3 and one["P", 2].actual == 0


# -- archives

def test_truncated_archives_are_still_to_be_fetched(spark):
    import io
    import zipfile

    from portlake.sources.backlog import archive_download_backlog

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.txt", "x" * 100)
    whole = packed.getvalue()
    links = spark.createDataFrame([("http://x/2019.zip?v=5",), ("/d/2019.zip#a/b",), ("/d/2020.ZIP",), ("2021.zip",)], "href string")
    landed = [("/r/a/2019.ZIP", datetime(2024, 1, 1), whole), ("/r/b/2019.zip", datetime(2024, 2, 1), whole), ("/r/c/2019.zip", datetime(2024, 3, 1), whole[:60]),
              ("/r/2021.zip", datetime(2024, 1, 1), b""), ("/r/1999.zip", datetime(2024, 1, 1), whole)]
    listing = spark.createDataFrame(landed, "path string, modification_time timestamp_ntz, content binary")
    assert {tuple(r) for r in archive_download_backlog(links, listing).collect()} == {
        ("2019.zip", 2, 2, datetime(2024, 2, 1)), ("2020.ZIP", 1, 0, None), ("2021.zip", 1, 0, None)}

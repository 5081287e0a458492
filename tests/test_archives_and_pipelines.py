"""Archives, download pages and end-to-end runs, checked against an independent reading.

The oracle opens the archives with ``zipfile`` and ``csv`` in the test process, lands each feed
as a table keyed by header name, and computes the expected facts with the independent SQL forms.
"""

import csv
import io
import os
import zipfile

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from portlake.operators.facts import BERTHING_FACT_SQL, CARGO_FACT_SQL
from portlake.plans import jobs
from portlake.plans.lake import lake_for
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS
from portlake.sources.pages import download_links
from tests.helpers import assert_same_rows

FEEDS = (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)


def _oracle_tables(folder):
    listing = pd.read_parquet(os.path.join(folder, "arquivos_zip.parquet"))
    rows = {f.name: [] for f in FEEDS}
    for path, content in zip(listing["path"], listing["content"]):
        name = path.rsplit("/", 1)[-1]
        if not (name.lower().endswith(".zip") and len(name) == 8):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for info in zf.infolist():
            if ".." in info.filename.split("/") or info.filename.startswith("/"):
                continue
            for feed in FEEDS:
                stem = info.filename[:4]
                if stem.isdigit() and info.filename[4:] == feed.file_suffix:
                    text = zf.read(info).decode("utf-8-sig")
                    reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"')
                    header = next(reader)
                    for rec in reader:
                        values = {h: (v if v != "" else None) for h, v in zip(header, rec)}
                        row = {c.name: values.get(c.header) for c in feed.columns}
                        row["arquivo"] = info.filename
                        rows[feed.name].append(row)
    con = duckdb.connect()
    for feed in FEEDS:
        names = feed.landed_names()
        df = pd.DataFrame(rows[feed.name], columns=names)
        table = pa.Table.from_pandas(df.astype(object), preserve_index=False)
        con.register(f"{feed.name}_text", table)
        casts = []
        for n in names:
            kind = next((c.kind for c in feed.columns if c.name == n), "text")
            if kind == "key":
                casts.append(f"TRY_CAST(trim({n}) AS BIGINT) AS {n}")
            elif kind == "year":
                casts.append(f"TRY_CAST(trim({n}) AS INTEGER) AS {n}")
            else:
                casts.append(f"CAST({n} AS VARCHAR) AS {n}")
        con.execute(f"CREATE VIEW {feed.name} AS SELECT {', '.join(casts)} FROM {feed.name}_text")
    return con


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_archive_statuses(spark, folder):
    rows = jobs.archive_extract(spark, folder).collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.path.rsplit("/", 1)[-1], []).append(r)
    assert {r.status for r in by_name["exemplo.zip"]} == {"ignored"}
    assert {r.status for r in by_name["2021Carga.zip"]} == {"ignored"}
    assert all(r.accepted for r in by_name["abcd.zip"])
    assert [(r.member, r.status) for r in by_name["1999.zip"]] == [(None, "error")]
    assert "leia-me.txt" not in by_name and "2020.zip.part" not in by_name
    unsafe = [r for r in rows if r.member and ".." in r.member]
    assert unsafe and all(r.status == "error" for r in unsafe)
    raw = lake_for(spark, folder, "archives").raw_unzipped.replace("file:", "")
    written = sorted(os.listdir(os.path.join(raw, "lote_000_00")))
    assert "2021Atracacao.txt" in written and "leia-me.txt" not in written
    ok = [r for r in rows if r.status == "ok"]
    for r in ok:
        assert os.path.getsize(os.path.join(raw, "lote_000_00", r.member)) == r.n_bytes


def test_header_check_flags_drift(spark, folder):
    rows = {(r.member): r for r in jobs.feed_header_check(spark, folder).collect()}
    assert rows["2021TemposAtracacao.txt"].missing == [] and not rows["2021TemposAtracacao.txt"].reordered
    t23 = rows["2023TemposAtracacao.txt"]
    assert t23.extra == ["Observação"] and t23.reordered
    assert "notas.txt" not in rows


def test_etl_runs_match_independent_reading(spark, folder):
    con = _oracle_tables(folder)
    assert_same_rows(jobs.berthing_etl_run(spark, folder).collect(), con.execute(BERTHING_FACT_SQL).fetchall())
    assert_same_rows(jobs.cargo_etl_run(spark, folder).collect(), con.execute(CARGO_FACT_SQL).fetchall())
    counts = dict(tuple(r) for r in jobs.full_etl_run(spark, folder).collect())
    assert counts == {
        "atracacao_fato": con.execute(f"SELECT count(*) FROM ({BERTHING_FACT_SQL})").fetchall()[0][0],
        "carga_fato": con.execute(f"SELECT count(*) FROM ({CARGO_FACT_SQL})").fetchall()[0][0],
    }


def test_refresh_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = dict(tuple(r) for r in jobs.refresh_facts(spark, folder).collect())
    again = dict(tuple(r) for r in jobs.refresh_facts(spark, folder).collect())
    assert first == again
    lake = lake_for(spark, folder, "refresh")
    stored = spark.read.parquet(lake.berthing_fact)
    assert stored.count() == jobs.build_berthing_fact(spark, folder).count() == first["atracacao_fato"]
    assert spark.read.parquet(lake.cargo_fact).count() == jobs.build_cargo_fact(spark, folder).count()


PAGE = "https://example.com/p"


@pytest.mark.parametrize(
    "html,expected",
    [
        ('<table><tr><td>Todos os Arquivos</td><td><a href="/d/2021.zip">Clique aqui</a></td></tr></table>',
         [("https://example.com/d/2021.zip", "2021.zip")]),
        ('<table><tr><td>Carga</td><td><a href="/d/2021.zip">Clique aqui</a></td></tr></table>', []),
        ('<a href="/d/2021.zip">Clique aqui</a>', []),
        ('<table><tr><td>TODOS OS ARQUIVOS</td><td><a href="/d/2021.zip">Clique aqui</a></td></tr></table>', []),
        ("<table><tr><td class='x'>Todos os Arquivos</td><td><a href='d/2021.zip?v=2'>Clique aqui</a>"
         "<a href=\"x.zip\">outro</a></td></tr></table>",
         [("https://example.com/d/2021.zip?v=2", "2021.zip?v=2")]),
        ("", []),
        # A row after a nested table, and rows without end tags.
        ("<table><tr><td><table><tr><td>x</td></tr></table></td></tr><tr><td>Todos os Arquivos<td><a href=a.zip>Clique aqui</a>"
         "<tr><td>Carga<td><a href=b.zip>Clique aqui</a></table>", [("https://example.com/a.zip", "a.zip")]),
        ('<table><tr><td>Todos os Arquivos</td><td><a href="">Clique aqui</a></td></tr></table>', [(PAGE, "p")]),
        ('<table><!-- <tr><td>Todos os Arquivos</td><td><a href="a.zip">Clique aqui</a></td></tr> --></table>', []),
        ('<table><tr><td>Todos os Arquivos</td><td><a data-href="x.zip" href="a.zip">Clique aqui</a></td></tr></table>',
         [("https://example.com/a.zip", "a.zip")]),
    ],
)
def test_download_links_cases(spark, html, expected):
    pages = spark.createDataFrame([(PAGE, html)], "url string, html string")
    got = [(r.href, r.file_name) for r in download_links(pages).collect()]
    assert got == expected


def test_download_links_on_landed_pages(spark, folder):
    rows = jobs.download_links(spark, folder).collect()
    assert rows and all(r.href.startswith("https://") for r in rows)
    assert all(r.file_name == r.href.rsplit("/", 1)[-1] for r in rows)


def test_refresh_after_a_stopped_run_equals_a_first_build(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in jobs.refresh_facts(spark, folder).collect())
    lake = lake_for(spark, folder, "refresh")
    cargo_root = lake.cargo_fact.replace("file:", "")
    # What a run stopped midway may leave: a stale partition and a half-written file.
    stale = os.path.join(cargo_root, "ano_data_inicio_operacao=1999", "mes_data_inicio_operacao=1")
    os.makedirs(stale, exist_ok=True)
    jobs.build_cargo_fact(spark, folder).limit(3).toPandas().to_parquet(os.path.join(stale, "part-x.parquet"))
    with open(os.path.join(cargo_root, "part-half.parquet"), "wb") as fh:
        fh.write(b"PAR1")
    again = sorted(tuple(r) for r in jobs.refresh_facts(spark, folder).collect())
    assert again == first
    assert not os.path.exists(stale)
    assert spark.read.parquet(lake.cargo_fact).count() == jobs.build_cargo_fact(spark, folder).count()


def test_raw_reader_aligns_headers_and_never_raises(spark, tmp_path):
    from portlake.sources.feeds import read_feed_group

    # Made-up yearly file for the test: reordered columns, an unknown one, junk and an oversized year.
    path = tmp_path / "2023Atracacao.txt"
    path.write_bytes(
        "\ufeffCDTUP;IDAtracacao;Extra;Ano;Berço\r\n"
        'BRA;1;x;2023;"Cais; norte"\r\n'
        "BRB; 2 ;y;99999999999;\r\n"
        "BRC;x;z;20a3;Cais 3\r\n"
        'BRD;4;w;2023;"Cais ""velho"" \\ sul"\r\n'.encode("utf-8"))
    df = read_feed_group(spark, [str(path)], ["CDTUP", "IDAtracacao", "Extra", "Ano", "Berço"], BERTHINGS)
    rows = [(r.id_atracacao, r.arquivo, r.cdtup, r.ano, r.berco, r.uf) for r in df.collect()]
    assert rows == [
        (1, "2023Atracacao.txt", "BRA", 2023, "Cais; norte", None),
        (2, "2023Atracacao.txt", "BRB", None, None, None),
        (None, "2023Atracacao.txt", "BRC", None, "Cais 3", None),
        (4, "2023Atracacao.txt", "BRD", 2023, 'Cais "velho" \\ sul', None),
    ]
    assert df.columns == BERTHINGS.landed_names()


def test_refresh_after_a_year_is_republished(spark, tmp_path):
    from tests.golden import BERTHING_ROWS, golden_tables
    from tests.helpers import write_tables

    folder = write_tables(str(tmp_path / "landed"), golden_tables())
    jobs.refresh_facts(spark, folder).collect()
    # Republish 2021 with one berthing corrected and one added (made-up rows for the test).
    changed = [dict(r) for r in BERTHING_ROWS]
    changed[0]["data_inicio_operacao"] = "06/04/2021 10:00:00"
    changed.append(dict(changed[1], id_atracacao=12, data_inicio_operacao="07/07/2021 07:00:00"))
    from portlake.schemas import BERTHINGS
    from tests.golden import _table

    write_tables(folder, {"atracacao": _table(BERTHINGS, changed)})
    counts = dict(tuple(r) for r in jobs.refresh_facts(spark, folder).collect())
    lake = lake_for(spark, folder, "refresh")
    assert_same_rows(spark.read.parquet(lake.berthing_fact).collect(), jobs.build_berthing_fact(spark, folder).collect())
    stored_cargo = spark.read.parquet(lake.cargo_fact).select(*jobs.build_cargo_fact(spark, folder).columns)
    assert_same_rows(stored_cargo.collect(), jobs.build_cargo_fact(spark, folder).collect())
    assert counts["atracacao_fato"] == 11

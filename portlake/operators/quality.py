"""Data-quality checks over the landed feeds.

Each check is a distributed plan that reports problems for correction at the source: values that
fail their parsing rule, repeated rows, berthing keys republished with different content,
references that point nowhere, late-reported berthings, and why cargo rows lack a period.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions.packed import row_digest
from portlake.functions.parsing import is_present, parse_instant, parse_key
from portlake.operators.facts import berthing_periods
from portlake.operators.joins import filter_join, left_join_null_spread
from portlake.schemas import BERTHING_TIMES, BERTHINGS, CARGO, CONTAINER_ITEMS, Feed
from portlake.sources.tables import _typed_column, checked_columns


def invalid_values(raw: DataFrame, feed: Feed) -> DataFrame:
    """One row per row and checked column whose value is present but fails its rule."""
    key = feed.columns[0].name
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (is_present(name) & _typed_column(feed, name).isNull()).alias("failed"),
        )
        for name in checked_columns(feed)
    ])
    return (
        raw.select(F.col(key).alias("row_key"), F.inline(F.filter(cells, lambda c: c["failed"])))
        .select(F.lit(feed.name).alias("table_name"), "row_key", "column_name", "raw_value")
    )


def invalid_values_quarantine(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Invalid values of all four feeds; ``raws`` maps feed name to its landed rows."""
    parts = [invalid_values(raws[f.name], f) for f in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Distinct full rows occurring twice or more, with their copy count.

    Rows are grouped on a digest of their full content (nulls equal nulls), so whole rows are not shuffled. Copies are
    combined in each task before the shuffle, so a row copied very many times never concentrates in one task.
    """
    return (
        raw.select(F.col(raw.columns[0]).cast("bigint").alias("row_key"), row_digest(raw).alias("row"))
        .groupBy("row_key", "row").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table_name).alias("table_name"), "row_key", "copies")
    )


def feed_duplicates(raws: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows(raws[f.name], f.name) for f in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_berthing_versions(raw_berthings: DataFrame) -> DataFrame:
    """Berthing keys with two or more distinct full rows, and the files they come from.

    Only keys seen on two or more rows can conflict, so those are found first from the key column
    alone; full-row de-duplication then runs on their rows only.
    """
    key = "id_atracacao"
    repeated = raw_berthings.groupBy(key).count().where(F.col("count") >= 2).select(key)
    versions = filter_join(raw_berthings, repeated, key, "left_semi").distinct()
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("arquivo").alias("files"),
            F.min("arquivo").alias("first_file"),
            F.max("arquivo").alias("last_file"),
        )
        .where(F.col("versions") >= 2)
    )


def orphan_references(raw_berthings: DataFrame, raw_times: DataFrame, raw_cargo: DataFrame,
                      raw_items: DataFrame) -> DataFrame:
    """Rows whose reference points nowhere, with the reason.

    Times without a berthing (``no_berthing``), cargo whose key text is malformed or null
    (``bad_key``) or names no berthing (``no_berthing``), items naming no cargo (``no_cargo``).
    Each check is an anti join against the distinct keys of the referenced feed.
    """
    berthing_ids = raw_berthings.select("id_atracacao")
    times = (
        filter_join(raw_times.select("id_atracacao"), berthing_ids, "id_atracacao", "left_anti")
        .select(F.lit("tempos_atracacao").alias("table_name"), F.col("id_atracacao").alias("row_key"),
                F.lit("no_berthing").alias("reason"))
    )
    cargo = raw_cargo.select("id_carga", parse_key("id_atracacao").alias("id_atracacao"))
    bad = cargo.where(F.col("id_atracacao").isNull()).select(
        F.lit("carga").alias("table_name"), F.col("id_carga").alias("row_key"), F.lit("bad_key").alias("reason"))
    unknown = (
        filter_join(cargo.where(F.col("id_atracacao").isNotNull()), berthing_ids, "id_atracacao", "left_anti")
        .select(F.lit("carga").alias("table_name"), F.col("id_carga").alias("row_key"),
                F.lit("no_berthing").alias("reason"))
    )
    cargo_ids = raw_cargo.select("id_carga")
    items = (
        filter_join(raw_items.select("id_carga"), cargo_ids, "id_carga", "left_anti")
        .select(F.lit("carga_conteinerizada").alias("table_name"), F.col("id_carga").alias("row_key"),
                F.lit("no_cargo").alias("reason"))
    )
    return times.unionByName(bad).unionByName(unknown).unionByName(items)


def year_mismatch_berthings(raw_berthings: DataFrame) -> DataFrame:
    """Berthings whose file year differs from the year their operation started."""
    start_year = F.year(parse_instant("data_inicio_operacao"))
    return (
        raw_berthings.select("id_atracacao", "arquivo", "ano", start_year.alias("ano_inicio_operacao"))
        .where(F.col("ano_inicio_operacao").isNotNull() & (F.col("ano_inicio_operacao") != F.col("ano")))
    )


def cargo_period_gaps(typed_cargo: DataFrame, raw_berthings: DataFrame, fact: DataFrame,
                      typed_items: DataFrame) -> DataFrame:
    """Count cargo-fact rows without a period by reason.

    Reasons: ``bad_key`` (the key rule gives null), ``no_berthing`` (no berthing has the key),
    ``outside_years`` (berthings have it, the berthing fact does not), ``no_start`` (matched a
    berthing-fact row without operation start). A cargo row stands for as many fact rows as it
    has items (at least one) per matched berthing-fact row, so item rows are counted per key
    instead of being joined.
    """
    cargo = typed_cargo.select("id_carga", "id_atracacao")
    periods = berthing_periods(fact).select(
        "id_atracacao", "ano_data_inicio_operacao", F.lit(True).alias("__matched"))
    known = raw_berthings.select("id_atracacao").distinct().select("id_atracacao", F.lit(True).alias("__known"))
    item_counts = typed_items.groupBy("id_carga").agg(F.count(F.lit(1)).alias("__items"))
    rows = left_join_null_spread(cargo, periods, "id_atracacao", spread=["id_carga"])
    rows = left_join_null_spread(rows, known, "id_atracacao", spread=["id_carga"])
    rows = left_join_null_spread(rows, item_counts, "id_carga", spread=["id_atracacao"])
    reason = (
        F.when(F.col("id_atracacao").isNull(), F.lit("bad_key"))
        .when(F.col("__matched").isNull() & F.col("__known").isNull(), F.lit("no_berthing"))
        .when(F.col("__matched").isNull(), F.lit("outside_years"))
        .otherwise(F.lit("no_start"))
    )
    return (
        rows.where(F.col("ano_data_inicio_operacao").isNull())
        .groupBy(reason.alias("reason"))
        .agg(F.sum(F.coalesce(F.col("__items"), F.lit(1))).cast("bigint").alias("fact_rows"))
    )


# Independent forms in SQL (DuckDB dialect) over the landed tables, used to check the plans above.

def _invalid_values_sql() -> str:
    from portlake.functions.parsing import INSTANT_RULE_SQL, KEY_RULE_SQL, NUMBER_RULE_SQL, rule_sql

    rules = {"instant": INSTANT_RULE_SQL, "number": NUMBER_RULE_SQL, "ref": KEY_RULE_SQL}
    parts = []
    for feed in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS):
        key = feed.columns[0].name
        for c in feed.columns:
            if c.kind in rules:
                parts.append(
                    f"SELECT '{feed.name}' AS table_name, {key} AS row_key, '{c.name}' AS column_name, "
                    f"{c.name} AS raw_value FROM {feed.name} WHERE {c.name} IS NOT NULL AND {c.name} <> '' "
                    f"AND {rule_sql(rules[c.kind], c.name)} IS NULL"
                )
    return " UNION ALL ".join(parts)


def _feed_duplicates_sql() -> str:
    parts = []
    for feed in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS):
        cols = feed.landed_names()
        parts.append(
            f"SELECT '{feed.name}' AS table_name, CAST({cols[0]} AS BIGINT) AS row_key, count(*) AS copies "
            f"FROM {feed.name} GROUP BY {', '.join(cols)} HAVING count(*) >= 2"
        )
    return " UNION ALL ".join(parts)


INVALID_VALUES_QUARANTINE_SQL = _invalid_values_sql()
FEED_DUPLICATES_SQL = _feed_duplicates_sql()

CONFLICTING_BERTHING_VERSIONS_SQL = """
SELECT id_atracacao, count(*) AS versions, count(DISTINCT arquivo) AS files,
       min(arquivo) AS first_file, max(arquivo) AS last_file
FROM (SELECT DISTINCT * FROM atracacao) GROUP BY id_atracacao HAVING count(*) >= 2
"""


def _orphans_sql() -> str:
    from portlake.functions.parsing import KEY_RULE_SQL, rule_sql

    k = rule_sql(KEY_RULE_SQL, "c.id_atracacao")
    return f"""
SELECT 'tempos_atracacao' AS table_name, t.id_atracacao AS row_key, 'no_berthing' AS reason
FROM tempos_atracacao t WHERE NOT EXISTS (SELECT 1 FROM atracacao a WHERE a.id_atracacao = t.id_atracacao)
UNION ALL
SELECT 'carga', c.id_carga, 'bad_key' FROM carga c WHERE {k} IS NULL
UNION ALL
SELECT 'carga', c.id_carga, 'no_berthing' FROM carga c
WHERE {k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM atracacao a WHERE a.id_atracacao = {k})
UNION ALL
SELECT 'carga_conteinerizada', i.id_carga, 'no_cargo' FROM carga_conteinerizada i
WHERE NOT EXISTS (SELECT 1 FROM carga c WHERE c.id_carga = i.id_carga)
"""


ORPHAN_REFERENCES_SQL = _orphans_sql()


def _year_mismatch_sql() -> str:
    from portlake.functions.parsing import INSTANT_RULE_SQL, rule_sql

    y = f"CAST(year({rule_sql(INSTANT_RULE_SQL, 'data_inicio_operacao')}) AS INTEGER)"
    return (f"SELECT id_atracacao, arquivo, ano, {y} AS ano_inicio_operacao FROM atracacao "
            f"WHERE {y} IS NOT NULL AND {y} <> ano")


YEAR_MISMATCH_BERTHINGS_SQL = _year_mismatch_sql()


def _period_gaps_sql() -> str:
    from portlake.functions.parsing import KEY_RULE_SQL, rule_sql
    from portlake.operators.facts import BERTHING_FACT_SQL

    return f"""
WITH fact AS ({BERTHING_FACT_SQL}),
c AS (SELECT id_carga, {rule_sql(KEY_RULE_SQL, 'id_atracacao')} AS k FROM carga),
f AS (
  SELECT c.id_carga, c.k, fa.id_atracacao AS matched, fa.ano_data_inicio_operacao AS ano
  FROM c LEFT JOIN fact fa ON c.k = fa.id_atracacao
  LEFT JOIN carga_conteinerizada i ON c.id_carga = i.id_carga
)
SELECT CASE WHEN k IS NULL THEN 'bad_key'
            WHEN matched IS NULL AND NOT EXISTS (SELECT 1 FROM atracacao a WHERE a.id_atracacao = f.k)
              THEN 'no_berthing'
            WHEN matched IS NULL THEN 'outside_years'
            ELSE 'no_start' END AS reason,
       count(*) AS fact_rows
FROM f WHERE ano IS NULL GROUP BY 1
"""


CARGO_PERIOD_GAPS_SQL = _period_gaps_sql()


def feed_header_check(members: DataFrame) -> DataFrame:
    """Header of every expanded feed member against the expected raw headers.

    ``members`` is an archive listing with member statuses and header lines (see
    :func:`portlake.sources.archives.archive_members`). Per feed member: the expected headers it
    lacks (expected order), the headers not expected (file order), and whether the expected
    headers present appear out of order.
    """
    feeds = (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)
    member = F.col("member")
    feed_name = F.lit(None).cast("string")
    expected = F.lit(None).cast("array<string>")
    for f in reversed(feeds):
        hit = member.rlike(f.file_regex())
        feed_name = F.when(hit, F.lit(f.name)).otherwise(feed_name)
        expected = F.when(hit, F.array(*[F.lit(h) for h in f.headers])).otherwise(expected)
    rows = members.where(F.col("status") == "ok").select(
        "path", "member", feed_name.alias("feed"), expected.alias("__expected"),
        F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("__header"),
    ).where(F.col("feed").isNotNull())
    exp, head = F.col("__expected"), F.col("__header")
    present_in_file_order = F.filter(head, lambda h: F.array_contains(exp, h))
    present_in_expected_order = F.filter(exp, lambda e: F.array_contains(head, e))
    return rows.select(
        "path",
        "member",
        "feed",
        F.filter(exp, lambda e: ~F.array_contains(head, e)).alias("missing"),
        F.filter(head, lambda h: ~F.array_contains(exp, h)).alias("extra"),
        (present_in_file_order != present_in_expected_order).alias("reordered"),
    )


# Each duration of the times feed and the instants it spans, in hours.
DURATION_SPANS = (
    ("tempo_espera_atracacao", "data_chegada", "data_atracacao"),
    ("tempo_espera_inicio_operacao", "data_atracacao", "data_inicio_operacao"),
    ("tempo_operacao", "data_inicio_operacao", "data_termino_operacao"),
    ("tempo_espera_desatracacao", "data_termino_operacao", "data_desatracacao"),
    ("tempo_atracado", "data_atracacao", "data_desatracacao"),
    ("tempo_estadia", "data_chegada", "data_desatracacao"),
)
DURATION_TOLERANCE_HOURS = 0.01


def duration_instant_mismatch(fact: DataFrame, tolerance_hours: float = DURATION_TOLERANCE_HOURS) -> DataFrame:
    """Berthing-fact durations that disagree with the hours between the instants they span.

    The feed reports durations and instants separately; a corrected unberthing time or a typo in
    either shows up here. One row per fact row and duration whose reported hours and both instants
    are present and differ by more than ``tolerance_hours``.
    """
    cells = F.array(*[
        F.struct(
            F.lit(duration).alias("duration"),
            F.col(duration).alias("reported_hours"),
            (F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(3_600_000_000.0)).alias("instant_hours"),
        )
        for duration, start, end in DURATION_SPANS
    ])
    exploded = fact.select("id_atracacao", F.inline(cells))
    diff = F.abs(F.col("reported_hours").cast("double") - F.col("instant_hours"))
    return exploded.where(diff > F.lit(tolerance_hours)).select(
        "id_atracacao", "duration", "reported_hours", "instant_hours",
        (F.col("reported_hours").cast("double") - F.col("instant_hours")).alias("difference_hours"))


def _duration_mismatch_sql() -> str:
    from portlake.operators.facts import BERTHING_FACT_SQL

    parts = []
    for duration, start, end in DURATION_SPANS:
        hours = f"date_diff('microsecond', {start}, {end}) / 3600000000.0"
        parts.append(
            f"SELECT id_atracacao, '{duration}' AS duration, {duration} AS reported_hours, {hours} AS instant_hours, "
            f"CAST({duration} AS DOUBLE) - {hours} AS difference_hours FROM fact "
            f"WHERE abs(CAST({duration} AS DOUBLE) - {hours}) > {DURATION_TOLERANCE_HOURS}"
        )
    return f"WITH fact AS ({BERTHING_FACT_SQL}) " + " UNION ALL ".join(parts)


DURATION_INSTANT_MISMATCH_SQL = _duration_mismatch_sql()

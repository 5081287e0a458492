"""Reports over the facts: cargo tonnage and commodities, container fan-out, berth and vessel activity.

All are grouped aggregations with map-side partial aggregation, so a hot port, commodity or
vessel is combined inside each task before the shuffle. Where a report needs a per-group order
(top commodities, vessel call sequence), the ordered step runs on pre-aggregated or bounded
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions.rules import is_containerized
from portlake.operators.facts import berthing_periods
from portlake.operators.joins import filter_join, left_join_null_spread
from portlake.plans.reports import exact_mean

SUM_TYPE = "decimal(38,6)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_TYPE)


# -- cargo -------------------------------------------------------------------------------------

def cargo_tonnage_by_port_month(typed_cargo: DataFrame, fact: DataFrame) -> DataFrame:
    """Cargo count, gross tonnage and TEU per port, operation month and direction.

    Each distinct cargo key counts once per group, with its largest gross weight and TEU there.
    Container items only repeat a cargo row within the same group, so they cannot change the
    result and are not joined: the plan is cargo joined to the berthing periods, then a two-level
    aggregation (per cargo key, then per group), both combined map-side.
    """
    rows = left_join_null_spread(
        typed_cargo.select("id_carga", "id_atracacao", "sentido", "vl_peso_carga_bruta", "teu"),
        berthing_periods(fact),
        "id_atracacao",
        spread=["id_carga"],
    )
    keys = [F.col("porto_atracacao"), F.col("ano_data_inicio_operacao").alias("ano"),
            F.col("mes_data_inicio_operacao").alias("mes"), F.col("sentido")]
    per_cargo = rows.groupBy(*keys, "id_carga").agg(
        F.max("vl_peso_carga_bruta").alias("gross"), F.max("teu").alias("teu"))
    return per_cargo.groupBy("porto_atracacao", "ano", "mes", "sentido").agg(
        F.count("id_carga").alias("cargo_count"),
        _sum("gross").alias("gross_weight"),
        _sum("teu").alias("teu"),
    )


def net_weight_by_commodity_year(cargo_fact: DataFrame) -> DataFrame:
    """Row count and net tonnage per effective commodity code and operation year, at item grain."""
    return cargo_fact.groupBy(
        "cd_mercadoria", F.col("ano_data_inicio_operacao").alias("ano")
    ).agg(F.count(F.lit(1)).alias("fact_rows"), _sum("peso_liquido_carga").alias("net_weight"))


def top_commodities_by_port(cargo_fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` heaviest effective commodities per port and operation year by net weight.

    Net weight is first summed per port, year and code; the ranking window then sees one row per
    code, and Spark applies the rank limit inside each task before the window's shuffle.
    """
    totals = (
        cargo_fact.where(
            F.col("porto_atracacao").isNotNull()
            & F.col("ano_data_inicio_operacao").isNotNull()
            & F.col("cd_mercadoria").isNotNull()
        )
        .groupBy("porto_atracacao", F.col("ano_data_inicio_operacao").alias("ano"), "cd_mercadoria")
        .agg(_sum("peso_liquido_carga").alias("net_weight"))
    )
    w = Window.partitionBy("porto_atracacao", "ano").orderBy(
        F.col("net_weight").desc_nulls_last(), F.col("cd_mercadoria").asc())
    return (
        totals.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("porto_atracacao", "ano", "rank", "cd_mercadoria", "net_weight")
    )


def _containerized_ids(typed_cargo: DataFrame) -> DataFrame:
    return typed_cargo.where(is_containerized("conteiner_estado")).select("id_carga").distinct()


def container_item_fanout(typed_cargo: DataFrame, typed_items: DataFrame) -> DataFrame:
    """Number of container cargo keys per count of item rows (zero included)."""
    counts = typed_items.groupBy("id_carga").agg(F.count(F.lit(1)).alias("n_items"))
    return (
        _containerized_ids(typed_cargo)
        .join(counts, "id_carga", "left")
        .select(F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"))
        .groupBy("n_items")
        .agg(F.count(F.lit(1)).alias("cargo_count"))
    )


def containerised_without_items(typed_cargo: DataFrame, typed_items: DataFrame) -> DataFrame:
    """Container cargo keys with no item row."""
    return filter_join(_containerized_ids(typed_cargo), typed_items.select("id_carga"), "id_carga", "left_anti")


# -- berthings ---------------------------------------------------------------------------------

def berthings_by_port_month(fact: DataFrame) -> DataFrame:
    """Berthing count and mean wait, berthed and total stay hours per port and operation month."""
    return fact.groupBy(
        "porto_atracacao",
        F.col("ano_data_inicio_operacao").alias("ano"),
        F.col("mes_data_inicio_operacao").alias("mes"),
    ).agg(
        F.count(F.lit(1)).alias("berthings"),
        exact_mean("tempo_espera_atracacao").alias("mean_wait"),
        exact_mean("tempo_atracado").alias("mean_berthed"),
        exact_mean("tempo_estadia").alias("mean_stay"),
    )


def berth_hours_by_month(fact: DataFrame) -> DataFrame:
    """Berthings and hours berthed per berth and operation month."""
    return fact.groupBy(
        "cdtup",
        "id_berco",
        F.col("ano_data_inicio_operacao").alias("ano"),
        F.col("mes_data_inicio_operacao").alias("mes"),
    ).agg(F.count(F.lit(1)).alias("berthings"), _sum("tempo_atracado").alias("hours_berthed"))


def _vessel_calls(fact: DataFrame) -> DataFrame:
    return fact.where(
        F.col("numero_imo").isNotNull() & (F.col("numero_imo") != F.lit("0"))
        & F.col("data_atracacao").isNotNull()
    )


def vessel_call_summary(fact: DataFrame) -> DataFrame:
    """Calls, distinct ports and berthed hours per vessel and berthing year."""
    return (
        _vessel_calls(fact)
        .groupBy("numero_imo", F.year("data_atracacao").alias("ano"))
        .agg(
            F.countDistinct("id_atracacao").alias("calls"),
            F.countDistinct("porto_atracacao").alias("ports"),
            _sum("tempo_atracado").alias("hours_berthed"),
        )
    )


def vessel_port_sequence(fact: DataFrame) -> DataFrame:
    """Each vessel's calls in time order, with the previous port and the hours since leaving it.

    A vessel may account for a large share of all calls, so its calls are never ordered in one
    task. Calls are numbered within vessel-days (a vessel calls a handful of times a day at
    most); a per-vessel running total over the day summaries, at most one row per calendar day,
    turns those into vessel-wide numbers and hands each day the last call of the day before.
    """
    order = [F.col("data_atracacao"), F.col("id_atracacao"), F.col("data_desatracacao").asc_nulls_last(),
             F.col("porto_atracacao").asc_nulls_last()]
    # Equal rows share vessel and day, so one exchange on (vessel, day) serves the full-row
    # de-duplication, the in-day window and the day summaries alike.
    calls = (
        _vessel_calls(fact).select("*", F.to_date("data_atracacao").alias("__day"))
        .repartition("numero_imo", "__day")
        .distinct()
        .select("numero_imo", "id_atracacao", "data_atracacao", "data_desatracacao", "porto_atracacao", "__day")
    )
    in_day = Window.partitionBy("numero_imo", "__day").orderBy(*order)
    local = calls.select(
        "*",
        F.row_number().over(in_day).alias("__local_seq"),
        F.lag("porto_atracacao").over(in_day).alias("__prev_porto"),
        F.lag("data_desatracacao").over(in_day).alias("__prev_left"),
    )
    last_key = F.struct(
        F.col("data_atracacao"), F.col("id_atracacao"), F.col("data_desatracacao").isNull(),
        F.col("data_desatracacao"), F.col("porto_atracacao").isNull(), F.col("porto_atracacao"))
    days = calls.groupBy("numero_imo", "__day").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max_by("porto_atracacao", last_key).alias("__last_porto"),
        F.max_by("data_desatracacao", last_key).alias("__last_left"),
    )
    by_day = Window.partitionBy("numero_imo").orderBy("__day")
    days = days.select(
        "numero_imo", "__day",
        F.coalesce(F.sum("__n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last_porto").over(by_day).alias("__day_prev_porto"),
        F.lag("__last_left").over(by_day).alias("__day_prev_left"),
        F.lag("__day").over(by_day).alias("__prev_day"),
    )
    joined = local.join(days, ["numero_imo", "__day"])
    first_of_day = F.col("__local_seq") == 1
    prev_porto = F.when(first_of_day, F.col("__day_prev_porto")).otherwise(F.col("__prev_porto"))
    prev_left = F.when(first_of_day, F.col("__day_prev_left")).otherwise(F.col("__prev_left"))
    has_prev = ~first_of_day | F.col("__prev_day").isNotNull()
    hours = F.when(
        has_prev,
        F.expr("timestampdiff(MICROSECOND, __prev_left_value, data_atracacao)") / F.lit(3_600_000_000.0),
    )
    return (
        joined.select("*", prev_left.alias("__prev_left_value"))
        .select(
            "numero_imo",
            (F.col("__offset") + F.col("__local_seq")).cast("int").alias("seq"),
            "id_atracacao",
            "data_atracacao",
            "porto_atracacao",
            F.when(has_prev, prev_porto).alias("previous_porto"),
            hours.alias("hours_since_previous"),
        )
    )


# Independent forms in SQL (DuckDB dialect) over the landed tables, used to check the plans above.

def _over_cargo_fact(body: str) -> str:
    from portlake.operators.facts import CARGO_FACT_SQL

    return f"WITH cf AS ({CARGO_FACT_SQL}) {body}"


def _over_berthing_fact(body: str) -> str:
    from portlake.operators.facts import BERTHING_FACT_SQL

    return f"WITH fact AS ({BERTHING_FACT_SQL}) {body}"


CARGO_TONNAGE_BY_PORT_MONTH_SQL = _over_cargo_fact("""
, per AS (
  SELECT porto_atracacao, ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes, sentido,
         id_carga, max(vl_peso_carga_bruta) AS g, max(teu) AS t
  FROM cf GROUP BY 1, 2, 3, 4, 5)
SELECT porto_atracacao, ano, mes, sentido, count(id_carga) AS cargo_count,
       CAST(sum(g) AS DECIMAL(38,6)) AS gross_weight, CAST(sum(t) AS DECIMAL(38,6)) AS teu
FROM per GROUP BY 1, 2, 3, 4
""")

NET_WEIGHT_BY_COMMODITY_YEAR_SQL = _over_cargo_fact("""
SELECT cd_mercadoria, ano_data_inicio_operacao AS ano, count(*) AS fact_rows,
       CAST(sum(peso_liquido_carga) AS DECIMAL(38,6)) AS net_weight
FROM cf GROUP BY 1, 2
""")

TOP_COMMODITIES_BY_PORT_SQL = _over_cargo_fact("""
, t AS (
  SELECT porto_atracacao, ano_data_inicio_operacao AS ano, cd_mercadoria,
         CAST(sum(peso_liquido_carga) AS DECIMAL(38,6)) AS net_weight
  FROM cf WHERE porto_atracacao IS NOT NULL AND ano_data_inicio_operacao IS NOT NULL
    AND cd_mercadoria IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY porto_atracacao, ano
                                   ORDER BY net_weight DESC NULLS LAST, cd_mercadoria ASC) AS rk FROM t)
SELECT porto_atracacao, ano, CAST(rk AS INTEGER) AS rank, cd_mercadoria, net_weight FROM r WHERE rk <= 5
""")

_CONTAINERIZED_IDS_SQL = (
    "SELECT DISTINCT id_carga FROM carga WHERE conteiner_estado IS NOT NULL AND conteiner_estado <> 'Vazio'"
)

CONTAINER_ITEM_FANOUT_SQL = f"""
WITH ids AS ({_CONTAINERIZED_IDS_SQL}),
n AS (SELECT ids.id_carga, count(i.id_carga) AS n_items FROM ids
      LEFT JOIN carga_conteinerizada i ON i.id_carga = ids.id_carga GROUP BY ids.id_carga)
SELECT n_items, count(*) AS cargo_count FROM n GROUP BY n_items
"""

CONTAINERISED_WITHOUT_ITEMS_SQL = f"""
SELECT id_carga FROM ({_CONTAINERIZED_IDS_SQL}) ids
WHERE NOT EXISTS (SELECT 1 FROM carga_conteinerizada i WHERE i.id_carga = ids.id_carga)
"""

BERTHINGS_BY_PORT_MONTH_SQL = _over_berthing_fact("""
SELECT porto_atracacao, ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes,
       count(*) AS berthings,
       CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait,
       CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS mean_berthed,
       CAST(sum(tempo_estadia) AS DOUBLE) / count(tempo_estadia) AS mean_stay
FROM fact GROUP BY 1, 2, 3
""")

BERTH_HOURS_BY_MONTH_SQL = _over_berthing_fact("""
SELECT cdtup, id_berco, ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes,
       count(*) AS berthings, CAST(sum(tempo_atracado) AS DECIMAL(38,6)) AS hours_berthed
FROM fact GROUP BY 1, 2, 3, 4
""")

_VESSEL_CALLS_SQL = "numero_imo IS NOT NULL AND numero_imo <> '0' AND data_atracacao IS NOT NULL"

VESSEL_CALL_SUMMARY_SQL = _over_berthing_fact(f"""
SELECT numero_imo, CAST(year(data_atracacao) AS INTEGER) AS ano, count(DISTINCT id_atracacao) AS calls,
       count(DISTINCT porto_atracacao) AS ports, CAST(sum(tempo_atracado) AS DECIMAL(38,6)) AS hours_berthed
FROM fact WHERE {_VESSEL_CALLS_SQL} GROUP BY 1, 2
""")

VESSEL_PORT_SEQUENCE_SQL = _over_berthing_fact(f"""
, d AS (SELECT DISTINCT * FROM fact WHERE {_VESSEL_CALLS_SQL}),
s AS (
  SELECT numero_imo, row_number() OVER w AS seq, id_atracacao, data_atracacao, porto_atracacao,
         lag(porto_atracacao) OVER w AS previous_porto, lag(data_desatracacao) OVER w AS prev_left
  FROM d
  WINDOW w AS (PARTITION BY numero_imo ORDER BY data_atracacao, id_atracacao,
                data_desatracacao NULLS LAST, porto_atracacao NULLS LAST))
SELECT numero_imo, CAST(seq AS INTEGER) AS seq, id_atracacao, data_atracacao, porto_atracacao, previous_porto,
       date_diff('microsecond', prev_left, data_atracacao) / 3600000000.0 AS hours_since_previous
FROM s
""")


def berth_occupancy_by_month(fact: DataFrame) -> DataFrame:
    """Share of each calendar month a berth was occupied, from berthing to unberthing.

    Each distinct call (berth, berthing key and its two instants; repeated rows count once) is split
    at month boundaries, so a call over a month's end counts in both months (a call ending exactly
    at midnight of the 1st does not count in the new month). The split is bounded by
    the months a call spans, never by the data. ``occupancy`` is occupied hours over the month's
    hours; overlapping calls at one berth can push it above one, which flags conflicting records.
    """
    calls = (
        fact.where(
            F.col("data_atracacao").isNotNull() & F.col("data_desatracacao").isNotNull()
            & (F.col("data_desatracacao") > F.col("data_atracacao"))
        )
        .select("cdtup", "id_berco", "id_atracacao", "data_atracacao", "data_desatracacao")
        .distinct()
    )
    months = F.sequence(
        F.trunc(F.to_date("data_atracacao"), "month"),
        F.trunc(F.to_date("data_desatracacao"), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    per_month = calls.select("*", F.explode(months).alias("__month"))
    start = F.col("__month").cast("timestamp_ntz")
    end = F.add_months(F.col("__month"), 1).cast("timestamp_ntz")
    overlap = F.expr(
        "timestampdiff(MICROSECOND, greatest(data_atracacao, __start), least(data_desatracacao, __end))"
    ) / F.lit(3_600_000_000.0)
    hours_in_month = F.dayofmonth(F.last_day("__month")) * F.lit(24.0)
    return (
        per_month.select("*", start.alias("__start"), end.alias("__end"))
        .select("cdtup", "id_berco", F.year("__month").alias("ano"), F.month("__month").alias("mes"),
                overlap.alias("__hours"), hours_in_month.alias("__month_hours"))
        .where(F.col("__hours") > 0)
        .groupBy("cdtup", "id_berco", "ano", "mes")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("__hours").alias("occupied_hours"),
             F.first("__month_hours").alias("__month_hours"))
        .select("cdtup", "id_berco", "ano", "mes", "calls", "occupied_hours",
                (F.col("occupied_hours") / F.col("__month_hours")).alias("occupancy"))
    )


BERTH_OCCUPANCY_BY_MONTH_SQL = _over_berthing_fact("""
, calls AS (
  SELECT DISTINCT cdtup, id_berco, id_atracacao, data_atracacao, data_desatracacao FROM fact
  WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL AND data_desatracacao > data_atracacao),
m AS (
  SELECT *, unnest(generate_series(date_trunc('month', data_atracacao), date_trunc('month', data_desatracacao),
                                   INTERVAL 1 MONTH)) AS month_start FROM calls),
h AS (
  SELECT cdtup, id_berco, CAST(year(month_start) AS INTEGER) AS ano, CAST(month(month_start) AS INTEGER) AS mes,
         date_diff('microsecond', greatest(data_atracacao, month_start),
                   least(data_desatracacao, month_start + INTERVAL 1 MONTH)) / 3600000000.0 AS hours,
         date_diff('hour', month_start, month_start + INTERVAL 1 MONTH) AS month_hours
  FROM m)
SELECT cdtup, id_berco, ano, mes, count(*) AS calls, sum(hours) AS occupied_hours,
       sum(hours) / max(month_hours) AS occupancy
FROM h WHERE hours > 0 GROUP BY 1, 2, 3, 4
""")


def navigation_mix_by_port_year(typed_cargo: DataFrame, fact: DataFrame) -> DataFrame:
    """Cargo count, gross tonnage and tonnage share per navigation type, port and operation year.

    Each distinct cargo key counts once per group with its largest gross weight there; item rows
    only repeat a cargo inside its group, so they are not joined. The share divides by the
    port-year total over the few navigation types of that port and year (a window over the
    aggregated rows); it is null when the port-year has no weight.
    """
    rows = left_join_null_spread(
        typed_cargo.select("id_carga", "id_atracacao", "tipo_navegacao", "vl_peso_carga_bruta"),
        berthing_periods(fact),
        "id_atracacao",
        spread=["id_carga"],
    ).where(F.col("porto_atracacao").isNotNull() & F.col("ano_data_inicio_operacao").isNotNull())
    per_cargo = rows.groupBy(
        "porto_atracacao", F.col("ano_data_inicio_operacao").alias("ano"), "tipo_navegacao", "id_carga"
    ).agg(F.max("vl_peso_carga_bruta").alias("gross"))
    totals = per_cargo.groupBy("porto_atracacao", "ano", "tipo_navegacao").agg(
        F.count("id_carga").alias("cargo_count"), _sum("gross").alias("gross_weight"))
    port_year = Window.partitionBy("porto_atracacao", "ano")
    share = F.try_divide(F.col("gross_weight").cast("double"),
                         F.sum("gross_weight").over(port_year).cast("double"))
    return totals.select("porto_atracacao", "ano", "tipo_navegacao", "cargo_count", "gross_weight",
                         share.alias("weight_share"))


NAVIGATION_MIX_BY_PORT_YEAR_SQL = _over_cargo_fact("""
, per AS (
  SELECT porto_atracacao, ano_data_inicio_operacao AS ano, tipo_navegacao, id_carga,
         max(vl_peso_carga_bruta) AS g
  FROM cf WHERE porto_atracacao IS NOT NULL AND ano_data_inicio_operacao IS NOT NULL
  GROUP BY 1, 2, 3, 4),
t AS (
  SELECT porto_atracacao, ano, tipo_navegacao, count(id_carga) AS cargo_count,
         CAST(sum(g) AS DECIMAL(38,6)) AS gross_weight
  FROM per GROUP BY 1, 2, 3)
SELECT porto_atracacao, ano, tipo_navegacao, cargo_count, gross_weight,
       CAST(gross_weight AS DOUBLE) / NULLIF(CAST(sum(gross_weight) OVER (PARTITION BY porto_atracacao, ano) AS DOUBLE), 0)
         AS weight_share
FROM t
""")


def container_throughput_by_port_month(typed_cargo: DataFrame, fact: DataFrame) -> DataFrame:
    """Containers and TEU per port, operation month and container state (full or empty alike).

    Every cargo row with a container state counts, empty containers included; the state is kept as
    written. Each distinct cargo key counts once per group, with its largest quantity (one where none is given) and TEU
    there; item rows only repeat a cargo inside its group, so they are not joined.
    """
    rows = left_join_null_spread(
        typed_cargo.where(F.col("conteiner_estado").isNotNull())
        .select("id_carga", "id_atracacao", "conteiner_estado", "qt_carga", "teu"),
        berthing_periods(fact),
        "id_atracacao",
        spread=["id_carga"],
    )
    per_cargo = rows.groupBy(
        "porto_atracacao", F.col("ano_data_inicio_operacao").alias("ano"),
        F.col("mes_data_inicio_operacao").alias("mes"), "conteiner_estado", "id_carga",
    ).agg(F.coalesce(F.max("qt_carga"), F.lit(1)).alias("quantity"), F.max("teu").alias("teu"))
    return per_cargo.groupBy("porto_atracacao", "ano", "mes", "conteiner_estado").agg(
        F.sum("quantity").cast("long").alias("containers"), _sum("teu").alias("teu"))


CONTAINER_THROUGHPUT_BY_PORT_MONTH_SQL = _over_cargo_fact("""
, per AS (
  SELECT porto_atracacao, ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes, conteiner_estado,
         id_carga, coalesce(max(qt_carga), 1) AS n, max(teu) AS t
  FROM cf WHERE conteiner_estado IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT porto_atracacao, ano, mes, conteiner_estado, CAST(trunc(sum(n)) AS BIGINT) AS containers,
       CAST(sum(t) AS DECIMAL(38,6)) AS teu
FROM per GROUP BY 1, 2, 3, 4
""")


def port_wait_trend_by_year(fact: DataFrame) -> DataFrame:
    """Berthings and mean wait to berth per port and operation year, with the change from the
    previous calendar year (null when that year has no row or no mean).

    The year-over-year step is a window per port over its yearly rows, one per year, so its groups
    are bounded by the calendar.
    """
    yearly = (
        fact.where(F.col("porto_atracacao").isNotNull() & F.col("ano_data_inicio_operacao").isNotNull())
        .groupBy("porto_atracacao", F.col("ano_data_inicio_operacao").alias("ano"))
        .agg(F.count(F.lit(1)).alias("berthings"), exact_mean("tempo_espera_atracacao").alias("mean_wait"))
    )
    by_year = Window.partitionBy("porto_atracacao").orderBy("ano")
    previous_year = F.lag("ano").over(by_year)
    previous_mean = F.lag("mean_wait").over(by_year)
    change = F.when(previous_year == F.col("ano") - 1, F.col("mean_wait") - previous_mean)
    return yearly.select("porto_atracacao", "ano", "berthings", "mean_wait", change.alias("mean_wait_change"))


PORT_WAIT_TREND_BY_YEAR_SQL = _over_berthing_fact("""
, y AS (
  SELECT porto_atracacao, ano_data_inicio_operacao AS ano, count(*) AS berthings,
         CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait
  FROM fact WHERE porto_atracacao IS NOT NULL AND ano_data_inicio_operacao IS NOT NULL GROUP BY 1, 2)
SELECT porto_atracacao, ano, berthings, mean_wait,
       CASE WHEN lag(ano) OVER w = ano - 1 THEN mean_wait - lag(mean_wait) OVER w END AS mean_wait_change
FROM y WINDOW w AS (PARTITION BY porto_atracacao ORDER BY ano)
""")

"""Single stages of the fact builds and the report, each run on its own over the landed tables.

Each job is the very operator the full builds use, so one stage can be inspected in isolation:
what the year filters keep, how each join fans out, what a rule makes of the raw text, what the
sinks store and read back. Every job takes the session and the landed-tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions.parsing import format_instant, parse_key
from portlake.functions.rules import effective_commodity as commodity_rule
from portlake.functions.rules import is_containerized as containerized_rule
from portlake.functions.rules import locality_bucket as locality_rule
from portlake.functions.rules import net_weight as net_weight_rule
from portlake.functions.rules import operation_period as period_rule
from portlake.operators import facts as fact_ops
from portlake.plans import jobs, reports
from portlake.plans.lake import lake_for
from portlake.plans.pipelines import expand_archives
from portlake.plans.sinks import scan_parquet as read_parquet_fact
from portlake.plans.sinks import scan_parquet_partitioned as read_partitioned_fact
from portlake.plans.sinks import sink_parquet as write_parquet_fact
from portlake.plans.sinks import sink_parquet_partitioned as write_partitioned_fact
from portlake.schemas import (
    BERTHINGS,
    DURATIONS,
    INSTANTS,
    PERIOD_COLUMNS,
    berthing_fact_schema,
    cargo_fact_schema,
)
from portlake.sources import archives, feeds


def _lake(spark: SparkSession, tables_dir: str):
    return lake_for(spark, tables_dir, "steps")


# -- sources and sinks -------------------------------------------------------------------------

def archive_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``.zip`` files of the archive listing, accepted when their stem has four characters."""
    return archives.archive_select(jobs.archive_listing(spark, tables_dir))


def union_yearly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthing rows of all expanded yearly files, united by header name."""
    lake = _lake(spark, tables_dir)
    members = expand_archives(spark, jobs.archive_listing(spark, tables_dir), lake)
    return feeds.read_feed(spark, members, lake.raw_unzipped, BERTHINGS)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored berthing fact; the rows it then holds."""
    path = _lake(spark, tables_dir).berthing_fact
    write_parquet_fact(jobs.build_berthing_fact(spark, tables_dir), path)
    return spark.read.parquet(path)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored berthing fact read with its declared schema (stored first when absent)."""
    path = _lake(spark, tables_dir).berthing_fact
    write_parquet_fact(jobs.build_berthing_fact(spark, tables_dir), path)
    return read_parquet_fact(spark, path, berthing_fact_schema())


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored cargo fact; rows per partition folder, the null period included."""
    path = _lake(spark, tables_dir).cargo_fact
    write_partitioned_fact(jobs.labelled_cargo_fact(spark, tables_dir), path, PERIOD_COLUMNS)
    stored = spark.read.parquet(path)
    return stored.groupBy(*PERIOD_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def scan_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cargo fact with year and month recovered from folder names, in published column order."""
    path = _lake(spark, tables_dir).cargo_fact
    write_partitioned_fact(jobs.labelled_cargo_fact(spark, tables_dir), path, PERIOD_COLUMNS)
    return read_partitioned_fact(spark, path, cargo_fact_schema())


# -- filters, rules and projections ------------------------------------------------------------

def filter_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed berthings whose file year is 2021 to 2023."""
    return fact_ops.filter_year_range(jobs.berthings(spark, tables_dir))


def filter_year_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthing-fact rows whose operation year is 2021 or 2023."""
    return reports.filter_year_set(jobs.build_berthing_fact(spark, tables_dir))


def project_berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 published columns of the berthing fact."""
    return jobs.build_berthing_fact(spark, tables_dir)


def project_cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 published columns of the cargo fact."""
    return jobs.build_cargo_fact(spark, tables_dir)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each berthing's five instants parsed to zone-less timestamps."""
    return jobs.berthings(spark, tables_dir).select("id_atracacao", *INSTANTS)


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each berthing's five parsed instants written as ``dd-MM-yyyy HH:mm:ss``."""
    return jobs.berthings(spark, tables_dir).select(
        "id_atracacao", *[format_instant(n).alias(n) for n in INSTANTS])


def operation_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each berthing's operation start with its year and month."""
    year, month = period_rule("data_inicio_operacao")
    return jobs.berthings(spark, tables_dir).select(
        "id_atracacao", "data_inicio_operacao", year.alias("ano"), month.alias("mes"))


def cast_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cargo row's berthing key text and the integer key it gives."""
    raw = jobs.raw_feed(spark, tables_dir, jobs.CARGO)
    return raw.select("id_carga", F.col("id_atracacao").alias("id_atracacao_texto"),
                      parse_key("id_atracacao").alias("id_atracacao"))


def is_containerized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cargo row's container state and whether it counts as containerised."""
    return jobs.raw_feed(spark, tables_dir, jobs.CARGO).select(
        "id_carga", "conteiner_estado", containerized_rule("conteiner_estado").alias("conteinerizada"))


def _cargo_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.join_cargo_items(jobs.cargo(spark, tables_dir), jobs.container_items(spark, tables_dir))


def net_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net weight per cargo and item row: the item's weight for containers, else the gross weight."""
    return _cargo_with_items(spark, tables_dir).select(
        "id_carga", "conteiner_estado", "vl_peso_carga_conteinerizada", "vl_peso_carga_bruta",
        net_weight_rule("conteiner_estado", "vl_peso_carga_conteinerizada", "vl_peso_carga_bruta")
        .alias("peso_liquido_carga"))


def effective_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity per cargo and item row: the item's code for containers, else the cargo's."""
    return _cargo_with_items(spark, tables_dir).select(
        "id_carga", "conteiner_estado", "cd_mercadoria_conteinerizada",
        F.col("cd_mercadoria").alias("cd_mercadoria_carga"),
        commodity_rule("conteiner_estado", "cd_mercadoria_conteinerizada", "cd_mercadoria").alias("cd_mercadoria"))


def locality_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each berthing-fact row's state, region and report locality."""
    return jobs.build_berthing_fact(spark, tables_dir).select(
        "id_atracacao", "uf", "sguf", "regiao_geografica", locality_rule().alias("localidade"))


# -- joins -------------------------------------------------------------------------------------

def join_berthing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthings of 2021 to 2023 with their six durations, before the fact projection."""
    kept = fact_ops.filter_year_range(jobs.berthings(spark, tables_dir))
    return fact_ops.join_berthing_times(kept, jobs.berthing_times(spark, tables_dir))


def join_cargo_berthing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cargo with the period, port and state of its berthing-fact rows."""
    return fact_ops.join_cargo_berthing(jobs.cargo(spark, tables_dir), jobs.build_berthing_fact(spark, tables_dir))


def join_cargo_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cargo with one row per container item."""
    return _cargo_with_items(spark, tables_dir)


# -- report stages -----------------------------------------------------------------------------

def report_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's rows before aggregation."""
    return reports.report_base(jobs.build_berthing_fact(spark, tables_dir))


def count_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthings per locality, operation year and month."""
    base = reports.report_base(jobs.build_berthing_fact(spark, tables_dir))
    return base.groupBy("localidade", "ano", "mes").agg(F.count(F.lit(1)).alias("numero_atracacoes"))


def average_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait to berth and mean time berthed per locality, operation year and month."""
    base = reports.report_base(jobs.build_berthing_fact(spark, tables_dir))
    return base.groupBy("localidade", "ano", "mes").agg(
        reports.exact_mean("tempo_espera_atracacao").alias("tempo_espera_medio"),
        reports.exact_mean("tempo_atracado").alias("tempo_atracado_medio"))


def sort_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregated report sorted by year, month and locality."""
    base = reports.report_base(jobs.build_berthing_fact(spark, tables_dir))
    return reports.sort_by_period(reports.aggregate_report(base))


def url_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each full-year link and the name its file is saved under."""
    return jobs.download_links(spark, tables_dir).select("href", "file_name")


# -- independent forms in SQL (DuckDB dialect) over the landed tables ----------------------------

def _sql():
    from portlake.functions.parsing import INSTANT_RULE_SQL, KEY_RULE_SQL, NUMBER_RULE_SQL, rule_sql
    from portlake.operators.facts import BERTHING_FACT_SQL, CARGO_FACT_SQL
    from portlake.sources.tables import SCAN_BERTHINGS_SQL, SCAN_CARGO_SQL, SCAN_CONTAINER_ITEMS_SQL

    fact = f"WITH fact AS ({BERTHING_FACT_SQL}) "
    cargo_fact = f"WITH cf AS ({CARGO_FACT_SQL}) "
    locality = ("CASE WHEN uf = 'CE' OR sguf = 'CE' THEN 'Ceará' WHEN regiao_geografica = 'Nordeste' "
                "THEN 'Nordeste' ELSE 'Brasil' END")
    base = (fact + ", base AS (SELECT id_atracacao, data_inicio_operacao, tempo_espera_atracacao, tempo_atracado, "
            f"{locality} AS localidade, ano_data_inicio_operacao AS ano, mes_data_inicio_operacao AS mes "
            "FROM fact WHERE ano_data_inicio_operacao IN (2021, 2023)) ")
    means = ("CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS tempo_espera_medio, "
             "CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS tempo_atracado_medio")
    containerized = "(conteiner_estado IS NOT NULL AND conteiner_estado <> 'Vazio')"
    with_items = (f"WITH c AS ({SCAN_CARGO_SQL}), i AS ({SCAN_CONTAINER_ITEMS_SQL}), "
                  "ci AS (SELECT c.*, i.cd_mercadoria_conteinerizada, i.vl_peso_carga_conteinerizada "
                  "FROM c LEFT JOIN i ON c.id_carga = i.id_carga) ")
    durations = ", ".join(
        f"{rule_sql(NUMBER_RULE_SQL, 't.' + s)} AS {d}" for s, d in DURATIONS)
    instants = ", ".join(f"{rule_sql(INSTANT_RULE_SQL, n)} AS {n}" for n in INSTANTS)
    formatted = ", ".join(f"strftime({rule_sql(INSTANT_RULE_SQL, n)}, '%d-%m-%Y %H:%M:%S') AS {n}" for n in INSTANTS)
    start = rule_sql(INSTANT_RULE_SQL, "data_inicio_operacao")
    return {
        "filter_year_range": f"SELECT * FROM ({SCAN_BERTHINGS_SQL}) WHERE ano BETWEEN 2021 AND 2023",
        "filter_year_set": fact + "SELECT * FROM fact WHERE ano_data_inicio_operacao IN (2021, 2023)",
        "project_berthing_fact": BERTHING_FACT_SQL,
        "project_cargo_fact": CARGO_FACT_SQL,
        "sink_parquet": BERTHING_FACT_SQL,
        "scan_parquet": BERTHING_FACT_SQL,
        "scan_parquet_partitioned": CARGO_FACT_SQL,
        "sink_parquet_partitioned": cargo_fact + (
            "SELECT ano_data_inicio_operacao, mes_data_inicio_operacao, count(*) AS rows FROM cf GROUP BY 1, 2"),
        "parse_timestamps": f"SELECT id_atracacao, {instants} FROM atracacao",
        "format_timestamps": f"SELECT id_atracacao, {formatted} FROM atracacao",
        "operation_period": (f"SELECT id_atracacao, {start} AS data_inicio_operacao, "
                             f"CAST(year({start}) AS INTEGER) AS ano, CAST(month({start}) AS INTEGER) AS mes "
                             "FROM atracacao"),
        "cast_join_key": (f"SELECT id_carga, id_atracacao AS id_atracacao_texto, "
                          f"{rule_sql(KEY_RULE_SQL, 'id_atracacao')} AS id_atracacao FROM carga"),
        "is_containerized": f"SELECT id_carga, conteiner_estado, {containerized} AS conteinerizada FROM carga",
        "net_weight": with_items + (
            "SELECT id_carga, conteiner_estado, vl_peso_carga_conteinerizada, vl_peso_carga_bruta, "
            f"CASE WHEN {containerized} THEN vl_peso_carga_conteinerizada ELSE vl_peso_carga_bruta END "
            "AS peso_liquido_carga FROM ci"),
        "effective_commodity": with_items + (
            "SELECT id_carga, conteiner_estado, cd_mercadoria_conteinerizada, cd_mercadoria AS cd_mercadoria_carga, "
            f"CASE WHEN {containerized} THEN cd_mercadoria_conteinerizada ELSE cd_mercadoria END AS cd_mercadoria "
            "FROM ci"),
        "locality_bucket": fact + f"SELECT id_atracacao, uf, sguf, regiao_geografica, {locality} FROM fact",
        "join_berthing_times": (
            f"WITH b AS ({SCAN_BERTHINGS_SQL}) SELECT b.*, {durations} FROM b "
            "LEFT JOIN tempos_atracacao t ON b.id_atracacao = t.id_atracacao WHERE b.ano BETWEEN 2021 AND 2023"),
        "join_cargo_berthing": fact + (
            f", c AS ({SCAN_CARGO_SQL}) SELECT c.*, f.ano_data_inicio_operacao, f.mes_data_inicio_operacao, "
            "f.porto_atracacao, f.sguf FROM c LEFT JOIN fact f ON c.id_atracacao = f.id_atracacao"),
        "join_cargo_items": with_items + "SELECT * FROM ci",
        "report_base": base + "SELECT * FROM base",
        "count_berthings": base + (
            "SELECT localidade, ano, mes, count(*) AS numero_atracacoes FROM base GROUP BY 1, 2, 3"),
        "average_durations": base + f"SELECT localidade, ano, mes, {means} FROM base GROUP BY 1, 2, 3",
        "sort_by_period": reports.MONTHLY_LOCALITY_REPORT_SQL,
    }


STEP_SQL = _sql()

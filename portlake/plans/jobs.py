"""Jobs over a folder of landed feed tables.

Each job takes the session and the folder holding the landed tables (``atracacao.parquet``,
``tempos_atracacao.parquet``, ``carga.parquet``, ``carga_conteinerizada.parquet``,
``arquivos_zip.parquet``, ``paginas_download.parquet``) and returns a DataFrame. Jobs that must
store something write under the lake of that folder (see :mod:`portlake.plans.lake`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions.packed import with_common_values, without_common_values
from portlake.operators import analytics, audit, berths, forecast, installations, localities, quality, queues, sketches, trade, travel, vessels, waits
from portlake.operators import facts as fact_ops
from portlake.plans import merging, pipelines, reports, revisions, star
from portlake.plans.lake import lake_for, landed_table
from portlake.plans.sinks import scan_parquet, scan_parquet_partitioned, sink_parquet, sink_parquet_partitioned
from portlake.schemas import (
    BERTHING_FACT_TABLE,
    BERTHING_TIMES,
    BERTHINGS,
    CARGO,
    CARGO_FACT_TABLE,
    CONTAINER_ITEMS,
    PERIOD_COLUMNS,
    berthing_fact_schema,
    cargo_fact_schema,
)
from portlake.sources import archives, backlog, pages, tables
from portlake.streaming import facts as streaming

#: Cargo labels with up to so many values move as codes: places and commodity groups have several hundred.
MOST_LABEL_VALUES = 1000


# -- typed feeds -------------------------------------------------------------------------------

def berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_berthings(spark, landed_table(tables_dir, BERTHINGS.name))


def berthing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_berthing_times(spark, landed_table(tables_dir, BERTHING_TIMES.name))


def cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_cargo(spark, landed_table(tables_dir, CARGO.name))


def labelled_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cargo with the common values of its labels noted, for jobs that move whole rows."""
    return with_common_values(cargo(spark, tables_dir), fact_ops.CARGO_LABELS, most=MOST_LABEL_VALUES)


def container_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_container_items(spark, landed_table(tables_dir, CONTAINER_ITEMS.name))


def raw_feed(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    return tables.read_landed(spark, landed_table(tables_dir, feed.name), feed)


def _scan_with_quarantine(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    raw = raw_feed(spark, tables_dir, feed)
    tables.write_quarantine(raw, feed, lake_for(spark, tables_dir).quarantine(feed.name))
    return tables.type_feed(raw, feed)


def scan_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed berthings; rows with a present but invalid instant go to the quarantine."""
    return _scan_with_quarantine(spark, tables_dir, BERTHINGS)


def scan_berthing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed durations; rows with a present but invalid number go to the quarantine."""
    return _scan_with_quarantine(spark, tables_dir, BERTHING_TIMES)


def scan_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cargo; rows with a present but invalid key or measure go to the quarantine."""
    return _scan_with_quarantine(spark, tables_dir, CARGO)


def scan_container_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed container items."""
    return container_items(spark, tables_dir)


# -- facts -------------------------------------------------------------------------------------

def build_berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The berthing fact as one lazy plan over the landed berthing and times tables."""
    return fact_ops.berthing_fact(berthings(spark, tables_dir), berthing_times(spark, tables_dir))


def labelled_cargo_fact(spark: SparkSession, tables_dir: str, legacy_names: bool = False) -> DataFrame:
    """The cargo fact for a sink: its labels are looked through first, so that whole rows move with little weight."""
    return fact_ops.whole_cargo_fact(
        labelled_cargo(spark, tables_dir),
        build_berthing_fact(spark, tables_dir),
        container_items(spark, tables_dir),
        legacy_names=legacy_names,
    )


def build_cargo_fact(spark: SparkSession, tables_dir: str, legacy_names: bool = False) -> DataFrame:
    """The cargo fact as a plan over the landed feeds."""
    return without_common_values(labelled_cargo_fact(spark, tables_dir, legacy_names))


def cargo_fact_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cargo fact for jobs that read few of its columns, as one lazy plan."""
    return fact_ops.cargo_fact(cargo(spark, tables_dir), build_berthing_fact(spark, tables_dir), container_items(spark, tables_dir))


def berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the berthing fact, replace its stored Parquet copy, and read that copy back."""
    path = lake_for(spark, tables_dir).berthing_fact
    sink_parquet(build_berthing_fact(spark, tables_dir), path)
    return scan_parquet(spark, path, berthing_fact_schema())


def cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cargo fact, replace its copy partitioned by operation year and month, read it back."""
    path = lake_for(spark, tables_dir).cargo_fact
    sink_parquet_partitioned(labelled_cargo_fact(spark, tables_dir), path, PERIOD_COLUMNS)
    return scan_parquet_partitioned(spark, path, cargo_fact_schema())


def cargo_fact_legacy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cargo fact with the destination column under its historical name ``berco``."""
    return build_cargo_fact(spark, tables_dir, legacy_names=True)


def read_cargo_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a stored cargo fact; only that partition folder is read."""
    fact = scan_parquet_partitioned(spark, path, cargo_fact_schema())
    return fact.where(
        (F.col("ano_data_inicio_operacao") == year) & (F.col("mes_data_inicio_operacao") == month)
    )


def cargo_fact_month_read(spark: SparkSession, tables_dir: str, year: int = 2022, month: int = 6) -> DataFrame:
    """Store the cargo fact, then read back June 2022 by partition pruning. The copy is its own: frames over other copies stay valid."""
    path = lake_for(spark, tables_dir, "months").cargo_fact
    sink_parquet_partitioned(labelled_cargo_fact(spark, tables_dir), path, PERIOD_COLUMNS)
    return read_cargo_month(spark, path, year, month)


def berthing_fact_legacy_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The berthing fact with its instants as ``dd-MM-yyyy HH:mm:ss`` text."""
    return fact_ops.with_text_instants(build_berthing_fact(spark, tables_dir))


# -- report ------------------------------------------------------------------------------------

def monthly_locality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly locality report: Ceará where ``uf`` or ``sguf`` is ``CE``."""
    return reports.monthly_locality_report(build_berthing_fact(spark, tables_dir))


def monthly_locality_report_literal_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly locality report with the original test: Ceará only where ``uf`` is ``CE``."""
    return reports.monthly_locality_report(build_berthing_fact(spark, tables_dir), state_cols=("uf",))


# -- data quality ------------------------------------------------------------------------------

def _raws(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {f.name: raw_feed(spark, tables_dir, f) for f in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)}


def invalid_values_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present feed value that fails its parsing rule."""
    return quality.invalid_values_quarantine(_raws(spark, tables_dir))


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once in each feed, with their copy counts."""
    return quality.feed_duplicates(_raws(spark, tables_dir))


def conflicting_berthing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthing keys republished with different content."""
    return quality.conflicting_berthing_versions(raw_feed(spark, tables_dir, BERTHINGS))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose reference points nowhere."""
    r = _raws(spark, tables_dir)
    return quality.orphan_references(r["atracacao"], r["tempos_atracacao"], r["carga"], r["carga_conteinerizada"])


def year_mismatch_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthings reported in a file of another year than their operation start."""
    return quality.year_mismatch_berthings(raw_feed(spark, tables_dir, BERTHINGS))


def cargo_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why cargo-fact rows lack an operation period, with row counts."""
    return quality.cargo_period_gaps(
        cargo(spark, tables_dir), raw_feed(spark, tables_dir, BERTHINGS),
        build_berthing_fact(spark, tables_dir), container_items(spark, tables_dir))


# -- analytics ---------------------------------------------------------------------------------

def cargo_tonnage_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo count, gross tonnage and TEU per port, month and direction."""
    return analytics.cargo_tonnage_by_port_month(cargo(spark, tables_dir), build_berthing_fact(spark, tables_dir))


def net_weight_by_commodity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net tonnage and rows per effective commodity and operation year."""
    return analytics.net_weight_by_commodity_year(cargo_fact_columns(spark, tables_dir))


def top_commodities_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five heaviest effective commodities per port and operation year."""
    return analytics.top_commodities_by_port(cargo_fact_columns(spark, tables_dir))


def container_item_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container cargo keys per number of item rows."""
    return analytics.container_item_fanout(cargo(spark, tables_dir), container_items(spark, tables_dir))


def containerised_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container cargo keys without item rows."""
    return analytics.containerised_without_items(cargo(spark, tables_dir), container_items(spark, tables_dir))


def berthings_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthings and mean durations per port and operation month."""
    return analytics.berthings_by_port_month(build_berthing_fact(spark, tables_dir))


def berth_hours_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours berthed per berth and operation month."""
    return analytics.berth_hours_by_month(build_berthing_fact(spark, tables_dir))


def vessel_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, ports and berthed hours per vessel and year."""
    return analytics.vessel_call_summary(build_berthing_fact(spark, tables_dir))


def vessel_port_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's calls in order with the previous port and hours since leaving it."""
    return analytics.vessel_port_sequence(build_berthing_fact(spark, tables_dir))


# -- approximate summaries ---------------------------------------------------------------------

def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of wait to berth per report locality and month."""
    return sketches.approx_wait_quantiles(build_berthing_fact(spark, tables_dir))


def port_wait_p90_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and approximate 90th percentile of wait to berth per port and operation year."""
    return sketches.port_wait_p90_by_year(build_berthing_fact(spark, tables_dir))


def approx_distinct_vessels_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vessels per port and year."""
    return sketches.approx_distinct_vessels_by_port(build_berthing_fact(spark, tables_dir))


def approx_top_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commodity codes on at least one percent of cargo rows."""
    return sketches.approx_top_commodities(raw_feed(spark, tables_dir, CARGO))


# -- archives, pages and end-to-end runs -------------------------------------------------------

def archive_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed binary-file listing of archives (``path``, ``modification_time``, ``length``, ``content``)."""
    return spark.read.parquet(landed_table(tables_dir, "arquivos_zip"))


def jdbc_target(spark: SparkSession) -> pipelines.JdbcTarget | None:
    """The database the facts are loaded into, from ``portlake.jdbc.url`` (and ``.user``,
    ``.password``, ``.driver``) in the session configuration; none when unset."""
    url = spark.conf.get("portlake.jdbc.url", None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"portlake.jdbc.{key}", None)
        if value:
            props[key] = value
    return pipelines.JdbcTarget(url, props)


def download_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-year archive links on the fetched download pages, with the file name each saves as."""
    return pages.download_links(spark.read.parquet(landed_table(tables_dir, "paginas_download")))


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand accepted archives into the raw zone; status of every ``.zip`` file and member."""
    lake = lake_for(spark, tables_dir, "archives")
    return archives.member_status(pipelines.expand_archives(spark, archive_listing(spark, tables_dir), lake))


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header line of every expanded feed member against the expected raw headers."""
    lake = lake_for(spark, tables_dir, "archives")
    return quality.feed_header_check(pipelines.expand_archives(spark, archive_listing(spark, tables_dir), lake))


def berthing_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives to the stored berthing fact and its database copy."""
    lake = lake_for(spark, tables_dir, "etl")
    return pipelines.run_berthing(spark, archive_listing(spark, tables_dir), lake, jdbc_target(spark))


def cargo_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives to the stored cargo fact, joined to the stored berthing fact."""
    lake = lake_for(spark, tables_dir, "etl")
    return pipelines.run_cargo(spark, archive_listing(spark, tables_dir), lake, jdbc_target(spark))


def full_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both facts from one expansion of the archives; rows written per fact."""
    lake = lake_for(spark, tables_dir, "etl-full")
    return pipelines.run_full(spark, archive_listing(spark, tables_dir), lake, jdbc_target(spark))


def refresh_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both facts from the landed tables and replace every stored copy; rows per fact."""
    return pipelines.refresh_facts(
        spark, berthings(spark, tables_dir), berthing_times(spark, tables_dir), labelled_cargo(spark, tables_dir),
        container_items(spark, tables_dir), lake_for(spark, tables_dir, "refresh"), jdbc_target(spark))


# -- streams -----------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str, str]:
    lake = lake_for(spark, tables_dir, f"streams-v{streaming.STATE_VERSION}")
    return lake.stream(f"{name}/state"), lake.stream(f"{name}/sink"), lake.stream(f"{name}/checkpoint")


def stream_berthing_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed berthing and times rows into the berthing fact; the sink's rows."""
    state, sink, checkpoint = _stream_paths(spark, tables_dir, "berthing_fact")
    streaming.berthing_fact_stream(state, sink).run(
        spark, landed_table(tables_dir, BERTHINGS.name), landed_table(tables_dir, BERTHING_TIMES.name), checkpoint)
    return streaming.read_berthing_fact_sink(spark, sink)


def stream_cargo_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed cargo and item rows into the cargo fact; the sink's rows."""
    state, sink, checkpoint = _stream_paths(spark, tables_dir, "cargo_fact")
    streaming.cargo_fact_stream(build_berthing_fact(spark, tables_dir), state, sink).run(
        spark, landed_table(tables_dir, CARGO.name), landed_table(tables_dir, CONTAINER_ITEMS.name), checkpoint)
    return streaming.read_cargo_fact_sink(spark, sink)


def stream_monthly_locality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed berthing and times rows into the monthly locality report."""
    state, sink, checkpoint = _stream_paths(spark, tables_dir, "monthly_report")
    partials = lake_for(spark, tables_dir, f"streams-v{streaming.STATE_VERSION}").stream("monthly_report/partials")
    streaming.monthly_report_stream(state, sink, partials).run(
        spark, landed_table(tables_dir, BERTHINGS.name), landed_table(tables_dir, BERTHING_TIMES.name), checkpoint)
    return streaming.read_report(spark, partials)


def duration_instant_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Berthing-fact durations that disagree with the hours between their instants."""
    return quality.duration_instant_mismatch(build_berthing_fact(spark, tables_dir))


def berth_occupancy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each calendar month each berth was occupied."""
    return analytics.berth_occupancy_by_month(build_berthing_fact(spark, tables_dir))


def navigation_mix_by_port_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo count, gross tonnage and its share per navigation type, port and operation year."""
    return analytics.navigation_mix_by_port_year(cargo(spark, tables_dir), build_berthing_fact(spark, tables_dir))


def container_throughput_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers and TEU per port, operation month and container state."""
    return analytics.container_throughput_by_port_month(cargo(spark, tables_dir), build_berthing_fact(spark, tables_dir))


def port_wait_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait to berth per port and year, with the change from the year before."""
    return analytics.port_wait_trend_by_year(build_berthing_fact(spark, tables_dir))


# -- current tables, audits and planning ---------------------------------------------------------

def merge_republished_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed berthing and times rows into the stored table of current berthings."""
    store = merging.CurrentBerthings(spark, lake_for(spark, tables_dir).zone("merged"))
    return store.merge(raw_feed(spark, tables_dir, BERTHINGS), raw_feed(spark, tables_dir, BERTHING_TIMES))


def fact_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows used and fact rows made of each yearly feed file."""
    return audit.fact_load_audit(*(raw_feed(spark, tables_dir, f) for f in (BERTHINGS, BERTHING_TIMES, CARGO, CONTAINER_ITEMS)))


def archive_download_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives linked on the download pages, with their copies in the lake."""
    return backlog.archive_download_backlog(download_links(spark, tables_dir), archive_listing(spark, tables_dir))


def vessel_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers grouped by the vessel they belong to."""
    return vessels.vessel_identities(raw_feed(spark, tables_dir, BERTHINGS))


def port_queue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels waiting for a berth at each port and day."""
    return queues.port_queue_by_day(berthings(spark, tables_dir))


def port_calls_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port's monthly berthings of 2023 beside their forecast from earlier years."""
    return forecast.port_calls_forecast(berthings(spark, tables_dir))


def trade_lane_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnage each way between every two places per year."""
    return trade.trade_lane_balance(cargo(spark, tables_dir), build_berthing_fact(spark, tables_dir))


def installation_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port installations with their usual labels."""
    return installations.installation_registry(raw_feed(spark, tables_dir, BERTHINGS))


def cargo_adjusted_locality_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at berth per locality and year, also as if all localities handled the same kinds of cargo."""
    base = reports.report_base(build_berthing_fact(spark, tables_dir))
    return localities.cargo_adjusted_locality_times(base, raw_feed(spark, tables_dir, CARGO))


def locality_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly locality report as of each yearly file, with the changes between them."""
    return revisions.locality_report_revisions(raw_feed(spark, tables_dir, BERTHINGS), raw_feed(spark, tables_dir, BERTHING_TIMES))


def bi_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both facts, then a star schema of them; how each fact uses its dimensions."""
    lake = lake_for(spark, tables_dir, "star")
    sink_parquet(build_berthing_fact(spark, tables_dir), lake.berthing_fact)
    berthing = scan_parquet(spark, lake.berthing_fact, berthing_fact_schema())
    built = fact_ops.whole_cargo_fact(labelled_cargo(spark, tables_dir), berthing, container_items(spark, tables_dir))
    sink_parquet(without_common_values(built), lake.cargo_fact)
    # The notes on the labels stay with the stored rows, which move once more.
    stored = scan_parquet(spark, lake.cargo_fact, built.schema)
    return star.StarSchema(spark, lake.zone("star")).store({BERTHING_FACT_TABLE: berthing, CARGO_FACT_TABLE: stored})


def extra_berth_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting per port, replayed with its berths and with one more."""
    return berths.extra_berth_simulation(merging.newest_berthings(raw_feed(spark, tables_dir, BERTHINGS)))


def arrival_wait_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits of the calls arriving in 2023 beside those to expect on arrival."""
    return waits.arrival_wait_estimate(merging.newest_berthings(raw_feed(spark, tables_dir, BERTHINGS)))


def port_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voyages and hours at sea between each two ports."""
    return travel.port_pair_travel_times(merging.newest_berthings(raw_feed(spark, tables_dir, BERTHINGS)))

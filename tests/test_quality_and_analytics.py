import os

import pytest

from portlake.operators import analytics, audit, installations, localities, quality, queues, trade, travel
from portlake.plans import jobs, merging, revisions
from portlake.sources import tables
from tests.conftest import duck_over
from tests.helpers import assert_same_rows

CASES = {
    "scan_berthings": tables.SCAN_BERTHINGS_SQL,
    "scan_berthing_times": tables.SCAN_BERTHING_TIMES_SQL,
    "scan_cargo": tables.SCAN_CARGO_SQL,
    "scan_container_items": tables.SCAN_CONTAINER_ITEMS_SQL,
    "invalid_values_quarantine": quality.INVALID_VALUES_QUARANTINE_SQL,
    "feed_duplicates": quality.FEED_DUPLICATES_SQL,
    "conflicting_berthing_versions": quality.CONFLICTING_BERTHING_VERSIONS_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "year_mismatch_berthings": quality.YEAR_MISMATCH_BERTHINGS_SQL,
    "cargo_period_gaps": quality.CARGO_PERIOD_GAPS_SQL,
    "cargo_tonnage_by_port_month": analytics.CARGO_TONNAGE_BY_PORT_MONTH_SQL,
    "net_weight_by_commodity_year": analytics.NET_WEIGHT_BY_COMMODITY_YEAR_SQL,
    "top_commodities_by_port": analytics.TOP_COMMODITIES_BY_PORT_SQL,
    "container_item_fanout": analytics.CONTAINER_ITEM_FANOUT_SQL,
    "containerised_without_items": analytics.CONTAINERISED_WITHOUT_ITEMS_SQL,
    "berthings_by_port_month": analytics.BERTHINGS_BY_PORT_MONTH_SQL,
    "berth_hours_by_month": analytics.BERTH_HOURS_BY_MONTH_SQL,
    "vessel_call_summary": analytics.VESSEL_CALL_SUMMARY_SQL,
    "vessel_port_sequence": analytics.VESSEL_PORT_SEQUENCE_SQL,
    "duration_instant_mismatch": quality.DURATION_INSTANT_MISMATCH_SQL,
    "berth_occupancy_by_month": analytics.BERTH_OCCUPANCY_BY_MONTH_SQL,
    "navigation_mix_by_port_year": analytics.NAVIGATION_MIX_BY_PORT_YEAR_SQL,
    "container_throughput_by_port_month": analytics.CONTAINER_THROUGHPUT_BY_PORT_MONTH_SQL,
    "port_wait_trend_by_year": analytics.PORT_WAIT_TREND_BY_YEAR_SQL,
    "merge_republished_berthings": merging.CURRENT_BERTHINGS_SQL,
    "fact_load_audit": audit.FACT_LOAD_AUDIT_SQL,
    "port_queue_by_day": queues.PORT_QUEUE_BY_DAY_SQL,
    "trade_lane_balance": trade.TRADE_LANE_BALANCE_SQL,
    "installation_registry": installations.INSTALLATION_REGISTRY_SQL,
    "locality_report_revisions": revisions.LOCALITY_REPORT_REVISIONS_SQL,
    "cargo_adjusted_locality_times": localities.CARGO_ADJUSTED_LOCALITY_TIMES_SQL,
    "port_pair_travel_times": travel.PORT_PAIR_TRAVEL_TIMES_SQL,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, sf, name):
    folder = os.path.join(data_root, sf)
    got = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(got, duck_over(folder).execute(CASES[name]).fetchall())


def test_scan_writes_quarantine(spark, data_root):
    from portlake.plans.lake import lake_for

    folder = os.path.join(data_root, "sf0.001")
    jobs.scan_berthing_times(spark, folder)
    q = spark.read.parquet(lake_for(spark, folder).quarantine("tempos_atracacao"))
    assert q.count() > 0
    assert all(len(r.invalid_columns) > 0 for r in q.collect())


def test_duplicates_count_copies_of_repeated_rows(spark, tmp_path):
    from tests.golden import ITEM_ROWS, _table
    from portlake.schemas import CONTAINER_ITEMS

    raw = spark.createDataFrame(_table(CONTAINER_ITEMS, ITEM_ROWS + ITEM_ROWS[2:3]).to_pandas())
    got = sorted(tuple(r) for r in quality.duplicate_rows(raw, "carga_conteinerizada").collect())
    assert got == [("carga_conteinerizada", 107, 3)]


def test_berth_occupancy_splits_calls_at_month_ends(spark):
    from datetime import datetime as t

    from portlake.schemas import berthing_fact_schema

    cols = berthing_fact_schema().fieldNames()

    def call(i, berth, a, d):
        row = dict.fromkeys(cols)
        row.update(id_atracacao=i, cdtup="BRA", id_berco=berth, data_atracacao=a, data_desatracacao=d)
        return tuple(row[c] for c in cols)

    fact = spark.createDataFrame([
        call(1, "B1", t(2021, 1, 31, 12), t(2021, 2, 1, 12)),
        call(1, "B1", t(2021, 1, 31, 12), t(2021, 2, 1, 12)),
        call(2, "B1", t(2021, 2, 10), t(2021, 3, 1)),
        call(3, "B2", t(2021, 5, 2), None),
    ], berthing_fact_schema())
    got = {(r.id_berco, r.mes): (r.calls, r.occupied_hours, r.occupancy)
           for r in analytics.berth_occupancy_by_month(fact).collect()}
    assert got == {("B1", 1): (1, 12.0, 12 / 744), ("B1", 2): (2, 12.0 + 19 * 24, (12 + 19 * 24) / 672)}


def test_rows_differing_in_any_column_are_no_duplicates(spark):
    """Null columns count as equal; one changed column makes another row."""
    from portlake.schemas import CONTAINER_ITEMS

    items = [(1, "a", "0101", "1,0")] * 3 + [(1, "a", "0101", None)] * 2 + [(1, "b", "0101", "1,0"), (2, "a", None, None)]
    raw = spark.createDataFrame([(i, f, c, w) for i, f, c, w in items], "id_carga long, arquivo string, cd_mercadoria_conteinerizada string, vl_peso_carga_conteinerizada string")
    got = sorted(tuple(r) for r in quality.duplicate_rows(raw.select(*CONTAINER_ITEMS.landed_names()), CONTAINER_ITEMS.name).collect())
    assert got == [("carga_conteinerizada", 1, 2), ("carga_conteinerizada", 1, 3)]

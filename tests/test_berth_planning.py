"""Berth simulation, wait estimates and the star schema. All values are made up for the tests."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from portlake.operators.berths import extra_berth_simulation
from portlake.operators.facts import berthing_fact, cargo_fact
from portlake.operators.travel import port_pair_travel_times
from portlake.operators.waits import arrival_wait_estimate
from portlake.plans import jobs, star
from portlake.plans.merging import newest_berthings
from portlake.schemas import BERTHING_FACT_TABLE, BERTHINGS, CARGO_FACT_TABLE
from tests.conftest import duck_over
from tests.golden import golden_tables
from tests.helpers import assert_same_rows, write_tables

CALL = "id_atracacao long, porto_atracacao string, id_berco string, data_chegada timestamp_ntz, data_atracacao timestamp_ntz, data_desatracacao timestamp_ntz"
START = datetime(2022, 1, 1)


def hours(n):
    return START + timedelta(hours=n)


# -- one more berth

def replay(calls, berths):
    """Mean wait when each call looks at every berth in turn."""
    free, waited = [datetime.min] * berths, timedelta()
    for _, _, _, arrived, berthed, left in sorted(calls, key=lambda c: (c[3], c[0])):
        berth = free.index(min(free))
        begin = max(arrived, free[berth])
        waited, free[berth] = waited + (begin - arrived), begin + (left - berthed)
    return waited.total_seconds() / 3600 / len(calls)


def test_one_more_berth_by_hand(spark):
    rows = [
        (1, "A", "x", hours(0), hours(0), hours(10)), (2, "A", "x", hours(1), hours(11), hours(15)), (3, "A", "x", hours(2), hours(16), hours(17)),
        # Left out: no berth, no port, berthed before arriving, never left.
        (4, "A", None, hours(0), hours(0), hours(99)), (5, None, "x", hours(0), hours(0), hours(99)), (6, "A", "y", hours(5), hours(0), hours(99)),
        (7, "B", "y", hours(5), hours(6), None)]
    found = extra_berth_simulation(spark.createDataFrame(rows, CALL)).collect()
    # One berth: waits of 0, 9 and 12 hours. Two: only call 3 waits, from hour 2 to 5.
    assert [tuple(r) for r in found] == [("A", 3, 1, 8.0, 7.0, 1.0)]
    assert extra_berth_simulation(spark.createDataFrame([], CALL)).collect() == []


@pytest.mark.parametrize("load", [0.5, 1.3])
def test_parts_settle_on_the_whole_replay(spark, load):
    """Queues that empty now and then, and one that only grows, cut into parts of about 40 calls."""
    rng, rows = random.Random(7), []
    for port, berths in (("A", 1), ("B", 3)):
        at = 0.0
        for i in range(250):
            at += rng.choice([0, rng.expovariate(berths * load / 8)])
            begin = hours(round(at) + rng.randrange(9))
            rows.append((len(rows), port, str(i % berths), hours(round(at)), begin, begin + timedelta(minutes=rng.randrange(960))))
    found = {r.porto_atracacao: r for r in extra_berth_simulation(spark.createDataFrame(rows, CALL), part_calls=40).collect()}
    for port, berths in (("A", 1), ("B", 3)):
        calls = [r for r in rows if r[1] == port]
        assert found[port].berths == berths and found[port].calls == 250
        assert found[port].wait_now == pytest.approx(replay(calls, berths))
        assert found[port].wait_extra == pytest.approx(replay(calls, berths + 1))
        assert found[port].wait_extra <= found[port].wait_now


# -- waits to expect

def estimates(spark, rows):
    found = arrival_wait_estimate(spark.createDataFrame(rows, CALL)).collect()
    assert all(r.expected_wait >= 0 and r.high_wait >= 0 for r in found)
    return {r.id_atracacao: r for r in found}


def test_expected_waits_hold_on_an_unseen_year(spark, data_root):
    calls = newest_berthings(jobs.raw_feed(spark, os.path.join(data_root, "sf0.1"), BERTHINGS))
    found = arrival_wait_estimate(calls).collect()
    past = calls.where("data_chegada <= data_atracacao AND data_atracacao < '2023-01-01' AND porto_atracacao IS NOT NULL")
    usual = past.selectExpr("avg(timestampdiff(SECOND, data_chegada, data_atracacao)) / 3600").first()[0]

    def error(guess):
        return (sum((guess(r) - r.actual_wait) ** 2 for r in found) / len(found)) ** 0.5

    assert len(found) == calls.where("year(data_chegada) = 2023 AND data_chegada <= data_atracacao AND porto_atracacao IS NOT NULL").count()
    assert error(lambda r: r.expected_wait) <= 1.03 * error(lambda r: usual)
    assert abs(sum(r.actual_wait <= r.high_wait for r in found) / len(found) - 0.9) < 0.03


def test_ports_and_queues_tell_waits_apart(spark):
    rng, rows = random.Random(3), []
    for i in range(4000):
        at = hours(i * 4)
        rows.append((2 * i, "steady", "x", at, at + timedelta(hours=300), None))
        # Every other vessel of this port arrives an hour after another one, which still waits, and waits ten times as long.
        rows.append((2 * i + 1, "busy", "x", at - timedelta(hours=3 * (i % 2)), at + timedelta(hours=(2, 20)[i % 2] * rng.random()), None))
    found = estimates(spark, rows)
    steady = [r for r in found.values() if r.porto_atracacao == "steady"]
    assert steady and all(abs(r.expected_wait - 300) < 1 for r in steady)


def test_estimates_use_only_what_was_known(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):
        at = hours(rng.randrange(24 * 500))
        rows.append((i, rng.choice("AB"), "x", at, at + timedelta(hours=rng.randrange(60)), None))
    before = estimates(spark, rows)
    moved = next(r for r in sorted(rows, key=lambda r: r[3]) if r[4] > datetime(2023, 2, 1, 9))
    after = estimates(spark, [(*r[:4], r[4] + timedelta(hours=500), None) if r is moved else r for r in rows])
    known = [r[0] for r in rows if r[0] in before and r[3] <= moved[4] and r is not moved]
    assert len(known) > 20
    assert all(before[i].expected_wait == after[i].expected_wait and before[i].high_wait == after[i].high_wait for i in known)
    assert any(before[i].expected_wait != after[i].expected_wait for i in before)


def test_waits_without_a_past(spark):
    first = datetime(2023, 5, 1)
    found = estimates(spark, [(1, "A", "x", first, first + timedelta(hours=5), None), (2, "A", "x", first, None, None), (3, None, "x", first, first, None)])
    assert {i: tuple(r)[2:4] for i, r in found.items()} == {1: (5.0, 0.0)}
    assert estimates(spark, []) == {}


# -- star schema

def test_star_schema_of_small_facts(spark, scratch_dir):
    folder = write_tables(f"{scratch_dir}/landed", golden_tables())
    found = jobs.bi_star_schema(spark, folder)
    assert {tuple(r) for r in found.collect()} == {
        ("atracacao_fato", "porto", 10, 0, 5), ("atracacao_fato", "mes", 10, 2, 4), ("atracacao_fato", "navio", 10, 10, 0),
        ("carga_fato", "porto", 11, 2, 4), ("carga_fato", "mes", 11, 3, 3), ("carga_fato", "mercadoria", 11, 2, 8)}
    assert_same_rows(jobs.bi_star_schema(spark, folder).collect(), duck_over(folder).execute(star.STAR_USAGE_SQL).fetchall())


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_star_schema_gives_back_the_facts(spark, data_root, scratch_dir, tables):
    folder = os.path.join(data_root, tables)
    berthing = berthing_fact(jobs.berthings(spark, folder), jobs.berthing_times(spark, folder))
    cargo = cargo_fact(jobs.cargo(spark, folder), berthing, jobs.container_items(spark, folder))
    schema = star.StarSchema(spark, scratch_dir)
    facts = {BERTHING_FACT_TABLE: berthing, CARGO_FACT_TABLE: cargo}
    assert_same_rows(schema.store(facts).collect(), duck_over(folder).execute(star.STAR_USAGE_SQL).fetchall())
    for table, fact in facts.items():
        assert Counter(map(tuple, schema.wide_fact(table, fact.columns).collect())) == Counter(map(tuple, fact.collect()))
    # A rerun over other facts replaces everything.
    schema.store({table: fact.limit(0) for table, fact in facts.items()})
    assert {tuple(r)[2:] for r in schema.usage().collect()} == {(0, 0, 0)}
    assert schema.dimension("porto").count() == 1


# -- voyages

def test_hours_between_ports(spark):
    def stop(i, port, arrived, left):
        return (i, port, "9", hours(arrived), hours(arrived + 5), left and hours(left))

    rows = [stop(1, "A", 0, 10), stop(2, "B", 30, 40), stop(3, "B", 45, 50), stop(4, "A", 60, 70), stop(5, "B", 110, None), stop(6, "A", 130, 140), stop(7, "B", 133, 150)]
    fields = CALL.replace("id_berco", "numero_imo")
    # From A to B: 20, 40 and, arriving before leaving A, no hours; B to B is no voyage, and call 5 never left B.
    found = {tuple(r) for r in port_pair_travel_times(spark.createDataFrame(rows, fields)).collect()}
    assert found == {("A", "B", 2, 20.0, 30.0, 30.0), ("B", "A", 1, 10.0, 10.0, 10.0)}

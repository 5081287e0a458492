"""Rows whose text travels packed, or of which only a digest travels, must give what whole rows would."""

import re

import pytest
from pyspark.sql import functions as F

from portlake.functions.packed import text_columns, with_common_values, with_packed_text, without_common_values
from portlake.operators import facts, localities, quality
from portlake.plans import jobs, sinks, star
from portlake.streaming import facts as streaming
from tests.test_skew import FORCED, write_skewed_tables


@pytest.fixture()
def no_broadcast(spark):
    """Joins shuffle both sides, as they do with large tables."""
    names = [n for n in FORCED if n.lower().endswith("autobroadcastjointhreshold")]
    old = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in old.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def exchange_widths(df) -> list[int]:
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [int(n) for n in re.findall(r"\) Exchange\s*\nInput \[(\d+)\]", plan)]


def test_packed_text_comes_back_exactly(spark):
    """Made-up values with the very characters that packing uses."""
    odd = [None, "", " ", "\x1b", "\x1f", "\x1b0", "\x1b1", "\x1b2", "\x1b\x1f", "a\x1f\x1bb\n\r\\", "Ceará", "é"]
    rows = [(i, a, b, i * 2, c) for i, (a, b, c) in enumerate((a, b, c) for a in odd for b in odd for c in ("x", None))]
    df = spark.createDataFrame(rows, "k int, a string, b string, n int, c string")
    seen = []

    def step(packed):
        seen.append(packed.columns)
        return packed.repartition(3, "k").selectExpr("*", "k + 1 AS more")

    out = with_packed_text(df, {"a", "b"}, step)
    assert out.columns == ["k", "a", "b", "n", "c", "more"] and len(seen[0]) == 4
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [(*r, r[0] + 1) for r in rows]


def test_common_values_travel_as_one_number(spark):
    """Made-up labels; some rows have values that were not noted, and one column has too many to note."""
    labels = [None, "", "a", "b\x1fc", "\x1b2", "Ceará"]
    rows = [(i, a, b, str(i), None) for i, (a, b) in enumerate((a, b) for a in labels for b in labels for _ in range(3))]
    schema = "k int, a string, b string, many string, none string"
    noted = with_common_values(spark.createDataFrame(rows, schema), {"a", "b", "many", "none"})
    known = {f.name: f.metadata.get("common_values") for f in noted.schema.fields}
    assert known == {"k": None, "a": sorted(labels[1:]), "b": sorted(labels[1:]), "many": None, "none": None}
    assert without_common_values(noted).schema == spark.createDataFrame(rows, schema).schema
    later = [(1000, "new", "a", "x", None), (1001, None, "\x1f new \x1b", None, "y"), (1002, None, None, None, None)]
    both = spark.createDataFrame(rows + later, schema).to(noted.schema)
    both = both.select(*[both[n].alias(n, metadata=noted.schema[n].metadata) for n in both.columns])
    seen = []

    def step(packed):
        seen.append(packed)
        return packed.repartition(3, "k")

    out = with_packed_text(both, {"a", "b", "many", "none"}, step)
    assert sorted(map(tuple, out.collect())) == sorted(rows + later)
    assert {r.k for r in seen[0].where("__codes IS NULL").collect()} == {1000, 1001}
    assert out.schema["a"].metadata == noted.schema["a"].metadata


def test_hundreds_of_values_travel_as_numbers(spark):
    """Made-up places and groups; one row has a place that was not noted."""
    rows = [(i, f"BR{i % 700:03d}", None if i % 7 == 0 else f"é{i % 450}", f"{i % 900:04d}", f"g{i % 600}", f"h{i % 800}", f"j{i % 650}", f"k{i % 850}") for i in range(2000)]
    names = list("abcdefg")
    noted = with_common_values(spark.createDataFrame(rows, "k int, " + ", ".join(f"{n} string" for n in names)), names, most=1000)
    assert all(len(noted.schema[n].metadata["common_values"]) >= 450 for n in names)
    strange = noted.select("k", F.when(F.col("k") == 5, "new").otherwise(F.col("a")).alias("a", metadata=noted.schema["a"].metadata), *names[1:])
    seen = []

    def step(packed):
        seen.append(packed)
        return packed.repartition(3, "k")

    out = with_packed_text(strange, set(names), step)
    assert sorted(map(tuple, out.collect())) == [(k, "new" if k == 5 else a, *rest) for k, a, *rest in rows]
    assert dict(seen[0].dtypes) == {"k": "int", "__codes": "bigint", "__codes1": "bigint", "__unknown": "array<string>"}
    assert [r.k for r in seen[0].where("__unknown IS NOT NULL").collect()] == [5]


@pytest.fixture()
def many_places(monkeypatch):
    """Made-up cargo labels: every place among more than a short list would hold."""
    plain = jobs.cargo

    def cargo(spark, folder):
        rows = plain(spark, folder)
        return rows.withColumns({n: F.concat(F.lit(n), F.col("id_carga") % 300) for n in text_columns(rows) if n in facts.CARGO_LABELS})

    monkeypatch.setattr(jobs, "cargo", cargo)


def test_places_of_cargo_travel_as_codes(spark, tmp_path, no_broadcast, many_places):
    fact = jobs.labelled_cargo_fact(spark, write_skewed_tables(str(tmp_path)))
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "__codes" in plan and "__packed" not in plan


def test_star_schema_moves_stored_labels_as_codes(spark, tmp_path, monkeypatch, many_places):
    folder, seen = write_skewed_tables(str(tmp_path)), {}
    monkeypatch.setattr(star.StarSchema, "store", lambda self, found: seen.update(found))
    jobs.bi_star_schema(spark, folder)
    stored = seen["carga_fato"]
    assert len(stored.schema["origem"].metadata["common_values"]) == 300
    assert not any(f.metadata for f in spark.read.parquet(*stored.inputFiles()).schema.fields)


def test_cargo_fact_moves_labels_as_codes(spark, tmp_path, no_broadcast):
    folder = write_skewed_tables(str(tmp_path))
    cargo = with_common_values(jobs.cargo(spark, folder).selectExpr("* EXCEPT (sentido)", "if(id_carga % 2 = 0, 'in', 'out') AS sentido"), {"sentido"})
    fact = facts.cargo_fact(cargo, jobs.build_berthing_fact(spark, folder), jobs.container_items(spark, folder))
    assert fact.schema["sentido"].metadata["common_values"] == ["in", "out"]
    assert "__codes" in sinks.rebalanced(fact, ["ano_data_inicio_operacao"])._jdf.queryExecution().optimizedPlan().toString()


def test_cargo_labels_are_shuffled_as_one_value(spark, tmp_path, no_broadcast):
    folder = write_skewed_tables(str(tmp_path))
    fact = jobs.build_cargo_fact(spark, folder)
    assert 0 < max(exchange_widths(fact)) < 20 < len(fact.columns)


def test_rows_for_partitions_are_shuffled_packed(spark, tmp_path):
    rows = jobs.cargo(spark, write_skewed_tables(str(tmp_path))).selectExpr("*", "2021 AS ano", "1 AS mes")
    assert 0 < max(exchange_widths(sinks.rebalanced(rows, ["ano", "mes"]))) < 12 < len(rows.columns)


def test_a_batch_of_the_stream_is_not_kept_in_memory(spark, tmp_path):
    folder, kept = write_skewed_tables(str(tmp_path / "in")), []
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    stream = streaming.cargo_fact_stream(jobs.build_berthing_fact(spark, folder), str(tmp_path / "state"), str(tmp_path / "sink"))

    def build(cargo, items):
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size() - before)
        return stream.build(cargo, items)

    watched = streaming.BucketedStream(**{**vars(stream), "build": build})
    watched.run(spark, f"{folder}/carga.parquet", f"{folder}/carga_conteinerizada.parquet", str(tmp_path / "checkpoint"))
    assert kept == [0]
    assert streaming.read_cargo_fact_sink(spark, str(tmp_path / "sink")).count() == jobs.build_cargo_fact(spark, folder).count()


def test_values_do_not_run_into_each_other(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, ""), (1, "", None), (1, "-", None), (1, None, "-"), (2, None, "x"), (2, None, "x")]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    assert [tuple(r) for r in quality.duplicate_rows(df, "t").collect()] == [("t", 2, 2)]


def test_only_digests_of_rows_are_shuffled(spark, tmp_path):
    folder = write_skewed_tables(str(tmp_path))
    cargo = jobs.raw_feed(spark, folder, jobs.CARGO)
    for df in (quality.duplicate_rows(cargo, "carga"), localities.main_cargo_kinds(cargo)):
        assert 0 < max(exchange_widths(df)) < 6

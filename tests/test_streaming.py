"""Streams fed in pieces, out of order and across restarts, must end equal to the batch results."""

import os

import pyarrow.parquet as pq
import pytest

from portlake.plans import jobs, reports
from portlake.streaming import facts as streaming
from tests.helpers import assert_same_rows


def _land_pieces(src_table: str, dest: str, pieces: int, which: list[int]):
    table = pq.read_table(src_table)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    for k in which:
        lo, hi = n * k // pieces, n * (k + 1) // pieces
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"part-{k:03d}.parquet"))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_berthing_stream_with_late_times_and_restarts(spark, folder, tmp_path):
    b_dir, t_dir = str(tmp_path / "atracacao"), str(tmp_path / "tempos")
    state, sink, ckpt = str(tmp_path / "state"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    partials = str(tmp_path / "partials")
    stream = streaming.monthly_report_stream(state, sink, partials, buckets=8)
    # Run 1: most times rows arrive before any berthing.
    _land_pieces(f"{folder}/tempos_atracacao.parquet", t_dir, 4, [0, 1, 2])
    _land_pieces(f"{folder}/atracacao.parquet", b_dir, 4, [0])
    stream.run(spark, b_dir, t_dir, ckpt)
    # Run 2 (a restart on the same checkpoint): the remaining berthings.
    _land_pieces(f"{folder}/atracacao.parquet", b_dir, 4, [1, 2, 3])
    stream.run(spark, b_dir, t_dir, ckpt)
    # Run 3: the last times rows arrive long after their berthings.
    _land_pieces(f"{folder}/tempos_atracacao.parquet", t_dir, 4, [3])
    stream.run(spark, b_dir, t_dir, ckpt)

    expected = jobs.build_berthing_fact(spark, folder)
    assert_same_rows(streaming.read_berthing_fact_sink(spark, sink).collect(), expected.collect())
    assert_same_rows(streaming.read_report(spark, partials).collect(),
                     reports.monthly_locality_report(expected).collect(), ordered=True)


def test_replayed_batch_changes_nothing(spark, folder, tmp_path):
    b_dir, t_dir = str(tmp_path / "atracacao"), str(tmp_path / "tempos")
    _land_pieces(f"{folder}/atracacao.parquet", b_dir, 2, [0, 1])
    _land_pieces(f"{folder}/tempos_atracacao.parquet", t_dir, 2, [0, 1])
    state, sink = str(tmp_path / "state"), str(tmp_path / "sink")
    stream = streaming.berthing_fact_stream(state, sink, buckets=4)
    stream.run(spark, b_dir, t_dir, str(tmp_path / "ckpt"))
    before = streaming.read_berthing_fact_sink(spark, sink).collect()
    # Replay the whole input as the same batch id 0, as a restart after a crash would.
    from pyspark.sql import functions as F
    from portlake.schemas import BERTHING_TIMES, BERTHINGS

    b = spark.read.parquet(b_dir)
    t = spark.read.parquet(t_dir)
    batch = b.select(F.lit("l").alias("__feed"), F.col("id_atracacao").alias("__key"),
                     F.struct(*BERTHINGS.landed_schema().fieldNames()).alias("__l")).unionByName(
        t.select(F.lit("r").alias("__feed"), F.col("id_atracacao").alias("__key"),
                 F.struct(*BERTHING_TIMES.landed_schema().fieldNames()).alias("__r")), allowMissingColumns=True)
    stream.process(batch, 0)
    after = streaming.read_berthing_fact_sink(spark, sink).collect()
    assert_same_rows(after, before)
    assert_same_rows(after, jobs.build_berthing_fact(spark, folder).collect())


def test_cargo_stream_items_before_and_after_cargo(spark, folder, tmp_path):
    c_dir, i_dir = str(tmp_path / "carga"), str(tmp_path / "itens")
    state, sink, ckpt = str(tmp_path / "state"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream = streaming.cargo_fact_stream(jobs.build_berthing_fact(spark, folder), state, sink, buckets=8)
    _land_pieces(f"{folder}/carga_conteinerizada.parquet", i_dir, 3, [0, 1])
    _land_pieces(f"{folder}/carga.parquet", c_dir, 3, [0, 1])
    stream.run(spark, c_dir, i_dir, ckpt)
    _land_pieces(f"{folder}/carga.parquet", c_dir, 3, [2])
    _land_pieces(f"{folder}/carga_conteinerizada.parquet", i_dir, 3, [2])
    stream.run(spark, c_dir, i_dir, ckpt)
    assert_same_rows(streaming.read_cargo_fact_sink(spark, sink).collect(),
                     jobs.build_cargo_fact(spark, folder).collect())
    assert any(d.startswith("ano_data_inicio_operacao=") for d in os.listdir(sink))


def test_cargo_stream_follows_berthings_that_arrive_later(spark, folder, tmp_path):
    c_dir, i_dir = str(tmp_path / "carga"), str(tmp_path / "itens")
    state, sink, ckpt = str(tmp_path / "state"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    fact = jobs.build_berthing_fact(spark, folder)
    _land_pieces(f"{folder}/carga_conteinerizada.parquet", i_dir, 1, [0])
    _land_pieces(f"{folder}/carga.parquet", c_dir, 2, [0])
    streaming.cargo_fact_stream(fact.where("id_atracacao % 3 = 0"), state, sink, buckets=4).run(spark, c_dir, i_dir, ckpt)
    _land_pieces(f"{folder}/carga.parquet", c_dir, 2, [1])
    streaming.cargo_fact_stream(fact, state, sink, buckets=4).run(spark, c_dir, i_dir, ckpt)
    expected = jobs.build_cargo_fact(spark, folder).collect()
    assert_same_rows(streaming.read_cargo_fact_sink(spark, sink).collect(), expected)
    # A run without new cargo, after a berthing's facts changed.
    streaming.cargo_fact_stream(fact.where("id_atracacao % 3 = 0"), state, sink, buckets=4).run(spark, c_dir, i_dir, ckpt)
    periods = streaming.read_cargo_fact_sink(spark, sink).collect()
    assert len(periods) <= len(expected)
    assert all(r.id_atracacao % 3 == 0 for r in periods if r.porto_atracacao is not None)

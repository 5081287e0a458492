"""Keeping the facts and the monthly report current as feed rows keep arriving.

Feed rows arrive as new Parquet files of the landed tables, in any order: a times row may come
long before or after its berthing, an item before or after its cargo. A stream-stream outer join
would emit a berthing with null durations once its watermark passed and could never take it back,
so these streams keep the facts exact in another way:

* every micro-batch lands its rows in a state table partitioned by key bucket and batch id, with
  dynamic partition overwrite, so a replayed batch rewrites the same partitions;
* it then rebuilds the fact for the buckets the batch touched only, from all rows landed in those
  buckets (partition pruning keeps the read to those buckets), with the same batch operators;
* and replaces those buckets in the sink, again by dynamic partition overwrite. Where the sink is also
  partitioned by period, rows carry the version of their bucket and readers take the newest, so a row
  whose period changed is not read twice.

The cargo stream also remembers a checksum of each berthing's period. When a run starts with a berthing fact that
has changed, it first rebuilds the buckets whose cargo refers to changed berthings.

New files must appear whole (written elsewhere and moved into the folder), as for any file
stream. Rows only ever arrive, so a bucket's rebuilt rows supersede its old ones. Progress is checkpointed
by Structured Streaming; a restart replays at most the last batch, which the idempotent writes
absorb, so nothing is lost or repeated. The number of buckets bounds both the work per batch and
the number of sink partitions; it is a parameter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.operators import facts as fact_ops
from portlake.plans.reports import report_base
from portlake.plans.sinks import rebalanced
from portlake.schemas import (
    BERTHING_FACT_COLUMNS,
    BERTHING_TIMES,
    BERTHINGS,
    CARGO,
    CARGO_FACT_COLUMNS,
    CONTAINER_ITEMS,
    PERIOD_COLUMNS,
    Feed,
    berthing_fact_schema,
    cargo_fact_schema,
)
from portlake.sources.tables import type_feed

DEFAULT_BUCKETS = 16
# The cargo sink is partitioned by period as well as bucket, so fewer buckets keep its files larger.
CARGO_BUCKETS = 8
# Layout of the landed state and sinks; a change starts streams on fresh state and checkpoints.
STATE_VERSION = 3
BUCKET = "bucket"
BATCH = "batch_id"
VERSION = "version"


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_stream(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """A stream of the rows of a landed feed table: a folder, or a single file, of Parquet."""
    trimmed = path.rstrip("/")
    parent = trimmed.rsplit("/", 1)[0]
    return (
        spark.readStream.schema(feed.landed_schema())
        .option("basePath", parent)
        .parquet(trimmed + "*")
    )


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace the partitions present in ``df``, each written by one task (AQE may split big ones)."""
    (
        rebalanced(df, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def _read_state(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    schema = feed.landed_schema().add(BUCKET, T.IntegerType()).add(BATCH, T.LongType())
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _read_landed(spark: SparkSession, path: str, feed: Feed, buckets: list[int]) -> DataFrame:
    return _read_state(spark, path, feed).where(F.col(BUCKET).isin(buckets)).drop(BUCKET, BATCH)


@dataclass(frozen=True)
class BucketedStream:
    """Two landed feeds keyed by ``key``, rebuilt per bucket into a partitioned sink."""

    left: Feed
    right: Feed
    key: str
    state: str
    sink: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    sink_schema: T.StructType | None = None
    sink_partitions: tuple[str, ...] = ()
    buckets: int = DEFAULT_BUCKETS
    after_batch: Callable[[SparkSession, DataFrame, list[int]], None] | None = None
    reference: DataFrame | None = None
    reference_key: str = "id_atracacao"

    def landed(self, feed: Feed) -> str:
        return f"{self.state}/landed/{feed.name}"

    def _source(self, spark: SparkSession, path: str, feed: Feed, tag: str) -> DataFrame:
        cols = feed.landed_schema().fieldNames()
        return read_stream(spark, path, feed).select(
            F.lit(tag).alias("__feed"),
            F.col(self.key).cast("long").alias("__key"),
            F.struct(*cols).alias(f"__{tag}"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land the batch and rebuild its buckets. It is read once for each feed, not kept: a first batch may hold years of rows."""
        spark = batch.sparkSession
        touched = set()
        for feed, tag in ((self.left, "l"), (self.right, "r")):
            rows = batch.where(F.col("__feed") == tag).select(
                f"__{tag}.*", bucket_of("__key", self.buckets).alias(BUCKET), F.lit(batch_id).cast("long").alias(BATCH))
            _overwrite_partitions(rows, self.landed(feed), [BUCKET, BATCH])
            landed = _read_state(spark, self.landed(feed), feed).where(F.col(BATCH) == batch_id)
            touched |= {r[0] for r in landed.select(BUCKET).distinct().collect()}
        if touched:
            self._rebuild(spark, sorted(touched))

    def _rebuild(self, spark: SparkSession, touched: list[int]) -> None:
        left = type_feed(_read_landed(spark, self.landed(self.left), self.left, touched), self.left)
        right = type_feed(_read_landed(spark, self.landed(self.right), self.right, touched), self.right)
        rebuilt = self.build(left, right).select("*", bucket_of(self.key, self.buckets).alias(BUCKET))
        if self.sink_partitions:
            rebuilt = rebuilt.withColumn(VERSION, F.lit(self._last_version(spark) + 1).cast("long"))
        _overwrite_partitions(rebuilt, self.sink, [*self.sink_partitions, BUCKET])
        if self.after_batch is not None:
            schema = T.StructType([*self.sink_schema.fields, T.StructField(BUCKET, T.IntegerType())])
            stored = spark.read.schema(schema).parquet(self.sink)
            self.after_batch(spark, stored.where(F.col(BUCKET).isin(touched)), touched)

    def _last_version(self, spark: SparkSession) -> int:
        try:
            return spark.read.schema(f"{VERSION} long").parquet(self.sink).agg(F.max(VERSION)).first()[0] or 0
        except AnalysisException:
            return 0

    def refresh(self, spark: SparkSession) -> None:
        """Rebuild the buckets that hold rows whose reference rows differ from those of the last run."""
        key, path = self.reference_key, f"{self.state}/reference"
        row = F.xxhash64(*self.reference.columns).cast("decimal(38,0)")
        marks = self.reference.groupBy(key).agg(F.sum(row).alias("mark"))
        try:
            known = spark.read.schema(f"{key} long, mark decimal(38,0)").parquet(path)
        except AnalysisException:
            known = spark.createDataFrame([], f"{key} long, mark decimal(38,0)")
        changed = marks.unionByName(known).groupBy(key, "mark").count().where("count = 1").select(key).distinct()
        landed = type_feed(_read_landed(spark, self.landed(self.left), self.left, list(range(self.buckets))), self.left)
        stale = landed.join(changed, key, "left_semi").select(bucket_of(self.key, self.buckets).alias(BUCKET)).distinct()
        if touched := sorted(r[0] for r in stale.collect()):
            self._rebuild(spark, touched)
        marks.write.mode("overwrite").parquet(path)

    def run(self, spark: SparkSession, left_path: str, right_path: str, checkpoint: str,
            available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` it processes what has arrived and stops."""
        if self.reference is not None:
            self.refresh(spark)
        source = self._source(spark, left_path, self.left, "l").unionByName(
            self._source(spark, right_path, self.right, "r"), allowMissingColumns=True)
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def berthing_fact_stream(state: str, sink: str, buckets: int = DEFAULT_BUCKETS,
                         after_batch=None) -> BucketedStream:
    """Berthings and times, keyed by berthing, rebuilt into the berthing fact."""
    return BucketedStream(BERTHINGS, BERTHING_TIMES, "id_atracacao", state, sink,
                          fact_ops.berthing_fact, sink_schema=berthing_fact_schema(), buckets=buckets,
                          after_batch=after_batch)


def cargo_fact_stream(berthing_fact: DataFrame, state: str, sink: str,
                      buckets: int = CARGO_BUCKETS) -> BucketedStream:
    """Cargo and container items, keyed by cargo, rebuilt into the cargo fact against a berthing fact."""
    def build(cargo: DataFrame, items: DataFrame) -> DataFrame:
        return fact_ops.cargo_fact(cargo, berthing_fact, items)

    return BucketedStream(CARGO, CONTAINER_ITEMS, "id_carga", state, sink, build,
                          sink_schema=cargo_fact_schema(), sink_partitions=PERIOD_COLUMNS, buckets=buckets,
                          reference=fact_ops.berthing_periods(berthing_fact))


def read_berthing_fact_sink(spark: SparkSession, sink: str) -> DataFrame:
    schema = berthing_fact_schema().add(BUCKET, T.IntegerType())
    return spark.read.schema(schema).parquet(sink).select(*BERTHING_FACT_COLUMNS)


def read_cargo_fact_sink(spark: SparkSession, sink: str) -> DataFrame:
    schema = cargo_fact_schema().add(BUCKET, T.IntegerType()).add(VERSION, T.LongType())
    rows = spark.read.schema(schema).parquet(sink)
    newest = rows.groupBy(BUCKET).agg(F.max(VERSION).alias(VERSION))  # a row for each bucket
    return rows.join(F.broadcast(newest), [BUCKET, VERSION], "left_semi").select(*CARGO_FACT_COLUMNS)


# -- monthly report ----------------------------------------------------------------------------

REPORT_PARTIALS_SCHEMA = T.StructType([
    T.StructField("localidade", T.StringType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sum_wait", T.DecimalType(28, 6)),
    T.StructField("n_wait", T.LongType()),
    T.StructField("sum_berthed", T.DecimalType(28, 6)),
    T.StructField("n_berthed", T.LongType()),
    T.StructField(BUCKET, T.IntegerType()),
])

def report_partials(fact: DataFrame, buckets: int) -> DataFrame:
    """Per bucket and report group: row count and the sums and counts behind the two means."""
    rows = report_base(fact).select("*", bucket_of("id_atracacao", buckets).alias(BUCKET))
    return rows.groupBy(BUCKET, "localidade", "ano", "mes").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("tempo_espera_atracacao").alias("sum_wait"),
        F.count("tempo_espera_atracacao").alias("n_wait"),
        F.sum("tempo_atracado").alias("sum_berthed"),
        F.count("tempo_atracado").alias("n_berthed"),
    )


def monthly_report_stream(state: str, fact_sink: str, partials: str,
                          buckets: int = DEFAULT_BUCKETS) -> BucketedStream:
    """The berthing fact stream, also replacing the report partials of the buckets it rebuilds."""
    def after(spark: SparkSession, rebuilt: DataFrame, touched: list[int]) -> None:
        _overwrite_partitions(report_partials(rebuilt, buckets), partials, [BUCKET])

    return berthing_fact_stream(state, fact_sink, buckets, after_batch=after)


def read_report(spark: SparkSession, partials: str) -> DataFrame:
    """The current monthly locality report from the stored partials."""
    p = spark.read.schema(REPORT_PARTIALS_SCHEMA).parquet(partials)
    return (
        p.groupBy("localidade", "ano", "mes")
        .agg(
            F.sum("n").alias("numero_atracacoes"),
            F.try_divide(F.sum("sum_wait").cast("double"), F.sum("n_wait").cast("double")).alias("tempo_espera_medio"),
            F.try_divide(F.sum("sum_berthed").cast("double"), F.sum("n_berthed").cast("double")).alias("tempo_atracado_medio"),
        )
        .orderBy("ano", "mes", "localidade")
    )


"""Find exact copies of documents with a stateful stream.

Every document passes once through a stream whose state, on disk and without expiry, holds for each
text digest the document to keep, the file that holds it and the number of copies. Where a digest was
seen before, full texts are compared, so documents never count as equal because their digests
collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.plans.lake import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: State on disk, without reserving some MB for each of its many small files. Each partition's store is closed after its task, since an
#: open one holds memory outside the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _preference() -> Column:
    """Sorts highest for the row to keep: the longest original text, then the smallest doc_id, then the first row."""
    return F.struct("n_points", F.bitwise_not("doc_id").alias("id_down"), F.bitwise_not("row").alias("row_down"), "file")


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max(_preference()).alias("keep"), F.count("*").alias("group_size"))


def stream_groups(spark: SparkSession, arrivals: str, schema: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the files in `arrivals` through the stream whose state lies in `state`; returns the newest row of every digest.

    A restart with the same `state` goes on with the files that are new. Columns: digest, keep, group_size.
    """
    changes = f"{state}-changes"

    def store(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{changes}/batch={batch}")

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        sink = _groups(reader.parquet(arrivals), "digest").writeStream.outputMode("update").foreachBatch(store)
        sink.option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # A group only grows, so its newest row is the largest.
    newest = spark.read.parquet(changes).groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("newest"))
    return newest.select("digest", "newest.keep", "newest.group_size")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """For each row of `docs` (doc_id, a whole number, and text) the row that stands for its text.

    Texts are equal when they agree in all but white space; null counts as empty. Of equal texts the row with the most code
    points stays, then the one with the smallest doc_id; a null doc_id comes last. Of rows that are
    repeated altogether exactly one stays. Returns doc_id, keep_id, keep_file (where the kept text was
    read from), group_size, kept, digest and n_points; other columns are not read.

    Arrivals and state are written below the session's spark.checkpoint.dir; texts are not.
    """
    spark = docs.sparkSession
    if docs.isEmpty():
        return docs.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit("").alias("keep_file"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("n_points"))
    folder = f"{shared_dir(spark)}/exact-copies-{uuid.uuid4().hex}"
    arrivals = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"),
        digest(normalised()).cast("string").alias("digest"),
        F.input_file_name().alias("file"),
    )
    arrivals.write.parquet(f"{folder}/arrivals")
    schema = "row long, doc_id long, n_points long, digest string, file string"
    groups = stream_groups(spark, f"{folder}/arrivals", schema, f"{folder}/state", files_per_batch)
    rows = spark.read.schema(schema).parquet(f"{folder}/arrivals")

    repeated = groups.filter("group_size > 1").select("digest")
    contents = docs.select("doc_id", normalised().alias("content")).withColumn("digest", digest(F.col("content")).cast("string"))
    collided = contents.select("digest", "content").join(repeated, "digest", "left_semi").distinct().groupBy("digest").count().filter("count > 1").select("digest")
    collided = collided.checkpoint()
    # A second key gives both sides an exchange of their own, so that Spark can split a frequent digest.
    named = groups.withColumn("at", F.xxhash64("digest"))
    decided = rows.withColumn("at", F.xxhash64("digest")).join(named, ["at", "digest"]).drop("at")
    if not collided.isEmpty():
        decided = decided.join(collided, "digest", "left_anti").unionByName(_by_content(rows, contents.join(collided, "digest", "left_semi")))
    keep_id, keep_row = F.bitwise_not("keep.id_down"), F.bitwise_not("keep.row_down")
    return decided.select("doc_id", keep_id.alias("keep_id"), F.col("keep.file").alias("keep_file"), "group_size", (F.col("row") == keep_row).alias("kept"), "digest", "n_points")


def _by_content(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """Groups of the rows whose digest stands for several texts, by the texts themselves."""
    same = (F.col("c.digest") == F.col("r.digest")) & F.col("c.doc_id").eqNullSafe(F.col("r.doc_id"))
    placed = rows.alias("r").join(contents.distinct().alias("c"), same).select("r.*", "c.content")
    return placed.join(_groups(placed, "digest", "content"), ["digest", "content"]).drop("content")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, with all their columns: of equal texts one row with the longest original text."""
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_digest"), F.col("n_points").alias("_points"))
    own = docs.withColumns({"_own_digest": sha256(normalised()), "_own_points": F.coalesce(F.length("text"), F.lit(0))})
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_own_digest") == F.col("_digest")) & (F.col("_own_points") == F.col("_points"))
    return own.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_own_digest"]).drop("_own_digest", "_own_points")

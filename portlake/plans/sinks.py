"""Sinks and readers of the stored facts: Parquet, partitioned Parquet and JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portlake.functions.packed import text_columns, with_packed_text, without_common_values

ROW_GROUP_BYTES = 64 * 1024 * 1024


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows sent to few writers for each partition and sorted for them; text travels packed.

    Rows of a partition with equal labels are put next to each other, which makes the files smaller.
    """
    def step(rows: DataFrame) -> DataFrame:
        labels = [n for n in rows.columns if n not in df.columns]
        return rows.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols, *labels)

    return with_packed_text(df, set(text_columns(df)) - set(partition_cols), step)


def sink_parquet_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    block_size: int = ROW_GROUP_BYTES,
) -> None:
    """Replace a Parquet dataset partitioned by ``partition_cols``, partitions without new rows too.

    A rebalance on the partition columns sends each partition's rows to few writers (few files
    per folder) while letting AQE split an oversized partition, such as the null period, across
    several tasks.
    """
    (
        without_common_values(rebalanced(df, partition_cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("parquet.block.size", block_size)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored fact, with its declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def scan_parquet_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned fact and restore the published column order.

    Partition values come back from folder names (``__HIVE_DEFAULT_PARTITION__`` as null) and
    would otherwise move to the end. A filter on the partition columns prunes folders.
    """
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write a fact to a database table over JDBC.

    ``append`` adds every row again on each call; ``overwrite`` replaces the table's rows,
    truncating it instead of dropping it so its definition and grants survive.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table back over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))

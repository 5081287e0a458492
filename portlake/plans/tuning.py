"""Session settings for running the jobs at cluster scale.

The jobs do not change the caller's session; these are the settings we run them with, sized from
the input volume. AQE re-plans joins from runtime sizes (broadcasting a side only once its
materialised size is known to be below the threshold), splits skewed join partitions, and
coalesces small shuffle partitions, so the initial partition count can be generous.
"""

from __future__ import annotations

MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    target_partition_bytes: int = 256 * MIB,
    broadcast_bytes: int = 64 * MIB,
) -> dict[str, str]:
    """Spark settings for jobs over ``input_bytes`` of landed feeds.

    Shuffle partitions start at one per ``target_partition_bytes`` of input (at least 200) and
    AQE coalesces them toward the same advisory size; scans split files at that size too.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.parquet.filterPushdown": "true",
    }

"""Session settings for running the jobs at scale.

The library never changes a session on its own; ``cluster_settings`` returns
the settings we run with, sized from the input volume, for a caller to pass to
``SparkSession.builder.config``.
"""

from __future__ import annotations

MB = 1 << 20


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for a cluster reading about ``input_bytes`` per job.

    Shuffles start with enough partitions for ``target_partition_bytes`` each
    (at least two per core) and adaptive execution coalesces them, converts
    joins to broadcasts only when a side measures under the threshold, and
    splits skewed partitions of a join.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.task.maxFailures": "8",
    }

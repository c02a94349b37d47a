"""Session settings sized to the data a job reads.

Spark's defaults suit neither a laptop nor a thousand executors. These
settings aim at partitions of about 128 MB, and larger ones where that would
make more than ``MAX_PARTITIONS``, which the driver could not track. They keep
adaptive execution on so small partitions are coalesced and skewed join
partitions are split at runtime, and read files in splits of the same size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024
MAX_PARTITIONS = 50_000


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a job that reads about ``input_bytes`` on ``total_cores`` task slots."""
    size = max(TARGET_PARTITION_BYTES, -(-input_bytes // MAX_PARTITIONS))
    partitions = max(total_cores, -(-input_bytes // size))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(size),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(size),
    }


def plan_bytes(df: DataFrame) -> int:
    """Bytes that Spark expects ``df`` to read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int | None = None) -> dict[str, str]:
    """Set :func:`scale_settings` on the session; cores default to the default parallelism."""
    if total_cores is None:
        try:
            total_cores = spark.sparkContext.defaultParallelism
        except Exception:
            total_cores = int(spark.conf.get("spark.default.parallelism", "200"))
    cores = total_cores
    settings = scale_settings(input_bytes, cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings

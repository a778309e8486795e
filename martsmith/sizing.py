"""Size estimates that drive every choice between a simple plan and a distributed one.

Sizes are compared with ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, the cluster's configured
target for the amount of data per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

# Assumed in-memory size of a row, and assumed expansion factor of Parquet data when decoded.
ESTIMATED_ROW_BYTES = 512
DECODED_SIZE_FACTOR = 8

# Parquet is split between tasks only at row group boundaries; ROW_GROUP_BYTES is a typical row group size.
# Below TRIVIAL_BYTES, a shuffle costs more than it could save.
ROW_GROUP_BYTES = 64 * 2**20
TRIVIAL_BYTES = 256 * 2**10


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    value = spark.conf.get(name)
    if value.startswith("-"):
        return -1
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(value)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def target_bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of bytes per task."""
    return _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def target_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return max(1, target_bytes_per_task(spark) // ESTIMATED_ROW_BYTES)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` would fit in one task. Does not trigger a Spark job."""
    return _estimate_input_bytes(df) * DECODED_SIZE_FACTOR <= target_bytes_per_task(
        df.sparkSession
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that may have fewer row groups than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if TRIVIAL_BYTES < _estimate_input_bytes(df) < cores * ROW_GROUP_BYTES
        else df
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a Spark job."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def collect_bounded(df: DataFrame, at_most: int = 100_000) -> list[Row]:
    """Collect metadata rows, such as one per day or feed. Raises if there are more than ``at_most``."""
    rows = df.limit(at_most + 1).collect()
    if len(rows) > at_most:
        raise ValueError(f"expected at most {at_most} rows of {df.columns}")
    return rows

"""Partitioning and broadcast heuristics based on Spark's plan statistics, without triggering a job."""

from math import isqrt

from pyspark.sql import DataFrame

# Starting a task and committing its file costs about as much as parsing this much input.
TASK_OVERHEAD_BYTES = 16 << 10
# The size of a Parquet row group, which Spark cannot split.
ROW_GROUP_BYTES = 128 << 20


def estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def spread(df: DataFrame) -> DataFrame:
    """Repartition input that would leave most cores idle during heavy parsing. Larger input is not shuffled.

    The partition count grows with the square root of the size, so small input does not produce many tiny files on a
    large cluster.
    """
    size_bytes = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, isqrt(size_bytes // TASK_OVERHEAD_BYTES))
    if (
        num_partitions <= 1
        or 4 * size_bytes >= cores * ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) > cores
    ):
        return df
    return df.repartition(num_partitions)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if within the broadcast threshold, so Spark can group without a shuffle."""
    return df.coalesce(1) if fits_broadcast(df) else df

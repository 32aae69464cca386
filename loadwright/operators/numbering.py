"""Gap-free row numbering that avoids shuffling a whole table or group into a single partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from loadwright.schema import named
from loadwright.storage.scratch import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    column_name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number in the given order, restarting for each ``within`` group.

    Implements ``row_number`` with range partitioning: each partition numbers its own rows, then adds the row count
    of the preceding partitions. The sorted rows are materialized, so the numbers are stable across evaluations.
    """
    sort_keys = [*within, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    offset_df = (
        _add_group_offsets(sorted_df, within)
        if within
        else _add_partition_offsets(sorted_df)
    )
    return offset_df.withColumn(column_name, expr("_place + _shift")).drop(
        "_range", "_place", "_shift", "_group"
    )


def _partition_spans(sorted_df: DataFrame, *keys: str) -> DataFrame:
    return sorted_df.groupBy(*keys).agg(
        F.min("_place").alias("_first"), count("*").alias("_size")
    )


def _add_partition_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add each partition's offset. Collecting one row per shuffle partition to the driver avoids a join."""
    spans = sorted(_partition_spans(sorted_df, "_range").collect())
    starts = accumulate((size for _, _, size in spans), initial=1)
    offsets = {
        index: start - first_id for (index, first_id, _), start in zip(spans, starts)
    }
    return sorted_df.withColumn(
        "_shift",
        _lookup_by_partition(
            offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
        ),
    )


def _lookup_by_partition(offsets: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def _add_group_offsets(sorted_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add an offset for each partition and group.

    The window reads one row per partition and group, and the join key includes the partition, so neither is skewed.
    """
    sorted_df = sorted_df.withColumn("_group", struct(*within))
    rows_before = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - col("_size")
    offsets = _partition_spans(sorted_df, "_range", "_group").select(
        "_range", "_group", (rows_before + 1 - col("_first")).alias("_shift")
    )
    return sorted_df.join(offsets, ["_range", "_group"])


def number_rows_by_block(
    df: DataFrame, block: Column, order_by: Sequence[str | Column], column_name: str
) -> DataFrame:
    """Like :func:`number_rows`, for stored rows in blocks of bounded size, ordered by block and then ``order_by``.

    Only the block sizes are sorted and materialized, which avoids rewriting the rows. The ordering must have no ties.
    """
    df = df.withColumn("_block", block)
    block_sizes = (
        df.groupBy("_block").agg(count("*").alias("_size")).repartitionByRange("_block")
    )
    block_sizes = materialize(block_sizes.withColumn("_range", spark_partition_id()))
    partition_totals = dict(block_sizes.groupBy("_range").sum("_size").collect())
    partition_offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    local_offset = F.sum("_size").over(
        Window.partitionBy("_range").orderBy("_block")
    ) - col("_size")
    block_offsets = block_sizes.select(
        "_block",
        (_lookup_by_partition(partition_offsets) + local_offset).alias("_shift"),
    )
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order_by))
    return (
        df.join(block_offsets, "_block")
        .withColumn(column_name, row_number + col("_shift"))
        .drop("_block", "_shift")
    )


def max_key(df: DataFrame, column_name: str) -> int:
    """Return the maximum value of a key column, or 0 if it has no values."""
    return df.agg(F.max(named(column_name))).first()[0] or 0


def assign_identity(
    df: DataFrame,
    last_key: int,
    column_name: str,
    order_by: Sequence[str | Column],
    where: Column | None = None,
) -> DataFrame:
    """Assign sequential ids starting after ``last_key``. Rows not matching ``where`` get null and consume no id."""
    if where is None:
        return number_rows(df.drop(column_name), order_by, column_name).withColumn(
            column_name, col(column_name) + last_key
        )
    numbered_df = assign_identity(df, last_key, column_name, [where.desc(), *order_by])
    return numbered_df.withColumn(column_name, when(where, col(column_name)))

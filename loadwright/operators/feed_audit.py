"""Feed-level data quality checks: column profiling and reconciliation against the target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.operators.conform import bind_fields, convert, exceeds_width
from loadwright.operators.rejects import filter_valid_rows
from loadwright.schema import named, get_source_fields

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14


def profile_columns(
    records: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Profile each target column over the well-formed records.

    Reports the null count, invalid value count, maximum text length and approximate distinct count.
    Runs in a single pass in which each task emits one row of counters and sketches.
    """

    def build_profile(column_no: int, field: StructField) -> Column:
        text = named(field.name)
        value = convert(text, StringType(), field)
        return struct(
            lit(column_no).alias("column_no"),
            lit(field.name).alias("column_name"),
            (count("*") - count(text)).alias("null_count"),
            (count(text) - count(value) + count_if(exceeds_width(value, field))).alias(
                "failing_count"
            ),
            coalesce(F.max(length(text)), lit(0)).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg(text, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    profiles = [
        build_profile(column_no, field)
        for column_no, field in enumerate(get_source_fields(schema), start=1)
    ]
    valid_records = filter_valid_rows(bind_fields(records, schema, separator))
    return valid_records.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def reconcile_by_key(
    feed: DataFrame, target: DataFrame, key_col: str, amount_col: str
) -> DataFrame:
    """Compare row counts and exact sums per non-null key.

    Both sides are unioned and aggregated once, which avoids two aggregations and a full outer join.
    """
    combined = feed.select(key_col, amount_col, lit(True).alias("in_feed")).union(
        target.select(key_col, amount_col, lit(False))
    )
    scale = combined.schema[amount_col].dataType.scale

    def sum_amount(condition: Column) -> Column:
        return coalesce(
            F.sum(when(condition, col(amount_col).cast(f"decimal(38,{scale})"))), lit(0)
        )

    in_feed = col("in_feed")
    totals = (
        combined.filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(
            count_if(in_feed).alias("feed_rows"),
            count_if(~in_feed).alias("target_rows"),
            sum_amount(in_feed).alias("feed_amount"),
            sum_amount(~in_feed).alias("target_amount"),
        )
    )
    return totals.withColumn(
        "verdict",
        when(col("target_rows") == 0, "feed_only")
        .when(col("feed_rows") == 0, "target_only")
        .when(expr("feed_rows = target_rows AND feed_amount = target_amount"), "equal")
        .otherwise("different"),
    )

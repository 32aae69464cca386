"""Quantile sketches with logarithmic buckets (Masson, Rim and Lee, "DDSketch", VLDB 2019), stored as plain rows.

A sketch consists of the (bucket, count) rows for one key. It has a few hundred rows regardless of input size, and
merging sums the counts. A merged sketch is therefore identical to the sketch of all values, regardless of the order
in which tasks, groups or previously stored sketches are combined.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, percentile

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
MIN_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values for each key. Values below ``MIN_VALUE`` are clamped to it."""
    bucket = ceil(
        F.log(greatest(value_col, lit(MIN_VALUE))) / log(BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each key's value count and an array of quantiles accurate to within ``RELATIVE_ERROR``."""
    bucket_value = (
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    return sketches.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        percentile(bucket_value, list(probabilities), col("count")).alias("quantiles"),
    )

"""A lookup join that handles data skew by broadcasting or salting."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from loadwright.schema import disambiguate_names, named
from loadwright.sizing import fits_broadcast

# Salt buckets are hash-partitioned, so it takes many small buckets to balance the partitions.
SALT_BUCKETS_PER_PARTITION = 16
LEAST_PIECE_ROWS = 1_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup with few rows per key, using an inner, left, semi or anti join.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, the keys are counted and each hot
    key is salted across as many tasks as it needs; only the lookup rows for those keys are replicated. Adaptive
    query execution cannot do this when the lookup is an aggregate on the join keys, which is the usual case here.
    Counting takes an extra pass over the key columns, so materialize ``df`` if it is expensive to compute, and
    use a regular join if its keys are unique.

    :param spread_by: columns to derive the salt from, so a hot key is split even if its rows come from one task.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    key_hash = _join_key_hash(df, lookup, keys)
    if key_hash is None or not (hot_keys := _find_skewed_keys(df, key_hash)):
        return df.join(lookup, keys, how)
    hash_col, buckets_col, salt_col = disambiguate_names(
        ["_key", "_pieces", "_salt"], df.columns + lookup.columns
    )
    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(
            hot_keys, f"{hash_col} bigint, {buckets_col} bigint"
        )
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn(hash_col, key_hash).join(hot_keys_df, hash_col, "left")
        return (
            joined.withColumn(buckets_col, coalesce(buckets_col, lit(1)))
            .withColumn(salt_col, salt)
            .drop(hash_col, buckets_col)
        )

    # A retried task gets the same rows, so the partition ID is a deterministic salt that needs no column reads.
    salt_source = (
        xxhash64(*map(named, spread_by)) if spread_by else spark_partition_id()
    )
    salted = with_salt(df, pmod(salt_source, buckets_col))
    replicated = with_salt(lookup, expr(f"explode(sequence(0L, {buckets_col} - 1))"))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _join_key_hash(df: DataFrame, lookup: DataFrame, keys: list[str]) -> Column | None:
    """Return a join key hash that is consistent across both sides, or None for type mixes such as string and date."""
    hash_inputs = []
    for key, *fields in zip(
        keys, *(side.select(*map(named, keys)).schema for side in (df, lookup))
    ):
        if len({field.dataType.simpleString() for field in fields}) == 1:
            hash_inputs.append(named(key))
        elif all(
            isinstance(field.dataType, NumericType | StringType) for field in fields
        ):
            hash_inputs.append(named(key).try_cast("double"))
        else:
            return None
    return xxhash64(*hash_inputs)


def _find_skewed_keys(df: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return (key hash, bucket count) for every key with more rows than fit in one salt bucket.

    There cannot be more such keys than buckets in total, so collecting only that many misses none.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The rollup's grand total is its largest count, so it sorts first.
    counts = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .rollup("key")
        .agg(F.sum("count").alias("size"))
    )
    top_counts = (
        counts.filter(col("size") > LEAST_PIECE_ROWS)
        .orderBy(desc("size"), "key")
        .take(total_buckets + 1)
    )
    if not top_counts:
        return []
    total, *candidates = top_counts
    rows_per_bucket = max(total.size / total_buckets, LEAST_PIECE_ROWS)
    return [
        (key, ceil(size / rows_per_bucket))
        for key, size in candidates
        if size > rows_per_bucket
    ]

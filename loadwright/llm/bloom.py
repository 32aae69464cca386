"""Size-bounded Bloom filters that keep non-matching rows out of a shuffle."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from loadwright.llm.batches import Batches, reduce_to_array
from loadwright.llm.texts import splitmix64

NUM_PROBES = 4
BYTES_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20
# Maximum number of 64-bit blocks, one per row, in a DataFrame-backed filter.
MOST_BLOCKS = 1 << 21
# With more keys per block, the false positive rate would exceed one third.
MAX_KEYS_PER_BLOCK = 24


def _get_bit_positions(
    keys: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 3).view(np.int64) & (num_bytes - 1), 1 << (
        keys.astype(np.uint8) & 7
    )


def build_bloom_filter(
    hashes_df: DataFrame, expected_count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build and broadcast a Bloom filter from a single column of about ``expected_count`` hashes.

    Returns a function that tasks call with an array of hashes to get the indices of possible matches. The filter
    never exceeds ``MAX_FILTER_BYTES``; beyond that, more hashes only raise the false positive rate.
    """
    num_bytes = min(
        1 << (BYTES_PER_KEY * expected_count).bit_length(), MAX_FILTER_BYTES
    )

    def insert(bits: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            keys = batch[0].to_numpy().view(np.uint64)
            for _ in range(NUM_PROBES):
                np.bitwise_or.at(bits, *_get_bit_positions(keys, num_bytes))
                keys = splitmix64(keys)

    bits = reduce_to_array(hashes_df, insert, (num_bytes,), np.uint8, np.bitwise_or)
    bits_bc = hashes_df.sparkSession.sparkContext.broadcast(bits)

    def find_candidates(keys: np.ndarray) -> np.ndarray:
        indices = np.arange(len(keys))
        for _ in range(NUM_PROBES):
            byte_offsets, masks = _get_bit_positions(keys, num_bytes)
            hits = np.flatnonzero(bits_bc.value[byte_offsets] & masks)
            indices = indices[hits]
            keys = splitmix64(keys[hits])
        return indices

    return find_candidates


def apply_with_bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: list[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``filter_fn(df)``, using a broadcast Bloom filter so that rows that cannot match skip its shuffle.

    ``filter_fn`` must only remove rows whose keys appear in ``keys_df``, which should be materialized. Prefiltering
    costs a second scan, so it is skipped if the Bloom filter would be too saturated to rule out most rows. The key
    columns must have the same types on both sides.
    """
    if keys_df.count() > MAX_KEYS_PER_BLOCK * MOST_BLOCKS:
        return filter_fn(df)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * probe}) & 63))"
        for probe in range(NUM_PROBES)
    )

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn("_hash", xxhash64(*keys))
        return hashed_df.withColumns(
            {"_block": pmod("_hash", lit(MOST_BLOCKS)), "_mask": expr(mask)}
        )

    bloom_df = (
        add_bloom_columns(keys_df).groupBy("_block").agg(bit_or("_mask").alias("_bits"))
    )
    probed_df = add_bloom_columns(df).join(broadcast(bloom_df), "_block", "left")
    is_hit = expr("_bits & _mask <=> _mask")
    return (
        probed_df.filter(~is_hit)
        .select(df.columns)
        .unionByName(filter_fn(probed_df.filter(is_hit).select(df.columns)))
    )

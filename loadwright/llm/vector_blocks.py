"""Store integer vectors in Parquet blocks ordered by a Hilbert curve, with per-dimension min/max statistics.

Vectors that are close on the curve are close in space, so a block's min/max ranges (its zone map) are narrow where the
data is clustered. The zone map bounds a query's inner product with every vector in the block without reading the block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    floor,
    forall,
    isnotnull,
    posexplode,
    stddev_pop,
    transform,
)

from loadwright.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from loadwright.llm.texts import TextBatch, run_bounds
from loadwright.operators.numbering import number_rows
from loadwright.storage.files import read_parquet
from loadwright.storage.scratch import new_scratch_path

BLOCK_ROWS = 1024
# A shelf is a group of adjacent blocks. A task loads one shelf at a time, and a bigint bitmask has one bit per block.
BLOCKS_PER_SHELF = 64
ROW_GROUP_BYTES = 16 << 20
HILBERT_BITS = 4
CELLS_PER_STDDEV = 3
MAX_SCORE = 2**63 - 1
ZONE_MAP_SCHEMA = "shelf int, slot int, label_set array<bigint>, least array<bigint>, most array<bigint>"
BLOCK_DATA_SCHEMA = "ids array<bigint>, labels array<bigint>, vectors binary"


@dataclass(frozen=True)
class BlockIndex:
    """A vector index stored in blocks.

    ``blocks`` has one row per block, with the columns of ``ZONE_MAP_SCHEMA`` and ``BLOCK_DATA_SCHEMA``.
    ``rows`` has the input rows with their row_no and shelf.
    """

    blocks: DataFrame
    rows: DataFrame
    dimensions: int
    shelves: int
    stored_as: np.dtype


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Replace ``embedding`` with an integer ``vector`` by multiplying each component by ``scale`` and flooring it.

    Rows with a null vec_id, label, embedding or component are dropped, as are rows with a component that is
    not finite or overflows bigint after scaling.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    fits_bigint = forall(scaled, lambda value: F.abs(value) < float(MAX_SCORE))
    valid_df = embeddings.filter(isnotnull("vec_id") & isnotnull("label") & fits_bigint)
    return valid_df.withColumn(
        "vector", transform(scaled, lambda value: floor(value))
    ).drop("embedding")


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to ``width``."""
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise inner products of the rows of two integer matrices, clamped to the bigint range.

    Only pairs that could lose precision in float64 fall back to Python integers, so outliers don't slow other rows.
    """
    max_abs_left, max_abs_right = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    left_float = left.astype(np.float64)
    right_float_t = right.T.astype(np.float64)
    if max_abs_left * max_abs_right * left.shape[1] < 2**53:
        return (left_float @ right_float_t).astype(np.int64)
    is_large = np.abs(left_float) @ np.abs(right_float_t) >= 2**52
    products = np.where(is_large, 0, left_float @ right_float_t).astype(np.int64)
    for row in np.flatnonzero(is_large.any(axis=1)):
        exact_products = right[is_large[row]].astype(object) @ left[row].astype(object)
        products[row, is_large[row]] = np.clip(exact_products, -MAX_SCORE, MAX_SCORE)
    return products


def score_bounds(
    vectors: np.ndarray, block_mins: np.ndarray, block_maxs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each vector's inner product with any vector within each zone map."""
    split_by_sign = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])
    return inner_products(
        split_by_sign, np.hstack([block_mins, block_maxs])
    ), inner_products(split_by_sign, np.hstack([block_maxs, block_mins]))


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of coordinates below ``2 ** bits``.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.T.astype(np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = axis & mask > 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    for flip_mask in [np.where(axes[-1] & mask, mask - 1, 0) for mask in bit_masks]:
        axes ^= flip_mask
    return np.packbits(
        np.hstack([axes.T >> bit & 1 for bit in reversed(range(bits))]), axis=1
    )


def repartition_round_robin(
    df: DataFrame, group_id_col: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin.

    With only a few large groups, hash partitioning would leave some tasks idle.
    """
    return df.repartitionById(
        min(num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        group_id_col,
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> BlockIndex:
    """Sort (vec_id, label, vector) rows by Hilbert key and write them in blocks of ``block_rows``.

    The curve's grid is centred on the mean and scaled by each dimension's standard deviation. Blocks are split by row
    number, so duplicate vectors span multiple blocks of the normal size. Shorter vectors are zero-padded.
    """
    spark, value = vectors.sparkSession, col("col")
    aggregates = avg(value), stddev_pop(value), F.max(F.abs(value))
    dimension_stats = sorted(
        vectors.select(posexplode("vector")).groupBy("pos").agg(*aggregates).collect()
    )
    _, means, stddevs, magnitudes = np.transpose(dimension_stats or [(0, 0, 0, 0)])
    dimensions = len(means)
    storage_dtype = np.min_scalar_type(-int(magnitudes.max()) - 1)

    @arrow_udf("binary")
    def compute_hilbert_key(lists: pa.Array) -> pa.Array:
        grid_offsets = (
            (to_padded_matrix(lists, dimensions) - means)
            * CELLS_PER_STDDEV
            / np.maximum(stddevs, 1)
        )
        keys = hilbert_keys(
            np.clip(grid_offsets + 2 ** (HILBERT_BITS - 1), 0, 2**HILBERT_BITS - 1),
            HILBERT_BITS,
        )
        return (
            TextBatch(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
            .to_arrow()
            .cast(pa.binary())
        )

    def pack_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "block"):
            for start, end in pairwise(run_bounds(batch["block"].to_numpy())):
                block = batch[start:end]
                ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
                matrix, shelf_and_slot = to_padded_matrix(
                    block["vector"], dimensions
                ), divmod(block["block"][0].as_py(), blocks_per_shelf)
                zone_map = (
                    *shelf_and_slot,
                    np.unique(labels),
                    matrix.min(axis=0),
                    matrix.max(axis=0),
                )
                yield [
                    [cell]
                    for cell in (
                        *zone_map,
                        ids,
                        labels,
                        matrix.astype(storage_dtype).tobytes(),
                    )
                ]

    rows = number_rows(
        vectors.withColumn("place", compute_hilbert_key("vector")),
        ["place", "vec_id"],
        "row_no",
    )
    num_blocks = max(ceil(rows.count() / block_rows), 1)
    blocks_per_shelf = min(
        BLOCKS_PER_SHELF, ceil(num_blocks / spark.sparkContext.defaultParallelism)
    )
    rows = rows.withColumn("block", expr(f"(row_no - 1) DIV {block_rows}")).drop(
        "place"
    )
    rows = rows.withColumn("shelf", expr(f"int(block DIV {blocks_per_shelf})"))
    num_shelves = ceil(num_blocks / blocks_per_shelf)
    partitioned_df = repartition_round_robin(
        rows, "shelf", num_shelves
    ).sortWithinPartitions("row_no")["block", "vec_id", "label", "vector"]
    packed_df = map_batches(
        partitioned_df, pack_blocks, f"{ZONE_MAP_SCHEMA}, {BLOCK_DATA_SCHEMA}"
    )
    output_path = new_scratch_path(spark, "blocks")
    packed_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(output_path)
    blocks_df = read_parquet(spark, packed_df.schema, [output_path])
    return BlockIndex(blocks_df, rows, dimensions, num_shelves, storage_dtype)

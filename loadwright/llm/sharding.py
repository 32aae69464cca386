"""Deterministic shuffle into equal-sized shards, with each row's position computed from its row number.

Only built-in Spark expressions are used. The permutation is a Feistel network with cycle walking (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002). It is invertible, so a loader that knows the
seed and the row count can find the row in any slot without a stored index.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadwright.operators.numbering import number_rows

FEISTEL_ROUNDS = 8


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A keyed bijection on the integers from 0 to ``size - 1``.

    The Feistel network permutes the cells of the most nearly square grid that covers the range. An out-of-range
    result is fed back through the network until it is in range (cycle walking). The number of surplus cells bounds
    the walk length, and since there are fewer than ``sqrt(size)`` of them, very few values need to walk at all.
    """

    size: int
    seed: int = 0

    @property
    def _grid(self) -> tuple[int, int]:
        height = isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _noise(self, half: Column, round_no: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_no, half), lit(self._grid[0])
        )

    def _encipher(self, value: Column) -> Column:
        height, width = self._grid

        def apply_round(cell: Column, round_no: Column) -> Column:
            left, right = _int_div(cell, width), cell % width
            return right * height + (left + self._noise(right, round_no)) % height

        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, apply_round)

    def _decipher(self, value: Column) -> Column:
        height, width = self._grid

        def invert_round(cell: Column, round_no: Column) -> Column:
            right = _int_div(cell, height)
            return (
                pmod(cell - self._noise(right, round_no), lit(height)) * width + right
            )

        return aggregate(sequence(lit(FEISTEL_ROUNDS), lit(1)), value, invert_round)

    def _walk(self, value: Column, cipher: Callable[[Column], Column]) -> Column:
        height, width = self._grid

        def retry_if_out_of_range(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(cipher(cell))

        initial = cipher(value.cast("bigint"))
        max_retries = when(initial < self.size, 0).otherwise(height * width - self.size)
        return aggregate(
            array_repeat(lit(True), max_retries), initial, retry_if_out_of_range
        )

    def forward(self, index: Column) -> Column:
        return self._walk(index, self._encipher)

    def backward(self, position: Column) -> Column:
        return self._walk(position, self._decipher)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Add row_no, shard and slot columns. Shard sizes differ by at most one row, and slots are contiguous from 0.

    Rows are numbered from 0 in ``order_by`` order, nulls first; the default is doc_id, then a hash of the text.
    Tied rows get consecutive numbers in arbitrary order, and therefore distinct positions. Rows are not colocated by
    source, duplicate content or sort key, so none of these can skew a task or a shard. Null, empty and long texts
    get no special handling. Existing columns with the same names are replaced, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = struct(*(order_by or ["doc_id", xxhash64("text").alias("digest")]))
    # Range partitioning cannot split a key, so break ties by input partition id, which is stable across task retries.
    keyed_df = df.select(
        sort_key.alias("key"),
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    numbered_df = number_rows(keyed_df, ["key", "origin"], "number")
    row_no = col("number") - 1
    permuted_df = numbered_df.withColumn(
        "position", Permutation(numbered_df.count(), seed).forward(row_no)
    )
    passthrough_cols = df.drop("row_no", "shard", "slot").columns
    return permuted_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        row_no.alias("row_no"),
        (col("position") % num_shards).cast("int").alias("shard"),
        _int_div(col("position"), num_shards).alias("slot"),
    )


def row_no_for_slot(
    shard: Column, slot: Column, num_shards: int, total_rows: int, seed: int = 0
) -> Column:
    """Return the row_no that :func:`assign_shards` assigns to the given shard and slot."""
    return Permutation(total_rows, seed).backward(slot * num_shards + shard)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order.

    Each shard is written by multiple tasks, one slot range per task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

"""Utilities for running NumPy code on a DataFrame's Arrow batches."""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import starmap
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.llm.texts import CHUNK_BYTES, TextBatch
from loadwright.schema import as_schema

BLOCK_CELLS = 1 << 16
COUNT_BUFFER_ROWS = 1 << 20
BATCH_BYTES = 8_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Iterable[np.ndarray | pa.Array | list]


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes, replacing nulls with empty bytes and invalid UTF-8 with U+FFFD."""
    return (
        make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
        .cast("binary")
        .alias("text")
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches with a :func:`text_bytes` column into bounded chunks, yielding (batch slice, texts) pairs."""
    for batch in batches:
        for row_slice, texts in TextBatch.of(batch["text"]).chunks(chunk_bytes):
            yield batch[row_slice], texts
        # Arrow's memory pool would otherwise retain freed memory, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch size to a value suited to text data, unless it is already configured.

    Each batch has several copies outside the JVM heap. At Spark's default size, they use hundreds of MB per task.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_CONFIG_KEY, conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)))


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be of bounded size. The result is cached inside the broadcast
    value, which a worker retains for as long as its tasks use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
        return broadcast_state.value["built"]

    return get_or_create


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_text_features(
    df: DataFrame,
    feature_fn: Callable[[TextBatch], Columns],
    feature_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``feature_fn`` computes from the text. Only the text column is sent to Python workers."""
    configure_arrow_batch_size(df)
    schema = to_arrow_schema(as_schema(feature_schema))

    @arrow_udf(feature_schema)
    def features_udf(column: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(feature_fn(texts), schema)
            for _, texts in TextBatch.of(column).chunks(chunk_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    # With a plain projection, predicate pushdown would evaluate the UDF a second time.
    return df.drop(*schema.names).select("*", inline(array(features_udf(text_bytes()))))


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``map_fn`` with ``mapInArrow``, converting the columns it yields to record batches matching ``schema``."""
    configure_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(as_schema(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in map_fn(batches)
        ),
        schema,
    )


def count_by_key(
    df: DataFrame,
    count_fn: Callable[[TextBatch], Columns],
    key_col: str,
    key_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Sum the (key, count) pairs from ``count_fn`` by key, pre-aggregating in a bounded buffer before the shuffle."""

    def aggregate_counts(buffer: list[pa.Table]) -> Iterator[Columns]:
        totals = (
            pa.concat_tables(buffer)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        for batch in totals.to_batches():
            yield batch["key"], batch["count_sum"]

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for _, texts in iter_text_chunks(batches, chunk_bytes):
            buffer.append(pa.table(list(count_fn(texts)), ["key", "count"]))
            if sum(map(len, buffer)) >= COUNT_BUFFER_ROWS:
                yield from aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield from aggregate_counts(buffer)

    partial_counts_df = map_batches(
        df.select(text_bytes()), count_partition, f"{key_col} {key_type}, count bigint"
    )
    return partial_counts_df.groupBy(key_col).agg(F.sum("count").alias("count"))


def reduce_to_array(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type,
    merge: np.ufunc = np.add,
    result_type: type | None = None,
) -> np.ndarray:
    """Reduce a DataFrame of any size to a single fixed-shape array.

    Each task accumulates its batches into a zero-initialized array. The partial arrays are merged block by block
    in a shuffle, so the driver collects only one array regardless of task count. Blocks are compressed for transfer.
    """
    num_cells = prod(shape)

    def compress_block(start: int, block: np.ndarray) -> Columns:
        return [start], [zlib.compress(block, 1)]

    def decompress_block(payload: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(payload), dtype)

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        acc = np.zeros(num_cells, dtype)
        accumulate_fn(acc.reshape(shape), batches)
        for start in range(0, num_cells, BLOCK_CELLS):
            if (block := acc[start : start + BLOCK_CELLS]).any():
                yield compress_block(start, block)

    def merge_blocks(batches: Batches) -> Iterator[Columns]:
        merged = {}
        for batch in batches:
            for start, block in zip(
                batch["start"].to_pylist(),
                map(decompress_block, batch["block"].to_pylist()),
            ):
                merged[start] = (
                    merge(merged[start], block) if start in merged else block
                )
        yield from starmap(compress_block, merged.items())

    blocks_df = map_batches(
        df, reduce_partition, "start bigint, block binary"
    ).repartition("start")
    result = np.zeros(num_cells, result_type or dtype)
    for start, payload in map_batches(
        blocks_df, merge_blocks, "start bigint, block binary"
    ).collect():
        result[start : start + BLOCK_CELLS] = decompress_block(payload)
    return result.reshape(shape)


def rebatch_by_key(batches: Batches, key_col: str) -> Batches:
    """Rebatch input sorted by ``key_col`` so that no key spans multiple batches. Groups must be of bounded size."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key_col][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)

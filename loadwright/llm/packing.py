"""Sequence packing: pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs n for the dense layers plus a multiple of n^2
for attention. A training step waits for its slowest sequence, so balancing token counts alone is not enough.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from loadwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    text_bytes,
    iter_text_chunks,
    rebatch_by_key,
)
from loadwright.llm.texts import TextBatch, sizes_to_bounds, concat_ranges, run_bounds
from loadwright.llm.tokens import broadcast_encoder
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize, materialize_with_metric

TOKEN_ID_DTYPE = np.dtype("<u4")
# Length at which causal attention costs as much as the dense layers: 12 times a hidden size of 1024.
ATTENTION_PARITY = 12 * 1024
OUTPUT_BATCH_SIZE = 1024
POOLS_PER_TASK = 64
ROW_OVERHEAD_BYTES = 64
DUPLICATES_PER_CHUNK = 4096
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)


def compute_piece_cost(
    length: int | np.ndarray, attention_parity: float
) -> float | np.ndarray:
    return length + length * length / attention_parity


def assign_pieces_to_sequences(
    lengths: list[int], capacity: int, attention_parity: float
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack pieces into the fewest sequences, returning (piece, offset in piece, length, sequence, offset) tuples.

    Pieces are assigned longest first, each to the lowest-cost sequence with enough free space. A piece that fits in
    no sequence is split: it fills the one with the most free space and its remainder is requeued. Lengths never
    increase, so a sequence with too little space stays in a second heap until the pieces are short enough to fit,
    and each assignment takes logarithmic time.
    """
    queue = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapify(queue)
    cost_heap = [
        (0.0, sequence, capacity) for sequence in range(ceil(sum(lengths) / capacity))
    ]
    space_heap, assignments = [], []
    while queue:
        neg_length, piece, piece_offset = heappop(queue)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, sequence, -neg_free_space))
        cost, sequence, free_space = heappop(cost_heap)
        length = min(-neg_length, free_space)
        assignments.append(
            (piece, piece_offset, length, sequence, capacity - free_space)
        )
        if length < free_space:
            heappush(
                space_heap,
                (
                    length - free_space,
                    cost + compute_piece_cost(length, attention_parity),
                    sequence,
                ),
            )
        if length < -neg_length:
            heappush(queue, (neg_length + length, piece, piece_offset + length))
    return assignments


def _split_into_pieces(
    batch: pa.RecordBatch, token_ids: np.ndarray, doc_bounds: np.ndarray, capacity: int
) -> Columns:
    doc_lengths = np.diff(doc_bounds)
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_bounds = np.append(doc_bounds[doc_indices] + starts, len(token_ids))
    packed_ids = TextBatch(
        token_ids.view(np.uint8), piece_bounds * token_ids.itemsize
    ).to_arrow()
    return (
        batch["doc_id"].take(doc_indices),
        batch["repeat"].take(doc_indices),
        starts,
        np.diff(piece_bounds),
        doc_lengths[doc_indices],
        packed_ids,
    )


def _pack_pool(
    pool: pa.RecordBatch, num_pools: int, capacity: int, attention_parity: float
) -> Iterator[Columns]:
    packed_ids = TextBatch.of(pool["ids"])
    lengths = pool["length"].to_numpy()
    token_ids = packed_ids.data.view(f"u{len(packed_ids.data) // lengths.sum()}")
    piece_bounds = sizes_to_bounds(lengths)
    assignments = sorted(
        assign_pieces_to_sequences(lengths.tolist(), capacity, attention_parity),
        key=lambda assignment: assignment[3:],
    )
    for start in range(0, len(assignments), OUTPUT_BATCH_SIZE):
        pieces, piece_offsets, sizes, sequences, sequence_offsets = np.transpose(
            assignments[start : start + OUTPUT_BATCH_SIZE]
        )
        output_ids = token_ids[
            concat_ranges(piece_bounds[pieces] + piece_offsets, sizes)
        ].astype(TOKEN_ID_DTYPE)
        yield (
            pool["doc_id"].take(pieces),
            pool["start"].to_numpy()[pieces] + piece_offsets,
            sizes,
            pool["doc_tokens"].take(pieces),
            sequences * num_pools + pool["pool"][0].as_py(),
            sequence_offsets,
            compute_piece_cost(sizes, attention_parity),
            TextBatch(
                output_ids.view(np.uint8),
                sizes_to_bounds(sizes) * TOKEN_ID_DTYPE.itemsize,
            ).to_arrow(),
        )


def _compute_size_and_duplicates(texts_df: DataFrame) -> tuple[int, DataFrame]:
    """Return the total size in bytes and a materialized DataFrame of the duplicate rows' ``content`` and ``count``."""
    counts_df = texts_df.groupBy(
        "content", (F.length("text") + ROW_OVERHEAD_BYTES).alias("size")
    ).count()
    counts_df, total_bytes = materialize_with_metric(
        counts_df, expr("nvl(sum(size * count), 0)")
    )
    return total_bytes, materialize(counts_df.filter("count > 1").drop("size"))


def _add_duplicate_index(texts_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Add ``repeat``, the zero-based index of each row among its duplicates.

    To avoid skew, each group of duplicates is collapsed to one row and then exploded again across many tasks.
    """
    unique_df = lookup_join(
        texts_df, duplicates_df, ["content"], "left_anti"
    ).withColumn("repeat", lit(0).cast("bigint"))
    deduplicated_df = lookup_join(texts_df, duplicates_df, ["content"]).dropDuplicates(
        ["content"]
    )
    chunks_df = deduplicated_df.withColumn(
        "first", expr(f"explode(sequence(0L, count - 1, {DUPLICATES_PER_CHUNK}))")
    )
    duplicate_index = expr(
        f"explode(sequence(first, least(first + {DUPLICATES_PER_CHUNK}, count) - 1))"
    )
    partitioned_df = chunks_df.repartition(
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "content",
        "first",
    )
    return unique_df.unionByName(
        partitioned_df.withColumn("repeat", duplicate_index).drop("count", "first")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    attention_parity: float = ATTENTION_PARITY,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with the columns of ``PIECES_SCHEMA``.

    Each document is encoded as its token ids followed by ``eos_id``, so an empty document is just ``eos_id``. Every
    token belongs to exactly one piece, which begins at position ``start`` in its document and ``offset`` in its
    sequence. ``ids`` holds little-endian uint32 values. Duplicate rows and rows with a null id are all packed, and
    pieces of equal length are assigned in doc_id order. Other columns are ignored, and empty input gives no pieces.

    Pieces are hash-partitioned into pools of about ``pool_bytes`` of text. Each pool is therefore a representative
    sample of the corpus, and is balanced independently with less than one sequence of padding. Sequence ids may have
    gaps. The hash covers a piece's content and its row's duplicate index, so duplicates cannot skew pool sizes.
    """
    content_key = struct(
        "doc_id", xxhash64("text").alias("low"), xxhash64(lit(1), "text").alias("high")
    )
    texts_df = docs.select("doc_id", text_bytes()).withColumn("content", content_key)
    total_bytes, duplicates_df = _compute_size_and_duplicates(texts_df)
    num_pools = total_bytes // pool_bytes + 1
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch, chunk in iter_text_chunks(batches, 2 << 20):
            yield _split_into_pieces(
                batch, *get_encoder().encode(chunk, eos_id), capacity
            )

    def pack_pools(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "pool"):
            pool_bounds = run_bounds(batch["pool"].to_numpy())
            for start, end in zip(pool_bounds, pool_bounds[1:]):
                yield from _pack_pool(
                    batch[start:end], num_pools, capacity, attention_parity
                )

    split_schema = "doc_id bigint, repeat bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    pieces_df = map_batches(
        _add_duplicate_index(texts_df, duplicates_df).drop("content"),
        tokenize_and_split,
        split_schema,
    )
    pooled_df = pieces_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids", "repeat"), lit(num_pools))
    )
    num_partitions = min(
        num_pools,
        max(
            num_pools // POOLS_PER_TASK,
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    sorted_df = pooled_df.repartition(num_partitions, "pool").sortWithinPartitions(
        "pool", "doc_id", "start", "doc_tokens", "ids"
    )
    return map_batches(sorted_df, pack_pools, PIECES_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ids, its cost, and the doc_ids and lengths for its attention mask."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            capacity * TOKEN_ID_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        "cost",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )

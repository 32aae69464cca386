"""A byte-level language model using logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each bit of a text is predicted from per-context counters, once for each of several context orders. A mixer computes
a weighted sum of the predictions' log odds, with weights gated on the bit position and on the confidence of the
longest contexts. An adaptive probability map (APM) then refines the result. The mixer and APM are trained online,
with one gradient step per mini-batch.

A compressor does all this in one sequential pass. To distribute it, training runs on the counts of all distinct
windows (a byte and its preceding context), which capture everything the model can observe in a corpus. The counters
are exact sums over the windows. Each online learner trains on one shard of the windows, and the learned parameters
are averaged. Scoring never updates the model, so scores do not depend on document order.

The window counts stay in a distributed table of any size. Windows are partitioned by their last three context bytes,
so each task has all the counts for its long contexts. Skewed contexts are split further by the preceding byte, and
the context's totals are replicated to each split. The number of short contexts is bounded by the alphabet size, so
their counts are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    count_by_key,
    text_bytes,
    iter_text_chunks,
    rebatch_by_key,
)
from loadwright.llm.texts import (
    TextBatch,
    sizes_to_bounds,
    run_bounds,
    run_sums,
    splitmix64,
)
from loadwright.llm.unigrams import most_frequent
from loadwright.operators.joins import lookup_join
from loadwright.schema import disambiguate_names
from loadwright.storage.scratch import materialize, materialize_with_metric

SHORT_ORDERS = (1, 2)
LONG_ORDERS = (3, 4, 5)
ORDERS = SHORT_ORDERS + LONG_ORDERS
CONTEXT_BYTES = max(ORDERS)
# A window is packed into the high bytes of a uint64; the remaining bits hold its text's index within the chunk.
TEXT_INDEX_BITS = 64 - 8 * (CONTEXT_BYTES + 1)
TEXT_INDEX_MASK = np.uint64((1 << TEXT_INDEX_BITS) - 1)
END = b"\n"
PRIOR_COUNT = 0.2
CONFIDENCE_THRESHOLDS = (1, 8, 64)
GATING_ORDERS = 3
NUM_GATES = 8 * (len(CONFIDENCE_THRESHOLDS) + 1) ** GATING_ORDERS
MAX_LOG_ODDS = 14
NUM_KNOTS = 2 * MAX_LOG_ODDS + 2
MIXER_SIZE = (len(ORDERS) + 1) * NUM_GATES
BIT_POSITIONS = np.arange(8, dtype=np.int32)[:, None]

CHUNK_BYTES = 4 << 20
BLOCK_BYTES = 1 << 17
WINDOWS_PER_STEP = 512
WINDOWS_PER_BLOCK = 4096
WINDOWS_PER_LEARNER = 250_000
# Maximum number of rows sharing a four-byte context, if each window appears once for counting and once for scoring.
WINDOWS_PER_GROUP = 2 * 256**2
# Row roles: a window of an unsplit context, a window of a split context, or a split context's total for one next byte.
IN_WHOLE, IN_PART, TOTAL = range(3)


def _extract_ngrams(windows: np.ndarray, orders: tuple[int, ...]) -> np.ndarray:
    """Return each window's trailing n-gram for each order in turn, with the order stored in the top byte."""
    return np.concatenate(
        [windows & ((1 << 8 * (order + 1)) - 1) | order << 56 for order in orders]
    )


@dataclass(frozen=True)
class NgramCounts:
    """Sorted distinct n-grams and the exclusive prefix sums of their counts.

    N-grams that share a context and a bit prefix are contiguous, so each counter is a difference of two prefix sums.
    """

    orders: tuple[int, ...]
    grams: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, orders: tuple[int, ...]) -> Self:
        """Build n-gram counts from (window, count) rows."""
        ngrams = _extract_ngrams(rows["window"].to_numpy(), orders)
        sort_indices = np.argsort(ngrams)
        runs = run_bounds(ngrams[sort_indices])
        prefix_sums = sizes_to_bounds(
            np.tile(rows["count"].to_numpy(), len(orders))[sort_indices]
        )
        return cls(orders, ngrams[sort_indices[runs[:-1]]], prefix_sums[runs])

    def seen(self, windows: np.ndarray) -> np.ndarray:
        """Return how often each bit value followed the same context and bit prefix.

        The result is indexed by (bit value, order, bit position, window).
        """
        ngrams, inverse = np.unique(
            _extract_ngrams(windows, self.orders), return_inverse=True
        )
        starts = ngrams >> (8 - BIT_POSITIONS) << (8 - BIT_POSITIONS)
        bin_edges = np.stack([starts + i * (128 >> BIT_POSITIONS) for i in range(3)])
        bit_counts = np.diff(
            self.sums[np.searchsorted(self.grams, bin_edges)], axis=0
        ).astype(np.float32)
        return bit_counts.take(inverse.reshape(len(self.orders), -1), axis=2).swapaxes(
            1, 2
        )


@dataclass(frozen=True)
class ContextModel:
    """A materialized (window, count) table, short-context counts, and the parameters (mixer weights, then the APM)."""

    counts: DataFrame
    short: NgramCounts
    parameters: np.ndarray


def _iter_sorted_windows(
    texts: TextBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window for every byte of the normalized texts, in ascending order, one block at a time.

    Each block is a tuple of its distinct windows, their counts, and the text index of each occurrence.
    """
    packed = np.empty(len(texts.data) + len(texts), np.uint64)
    offset = 0
    for row_slice, chunk in texts.chunks(BLOCK_BYTES):
        words, bounds = chunk.lower().words()
        padded = words.join(bounds).wrap(END * CONTEXT_BYTES, END)
        is_complete = np.ones(len(padded.data), bool)
        is_complete[padded.bounds[1:, None] - np.arange(1, CONTEXT_BYTES + 1)] = False
        text_ids = np.repeat(
            np.arange(row_slice.start, row_slice.stop, dtype=np.uint16),
            padded.sizes - CONTEXT_BYTES,
        )
        packed[offset : offset + len(text_ids)] = (padded.octets() & ~TEXT_INDEX_MASK)[
            is_complete
        ] | text_ids
        offset += len(text_ids)
    packed[:offset].sort()
    for block in np.array_split(packed[:offset], offset // BLOCK_BYTES + 1):
        windows = (block >> TEXT_INDEX_BITS).view(np.int64)
        runs = run_bounds(windows)
        yield windows[runs[:-1]], np.diff(runs), (block & TEXT_INDEX_MASK).view(
            np.int64
        )


def window_counts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    windows, counts = np.hstack([block[:2] for block in _iter_sorted_windows(texts)])
    runs = run_bounds(windows)
    return windows[runs[:-1]], run_sums(counts, runs)


def _get_bits_and_prefixes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit of the last byte and its bit prefix with a leading 1, indexed by (bit position, window)."""
    with_sentinel = (windows & 0xFF | 0x100).astype(np.int32)
    return (with_sentinel >> (7 - BIT_POSITIONS) & 1).astype(
        np.float32
    ), with_sentinel >> (8 - BIT_POSITIONS)


def _extract_window_bytes(num_bytes: int, offset: int = 0) -> Column:
    return shiftright("window", 8 * offset).bitwiseAND((1 << 8 * num_bytes) - 1)


def _split_skewed_contexts(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Split each skewed context into 256 groups and replicate its totals to each. Longer contexts never span groups."""
    order = min(LONG_ORDERS)
    flagged_df = lookup_join(
        df.drop("role"),
        skewed_df.withColumn("role", lit(IN_PART)),
        ["group"],
        "left",
        ["window"],
    )
    salt = when(isnull("role"), 0).otherwise(_extract_window_bytes(1, order + 1))
    totals_df = (
        flagged_df.filter(isnotnull("role"))
        .groupBy("group", _extract_window_bytes(order + 1).alias("window"))
        .agg(
            F.sum("count").alias("count"),
            lit(False).alias("wanted"),
            lit(TOTAL).alias("role"),
        )
        .withColumn("group", explode(sequence("group", col("group") + 255)))
    )
    return (
        flagged_df.withColumn("group", col("group") + salt)
        .fillna({"role": IN_WHOLE})
        .unionByName(totals_df)
    )


def _partition_by_context(windows_df: DataFrame) -> DataFrame:
    """Repartition and sort materialized rows by long context, in groups of at most about ``WINDOWS_PER_GROUP``."""
    df = windows_df.withColumns(
        {
            "group": 256 * _extract_window_bytes(min(LONG_ORDERS), 1),
            "role": lit(IN_WHOLE),
        }
    )
    sizes_df = df.groupBy("group").count()
    skewed_df, num_skewed = materialize_with_metric(
        sizes_df.filter(col("count") > WINDOWS_PER_GROUP).drop("count"), count("*")
    )
    df = _split_skewed_contexts(df, skewed_df) if num_skewed else df
    return df.repartition("group").sortWithinPartitions("group")


def _iter_long_context_counts(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of the rows flagged ``wanted``, along with their long-context bit counts.

    Expects (window, count, wanted) rows partitioned by :func:`_partition_by_context`.
    """
    for batch in rebatch_by_key(batches, "group"):
        roles = batch["role"].to_numpy()
        query_rows = batch.filter(batch["wanted"])
        # Deduplicate the totals: a batch may contain several splits of a context, each with its own copy.
        totals = batch.filter(roles == TOTAL)
        totals = totals.take(
            np.unique(totals["window"].to_numpy(), return_index=True)[1]
        )
        counters = [
            NgramCounts.of(
                pa.concat_batches([batch.filter(roles == IN_WHOLE), totals]),
                LONG_ORDERS[:1],
            ),
            NgramCounts.of(batch.filter(roles != TOTAL), LONG_ORDERS[1:]),
        ]
        for start in range(0, len(query_rows), WINDOWS_PER_BLOCK):
            block = query_rows[start : start + WINDOWS_PER_BLOCK]
            yield block, np.hstack(
                [counter.seen(block["window"].to_numpy()) for counter in counters]
            )


def _compute_log_odds_and_confidence(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    confidence = sum(
        (zeros + ones >= threshold).view(np.uint8)
        for threshold in CONFIDENCE_THRESHOLDS
    )
    return np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)), confidence


class _Mixture:
    """Forward pass for a batch of bits: the log odds before and after the APM, and the parameter indices used."""

    def __init__(
        self,
        parameters: np.ndarray,
        log_odds: np.ndarray,
        confidence: np.ndarray,
        prefixes: np.ndarray,
    ):
        self.gates = BIT_POSITIONS.astype(np.intp)
        for level in confidence[-GATING_ORDERS:]:
            self.gates = self.gates * (len(CONFIDENCE_THRESHOLDS) + 1) + level
        self.inputs = [*log_odds, 1]
        weights = parameters[:MIXER_SIZE].reshape(-1, NUM_GATES)
        corrections = parameters[MIXER_SIZE:]
        mixed = sum(
            weight.take(self.gates) * value
            for weight, value in zip(weights, self.inputs)
        )
        self.mixed = np.clip(mixed, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        floored = np.floor(self.mixed)
        self.knots, self.rise = (
            floored.astype(np.intp) + (prefixes * NUM_KNOTS + MAX_LOG_ODDS),
            self.mixed - floored,
        )
        lower = corrections.take(self.knots)
        upper = corrections[1:].take(self.knots)
        self.refined = self.mixed + lower + self.rise * (upper - lower)

    def gradient(self, bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the gradient of the coding cost. The mixer and APM each use the loss of their own output."""
        mixer_error, apm_error = (
            counts * (1 / (1 + np.exp(-logits)) - bits)
            for logits in (self.mixed, self.refined)
        )
        mixer_grads = [
            np.bincount(self.gates.ravel(), (mixer_error * x).ravel(), NUM_GATES)
            for x in self.inputs
        ]
        knots = np.append(self.knots, self.knots + 1)
        knot_grads = np.stack((1 - self.rise, self.rise)) * apm_error
        return np.concatenate(
            [*mixer_grads, np.bincount(knots, knot_grads.ravel(), 256 * NUM_KNOTS)]
        )


def init_parameters() -> np.ndarray:
    """Return uniform mixer weights and an identity APM."""
    parameters = np.zeros(MIXER_SIZE + 256 * NUM_KNOTS, np.float32)
    parameters[: len(ORDERS) * NUM_GATES] = 1 / len(ORDERS)
    return parameters


def train_online(
    short_counts: NgramCounts,
    long_counts: np.ndarray,
    windows: np.ndarray,
    counts: np.ndarray,
    lr: float = 0.04,
) -> np.ndarray:
    """Train the mixer and APM on windows in pseudorandom order, with one AdaGrad step per mini-batch.

    Each bit is predicted from leave-one-out counts that exclude its own occurrence. Otherwise the longest context
    would always appear correct, and the model would overfit to it and generalize poorly to new text.
    """
    parameters = init_parameters()
    squared_grad_sum = np.ones(len(parameters))
    permutation = np.argsort(splitmix64(windows.view(np.uint64)))
    for start in range(0, len(permutation), WINDOWS_PER_STEP):
        indices = permutation[start : start + WINDOWS_PER_STEP]
        bits, prefixes = _get_bits_and_prefixes(windows[indices])
        zeros, ones = np.hstack(
            (short_counts.seen(windows[indices]), long_counts[..., indices])
        )
        mixture = _Mixture(
            parameters,
            *_compute_log_odds_and_confidence(zeros - (1 - bits), ones - bits),
            prefixes,
        )
        gradient = mixture.gradient(bits, counts[indices])
        squared_grad_sum += gradient**2
        parameters -= lr * gradient / np.sqrt(squared_grad_sum)
    return parameters


def train_context_model(docs: DataFrame) -> ContextModel:
    """Train on every byte of every row, including duplicates. With empty input, the model assigns eight bits per byte.

    Counters never collide, regardless of the number of contexts. Only short-context counts are collected and broadcast.
    """
    aggregated_df = count_by_key(docs, window_counts, "window", "bigint", CHUNK_BYTES)
    counts_df, num_windows = materialize_with_metric(aggregated_df, count("*"))
    suffix = _extract_window_bytes(max(SHORT_ORDERS) + 1).alias("window")
    short_counts = NgramCounts.of(
        counts_df.groupBy(suffix).agg(F.sum("count").alias("count")).toArrow(),
        SHORT_ORDERS,
    )
    short_bc = docs.sparkSession.sparkContext.broadcast(vars(short_counts))

    def add_long_counts(batches: Batches) -> Iterator[Columns]:
        for block, counts in _iter_long_context_counts(batches):
            packed = TextBatch(
                counts.T.ravel().view(np.uint8),
                np.arange(len(block) + 1) * counts[..., 0].nbytes,
            )
            yield block["window"], block["count"], packed.to_arrow()

    def train_shard(shard: pa.Table) -> pa.Table:
        packed = TextBatch.of(shard["seen"].combine_chunks())
        long_counts = (
            packed.data.view(np.float32).reshape(len(shard), 8, len(LONG_ORDERS), 2).T
        )
        params = train_online(
            NgramCounts(**short_bc.value),
            long_counts,
            shard["window"].to_numpy(),
            shard["count"].to_numpy(),
        )
        return pa.table({"place": np.arange(len(params)), "value": params})

    partitioned_df = _partition_by_context(counts_df.withColumn("wanted", lit(True)))
    train_df = map_batches(
        partitioned_df, add_long_counts, "window bigint, count bigint, seen binary"
    )
    shard_id = pmod(
        xxhash64("window"), lit(max(ceil(num_windows / WINDOWS_PER_LEARNER), 1))
    )
    params_df = (
        train_df.withColumn("learner", shard_id)
        .groupBy("learner")
        .applyInArrow(train_shard, "place bigint, value float")
    )
    parameters = init_parameters()
    for index, value in params_df.groupBy("place").avg("value").collect():
        parameters[index] = value
    short_bc.unpersist()
    return ContextModel(counts_df, short_counts, parameters)


def _compute_window_costs(model: ContextModel, windows_df: DataFrame) -> DataFrame:
    """Return (window, cost) for each of the given distinct windows, including those not seen in training."""
    short_bc = windows_df.sparkSession.sparkContext.broadcast(vars(model.short))
    parameters = model.parameters

    def compute_costs(batches: Batches) -> Iterator[Columns]:
        short_counts = NgramCounts(**short_bc.value)
        for block, long_counts in _iter_long_context_counts(batches):
            windows = block["window"].to_numpy()
            bits, prefixes = _get_bits_and_prefixes(windows)
            logits = _Mixture(
                parameters,
                *_compute_log_odds_and_confidence(
                    *np.hstack((short_counts.seen(windows), long_counts))
                ),
                prefixes,
            ).refined
            yield windows, np.log2(
                (1 + np.exp(logits * (1 - 2 * bits))).prod(axis=0, dtype=np.float64)
            )

    query_df = materialize(windows_df).selectExpr(
        "window", "0L AS count", "true AS wanted"
    )
    combined_df = model.counts.withColumn("wanted", lit(False)).unionByName(query_df)
    return map_batches(
        _partition_by_context(combined_df), compute_costs, "window bigint, cost double"
    )


def _collect_window_costs(
    model: ContextModel, windows_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the given distinct windows and their costs to the driver, sorted by window."""
    cost_table = _compute_window_costs(model, windows_df).toArrow().sort_by("window")
    return cost_table["window"].to_numpy(), cost_table["cost"].to_numpy()


def compute_coding_costs(model: ContextModel, windows: np.ndarray) -> np.ndarray:
    """Return the coding cost in bits of each window's last byte. Every call scans the model's count table."""
    distinct_df = model.counts.sparkSession.createDataFrame(
        pa.table({"window": np.unique(windows)})
    )
    sorted_windows, costs = _collect_window_costs(model, distinct_df)
    return costs[np.searchsorted(sorted_windows, windows)]


def score_texts(
    docs: DataFrame, model: ContextModel, max_broadcast_windows: int = 2_000_000
) -> DataFrame:
    """Add the ``log10_probability`` and ``bits_per_byte`` columns.

    Each text is normalized by lowercasing A to Z, joining its words with single spaces and appending an end byte.
    Null or empty text consists of only that byte, and long text is never truncated. Every row is scored regardless
    of its ID, and identical texts get identical scores. Added columns replace existing ones of the same name. Empty
    input produces an empty result.

    The costs of up to ``max_broadcast_windows`` frequent windows are broadcast and looked up during the scan. All
    other windows are joined against the model's count table, which is equally exact.
    """
    frequent_costs = _collect_window_costs(
        model, most_frequent(model.counts, max_broadcast_windows)
    )
    costs_bc = docs.sparkSession.sparkContext.broadcast(frequent_costs)

    def score_frequent_windows(batches: Batches) -> Iterator[Columns]:
        frequent_windows, costs = costs_bc.value
        for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
            (bits, sizes), misses = np.zeros((2, len(texts))), []
            for windows, counts, text_ids in _iter_sorted_windows(texts):
                indices = np.searchsorted(frequent_windows, windows)
                is_frequent = (
                    np.searchsorted(frequent_windows, windows, "right") > indices
                )
                is_hit = np.repeat(is_frequent, counts)
                bits += np.bincount(
                    text_ids[is_hit],
                    np.repeat(costs[indices[is_frequent]], counts[is_frequent]),
                    len(texts),
                )
                sizes += np.bincount(text_ids, minlength=len(texts))
                misses.append(
                    (
                        np.repeat(windows[~is_frequent], counts[~is_frequent]),
                        text_ids[~is_hit],
                    )
                )
            rare_windows, text_ids = np.hstack(misses)
            bounds = sizes_to_bounds(np.bincount(text_ids, minlength=len(texts)))
            yield batch[hash_col], bits, sizes, pa.ListArray.from_arrays(
                bounds, rare_windows[np.argsort(text_ids, stable=True)]
            )

    (hash_col,) = disambiguate_names(["_digest"], docs.columns)
    hashed_df = docs.drop("log10_probability", "bits_per_byte").withColumn(
        hash_col, unhex(sha2(text_bytes(), 256))
    )
    schema = f"{hash_col} binary, bits double, size double, rare array<bigint>"
    partial_df = materialize(
        map_batches(
            hashed_df.select(hash_col, text_bytes()), score_frequent_windows, schema
        ).dropDuplicates([hash_col])
    )
    rare_df = partial_df.select(hash_col, explode("rare").alias("window"))
    rare_costs_df = materialize(
        _compute_window_costs(model, rare_df.select("window").distinct())
    )
    joined_df = lookup_join(rare_df, rare_costs_df, ["window"], spread_by=[hash_col])
    rare_totals_df = joined_df.groupBy(hash_col).agg(F.sum("cost").alias("rest"))
    total_bits = col("bits") + zeroifnull("rest")
    scores_df = partial_df.join(rare_totals_df, hash_col, "left").select(
        hash_col,
        (-total_bits * log(2, 10)).alias("log10_probability"),
        (total_bits / col("size")).alias("bits_per_byte"),
    )
    # Materialize the scores so that AQE can split join partitions skewed by heavily duplicated texts.
    return hashed_df.join(materialize(scores_df), hash_col).drop(hash_col)

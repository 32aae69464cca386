"""Quality rules with thresholds learned per language and source.

A fixed cutoff that suits English prose rejects ordinary German text or forum posts. Instead, each group gets its own
thresholds: Tukey-style fences set a multiple of the spread beyond its quartiles. Quartiles and spreads come from
mergeable sketches of all documents. Unlike a tail quantile cutoff, this removes nothing from a clean group, and it
remains robust when up to a quarter of a group is low-quality text of one kind.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from loadwright.llm import quantile_sketches
from loadwright.llm.batches import Columns, add_text_features
from loadwright.llm.texts import (
    LETTER,
    NOT_SPACE,
    UTF8_START_BYTE,
    UPPER_CASE,
    TextBatch,
    byte_lookup_table,
    run_sums,
    window_hashes,
)
from loadwright.operators.joins import lookup_join
from loadwright.schema import disambiguate_names, named
from loadwright.storage.scratch import materialize

DEFAULT_GROUP_COLUMNS = ("lang", "source")
SYMBOL = byte_lookup_table(b"#*$%&|<>")
REPEAT_WINDOW = 8
WINDOWS_AT_ONCE = 1 << 19
# Fixed base rules that apply alongside the learned thresholds, even when an entire source is low quality.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_letters bigint, n_capitals bigint, n_stutters bigint"
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, given as SQL expressions, and the directions in which outliers are flagged.

    ``trials`` is the number of independent observations behind the ratio. For example, character ratios use the word
    count, because characters within a word are not independent.
    """

    name: str
    numerator: str
    denominator: str
    low_is_bad: bool = False
    high_is_bad: bool = True
    trials: str = "n_words"

    def value(self) -> Column:
        return try_divide(expr(self.numerator), expr(self.denominator))


SIGNALS = (
    QualitySignal("mean_word_length", "word_chars", "n_words", low_is_bad=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words"),
    QualitySignal("capital_share", "n_capitals", "word_chars"),
    QualitySignal(
        "letter_share", "n_letters", "word_chars", low_is_bad=True, high_is_bad=False
    ),
    QualitySignal(
        "duplicates_per_line", "n_dup_lines", "n_lines - n_dup_lines", trials="n_lines"
    ),
    QualitySignal(
        "repeat_word_share",
        "n_repeat_words",
        "n_words",
        trials=f"n_words / {REPEAT_WINDOW}",
    ),
    QualitySignal("stutter_share", "n_stutters", "n_words"),
)


def _count_consecutive_repeats(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(codes) + 1, bool)
    is_repeat[1:-1] = codes[1:] == codes[:-1]
    is_repeat[bounds] = False
    return run_sums(is_repeat[:-1], bounds, np.int32)


def _partition_windows(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Hash-partition the window start positions to bound the number of distinct windows per partition."""
    num_windows = max(len(codes) - REPEAT_WINDOW + 1, 0)
    num_partitions = num_windows // WINDOWS_AT_ONCE + 1
    partition_ids = np.zeros(num_windows, np.uint16)
    for chunk_start in range(
        0, num_windows if num_partitions > 1 else 0, WINDOWS_AT_ONCE
    ):
        chunk = codes[
            chunk_start : chunk_start + WINDOWS_AT_ONCE + REPEAT_WINDOW - 1
        ].astype(np.uint64)
        hashes = window_hashes(
            chunk, np.arange(len(chunk) - REPEAT_WINDOW + 1), REPEAT_WINDOW
        )
        partition_ids[chunk_start : chunk_start + WINDOWS_AT_ONCE] = (
            hashes % num_partitions
        )
    return (
        np.flatnonzero(partition_ids == partition_id)
        for partition_id in range(num_partitions)
    )


def _count_repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated windows. Windows are compared by text index and exact word codes, not by hash."""
    covered = np.zeros(len(codes), bool)
    for partition in _partition_windows(codes):
        seen_starts = partition[:0]
        for chunk_start in range(0, len(partition), WINDOWS_AT_ONCE):
            starts = np.append(
                seen_starts, partition[chunk_start : chunk_start + WINDOWS_AT_ONCE]
            )
            text_ids = np.searchsorted(bounds, starts, "right").astype(np.int32)
            starts, text_ids = (
                values[starts + REPEAT_WINDOW <= bounds[text_ids]]
                for values in (starts, text_ids)
            )
            windows = np.column_stack(
                [text_ids, *(codes[starts + offset] for offset in range(REPEAT_WINDOW))]
            )
            byte_offsets = (
                np.arange(len(starts) + 1) * windows.itemsize * windows.shape[1]
            )
            distinct, window_ids = TextBatch(
                windows.view(np.uint8).ravel(), byte_offsets
            ).distinct()
            covered[
                starts[np.bincount(window_ids)[window_ids] > 1, None]
                + np.arange(REPEAT_WINDOW)
            ] = True
            seen_starts = np.zeros(len(distinct), np.int64)
            seen_starts[window_ids] = starts
    return run_sums(covered, bounds, np.int32)


def _line_counts(text: pa.Scalar) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.as_py().split(b"\n")))
    return len(lines), len(lines) - len(set(lines))


def _word_codes(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the words, returning their integer codes and the per-text offsets."""
    words, bounds = zip(*(piece.words() for piece in texts.pieces()))
    encoded = pa.chunked_array(
        [piece_words.to_arrow() for piece_words in words]
    ).dictionary_encode()
    return np.concatenate(
        [np.zeros(0, np.int32), *(chunk.indices for chunk in encoded.chunks)]
    ), sum(bounds)


def _compute_text_counts(texts: TextBatch) -> Columns:
    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return sum(piece.count(byte_mask) for piece in texts.pieces())

    lines, duplicate_lines = np.transpose(
        [_line_counts(text) for text in texts.to_arrow()]
    )
    codes, bounds = _word_codes(texts)
    return (
        np.diff(bounds),
        count_bytes(NOT_SPACE & UTF8_START_BYTE),
        count_bytes(SYMBOL),
        duplicate_lines,
        _count_repeated_words(codes, bounds),
        lines,
        count_bytes(LETTER & UTF8_START_BYTE),
        count_bytes(UPPER_CASE),
        _count_consecutive_repeats(codes, bounds),
    )


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the columns in ``COUNTS_SCHEMA``, which are all 0 for an empty text.

    Words are separated by ASCII whitespace, and characters are code points. Blank lines are ignored, and a duplicate
    line is one that equals an earlier line. Repeated words are those in an eight-word window that occurs more than
    once in the text. ``n_stutters`` counts words that equal the previous word.
    """
    return add_text_features(docs, _compute_text_counts, COUNTS_SCHEMA)


def _group(group_cols: Sequence[str]) -> Column:
    """Build the group key as an array. Array comparison is null-safe, so a null language or source forms its own group."""
    return array(*(named(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def sketch_signals(
    counts_df: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Build per-group quantile sketches of each signal and its trials, over the documents that pass the base rules.

    Sketches from multiple corpora can be combined with a union.
    """
    metrics = {signal.name: signal.value() for signal in signals}
    metrics |= {signal.trials: expr(signal.trials).cast("double") for signal in signals}
    values = array(
        *(
            struct(lit(name).alias("signal"), value.alias("value"))
            for name, value in metrics.items()
        )
    )
    observations = counts_df.select(
        _group(group_cols).alias("group"), inline(when(~_fails_base_rules(), values))
    )
    return quantile_sketches.build_sketches(observations, ["group", "signal"], "value")


def _outlier_bounds(signal: QualitySignal, reach: float) -> Column:
    signal_stats = col("measures")[signal.name]
    trial_stats = col("measures")[signal.trials]
    q1 = signal_stats["quantiles"][0]
    q3 = signal_stats["quantiles"][1]
    spread = q3 - q1 + 0.5 / sqrt(trial_stats["quantiles"][0])
    margin = reach * spread * (1 + 1 / sqrt(signal_stats["count"]))
    return struct(
        when(lit(signal.low_is_bad), q1 - margin).alias("low"),
        when(lit(signal.high_is_bad), q3 + margin).alias("high"),
    ).alias(signal.name)


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    prior_docs: int = 20,
) -> DataFrame:
    """Return one row per group, with a low and a high threshold for each signal.

    A signal's spread is its interquartile range plus a sampling error term: the maximum standard error of a
    proportion at the lower quartile of its trials. Margins widen smoothly for languages with fewer documents, up to
    double for a single document. Thresholds are never shared across languages.

    :param reach: distance from a quartile to its threshold, as a multiple of the spread.
    :param prior_docs: weight, in documents, of a language's quartiles as the prior for each of its sources.
    """
    levels_sql = "explode(transform(sequence(least(1, size(group)), size(group)), depth -> slice(group, 1, depth)))"
    level_sketches = materialize(sketches).withColumn("level", expr(levels_sql))
    keys = ["level", "signal"]
    quartiles = materialize(
        quantile_sketches.quantiles(
            quantile_sketches.merge_sketches(level_sketches, keys), keys, [0.25, 0.75]
        )
    )

    def blend_quantiles(parent: Column, child: Column) -> Column:
        weight = child["count"] / (child["count"] + prior_docs)
        blended = zip_with(
            parent["quantiles"],
            child["quantiles"],
            lambda prior, observed: prior + weight * (observed - prior),
        )
        return parent.withField("quantiles", blended)

    coarse_to_fine = sort_array(
        collect_list(struct(size("level"), "count", "quantiles"))
    )
    return (
        lookup_join(level_sketches.select("group", *keys).distinct(), quartiles, keys)
        .groupBy("group", "signal")
        .agg(coarse_to_fine.alias("levels"))
        .withColumn("blended", aggregate("levels", col("levels")[0], blend_quantiles))
        .groupBy("group")
        .agg(
            map_from_entries(collect_list(struct("signal", "blended"))).alias(
                "measures"
            )
        )
        .select(
            "group",
            struct(*(_outlier_bounds(signal, reach) for signal in signals)).alias(
                "limits"
            ),
        )
    )


def apply_thresholds(
    counts_df: DataFrame,
    thresholds: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Join each document to its group's thresholds, and add base_failed, outliers (signal names) and kept.

    Documents whose group has no thresholds are checked against the base rules only.
    """
    counts_df = counts_df.drop("base_failed", "outliers", "kept")
    key_col, limits_col = disambiguate_names(["group", "limits"], counts_df.columns)
    joined = lookup_join(
        counts_df.withColumn(key_col, _group(group_cols)),
        thresholds.toDF(key_col, limits_col),
        [key_col],
        "left",
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = col(limits_col)[signal.name]
        return when(
            (signal.value() < bounds["low"]) | (signal.value() > bounds["high"]),
            signal.name,
        )

    base_failed = _fails_base_rules()
    outliers = array_compact(array(*map(flag_outlier, signals)))
    result_cols = {
        "base_failed": base_failed,
        "outliers": outliers,
        "kept": ~base_failed & (size(outliers) == 0),
    }
    return joined.withColumns(result_cols).drop(key_col, limits_col)


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    reach: float = 3.0,
) -> DataFrame:
    """Add text counts and pass/fail results, using thresholds fitted on the same documents.

    Null or empty texts fail the base rules, and long texts are not truncated. A null language or source forms its
    own group. Duplicate rows each count and get the same result, and a value exactly on a threshold passes. Existing
    columns of the same name are overwritten. Empty input yields empty output.

    The counts are computed twice, for the sketches and for the results, which is cheaper than materializing the texts.
    """
    counts_df = add_text_counts(docs)
    return apply_thresholds(
        counts_df,
        materialize(fit_thresholds(sketch_signals(counts_df, group_cols), reach=reach)),
        group_cols,
    )


def keep_good(
    docs: DataFrame,
    group_cols: Sequence[str] = DEFAULT_GROUP_COLUMNS,
    reach: float = 3.0,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    keys = {f"key_{index}": named(name) for index, name in enumerate(group_cols)}
    packed = docs.select(
        struct("*").alias("row"),
        "text",
        *(key.alias(name) for name, key in keys.items()),
    )
    return evaluate_quality(packed, list(keys), reach).filter("kept").select("row.*")

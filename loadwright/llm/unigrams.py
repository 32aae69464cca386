"""An exact unigram model with additive smoothing, used as a baseline for stronger language models.

Each text is tokenized into its words, with ASCII letters lowercased, plus one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from loadwright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    count_by_key,
    text_bytes,
    iter_text_chunks,
)
from loadwright.llm.texts import TextBatch, run_sums
from loadwright.operators.joins import lookup_join
from loadwright.schema import as_schema, named
from loadwright.storage.scratch import materialize, materialize_with_metric

# Words are never empty, so the end-of-text token cannot collide with one.
END = b""
CHUNK_BYTES = 4 << 20
MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class UnigramModel:
    """A materialized (word, count) table with its total token count and vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int


def _word_counts(texts: TextBatch) -> Columns:
    words, counts = texts.lower().words()[0].to_arrow().value_counts().flatten()
    return pa.concat_arrays([words.cast(pa.binary()), pa.array([END])]), np.append(
        counts, len(texts)
    )


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Build a unigram model from the token counts of all documents."""
    totals = array(coalesce(F.sum("count"), lit(0)), count("*"))
    counts, (total_tokens, vocab_size) = materialize_with_metric(
        count_by_key(docs, _word_counts, "word", "binary", CHUNK_BYTES), totals
    )
    return UnigramModel(counts, total_tokens, vocab_size)


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most ``max_rows`` of the most frequent rows, using a cutoff from a log-scale histogram of the counts.

    Filtering on a cutoff avoids sorting the top rows of every partition in a single task.
    """
    bucket = floor(8 * log2("count")).alias("level")
    cumulative_rows = 0
    for cutoff, bucket_size in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + bucket_size) > max_rows:
            return counts.filter(bucket > cutoff)
    return counts


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    key: str = "doc_id",
    smoothing: float = 0.1,
    max_common_words: int = 400_000,
) -> DataFrame:
    """Return the key, n_tokens, n_known (tokens seen in training) and log10_probability of each input row.

    Up to ``max_common_words`` frequent words of at most ``MAX_COMMON_WORD_LENGTH`` bytes are broadcast and looked up
    during the scan. The remaining words are joined to the full counts table. Both paths are exact, and handling the
    frequent words first keeps hot keys out of the join.
    """
    short_words = model.counts.filter(length("word") <= MAX_COMMON_WORD_LENGTH)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        most_frequent(short_words, max_common_words).toArrow().combine_chunks()
    )
    end_token_count = sum(
        row["count"] for row in model.counts.filter(col("word") == END).collect()
    )

    def score_common_words(batches: Batches) -> Iterator[Columns]:
        log_counts = np.append(
            np.log10(broadcast_counts.value["count"].to_numpy() + smoothing), 0
        )
        common_words = broadcast_counts.value["word"].cast(pa.large_binary())
        for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
            words, offsets = texts.lower().words()
            vocab_indices = (
                pc.index_in(words.to_arrow(), common_words).fill_null(-1).to_numpy()
            )
            rare_positions = np.flatnonzero(vocab_indices < 0)
            yield (
                np.diff(offsets) + 1,
                run_sums(vocab_indices >= 0, offsets) + (end_token_count > 0),
                run_sums(log_counts[vocab_indices], offsets, np.float64)
                + log10(end_token_count + smoothing),
                pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets),
                    words.to_arrow().take(rare_positions),
                ),
                batch["key"],
            )

    keyed_docs = docs.select(named(key).alias("key"), text_bytes())
    partial_schema = as_schema(
        "n_tokens bigint, n_known bigint, logs double, rare array<binary>"
    ).add(keyed_docs.schema["key"])
    partial_scores = materialize(
        map_batches(keyed_docs, score_common_words, partial_schema).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    rare_counts = lookup_join(
        partial_scores.select("number", explode("rare").alias("word")),
        model.counts,
        ["word"],
        "left",
    )
    rare_scores = rare_counts.groupBy("number").agg(
        count("count").alias("rare_known"),
        F.sum(F.log10(zeroifnull("count") + smoothing)).alias("rare_logs"),
    )
    log_total = log10(model.tokens + smoothing * (model.distinct_tokens + 1))
    return partial_scores.join(rare_scores, "number", "left").select(
        col("key").alias(key),
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("logs") + zeroifnull("rare_logs") - col("n_tokens") * log_total).alias(
            "log10_probability"
        ),
    )

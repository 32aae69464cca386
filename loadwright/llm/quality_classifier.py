"""A support vector machine on naive Bayes features (Wang and Manning, "Baselines and Bigrams", ACL 2012).

Each text is represented as a set of hashed n-grams from two feature families: words and word shapes. Shapes let the
model recognise all-caps text, markup and repetition in unseen words. Each binary feature is scaled by its log-count
ratio between the classes, and each family is L2-normalized so that long and short texts have equal weight. The hinge
loss is minimised by dual coordinate descent (Hsieh et al., ICML 2008), and Platt scaling converts margins to scores.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from loadwright.llm.batches import Columns, add_text_features
from loadwright.llm.texts import (
    DIGIT,
    LETTER,
    UPPER_CASE,
    TextBatch,
    run_indices,
    run_bounds,
    run_sums,
    window_hashes,
    window_starts,
)
from loadwright.storage.scratch import materialize

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3)
FAMILY_BITS = 19
FEATURE_BITS = FAMILY_BITS + 1
# Maps each byte to its character class in a word shape. Punctuation maps to itself.
CHAR_CLASSES = np.select(
    [UPPER_CASE, LETTER, DIGIT], list(b"Aa0"), np.arange(256)
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose weights and bias give the log odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _word_shapes(
    words: TextBatch, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Encode each word's first and last character class, and whether it is mostly uppercase or repeats the previous word."""
    is_mostly_upper = (2 * words.count(UPPER_CASE) > words.count(LETTER)).astype(
        np.uint64
    )
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    first_class = CHAR_CLASSES[words.data[words.bounds[:-1]]]
    last_class = CHAR_CLASSES[words.data[words.bounds[1:] - 1]]
    return first_class << 10 | last_class << 2 | is_mostly_upper << 1 | is_repeat


def ngram_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as one flat array, along with the per-text offsets."""
    words, bounds = texts.words()
    hashes = words.lower().hashes()
    text_indices = run_indices(bounds).astype(np.uint64)
    keys = []
    for family, (tokens, orders) in enumerate(
        [
            (hashes, WORD_ORDERS),
            (_word_shapes(words, hashes, text_indices), SHAPE_ORDERS),
        ]
    ):
        for order in orders:
            starts = window_starts(bounds, order)
            buckets = window_hashes(tokens, starts, order) >> (64 - FAMILY_BITS)
            keys.append(
                text_indices[starts] << FEATURE_BITS | family << FAMILY_BITS | buckets
            )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[run_bounds(keys)[:-1]]
    features = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return features, np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)


def log_count_ratios(
    examples: list[np.ndarray], is_positive: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return each feature's log-count ratio of the positive class to the negative class, or 0 for unseen features."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for features, label in zip(examples, is_positive):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def _normalize_features(
    features: np.ndarray, text_indices: np.ndarray | int, ratios: np.ndarray
) -> np.ndarray:
    values = ratios[features]
    family_ids = 2 * text_indices + (features >> FAMILY_BITS)
    norms = np.sqrt(np.bincount(family_ids, values**2)).astype(np.float32)
    return values / np.where(norms > 0, norms, 1)[family_ids]


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 20,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus ``cost`` times the hinge loss on sparse rows."""
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signs[i] * (weights.take(features) @ values + bias) - 1
            if (
                delta := min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
                - duals[i]
            ):
                duals[i] += delta
                weights[features] += float(delta * signs[i]) * values
                bias += delta * signs[i]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Updates use an upper bound on the Hessian, so they cannot overshoot."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))
    coefficients = np.zeros(2)
    inverse_hessian = 4 * np.linalg.pinv(inputs.T @ inputs, rcond=1e-6)
    for _ in range(1000):
        coefficients += inverse_hessian @ (
            inputs.T @ (targets - _sigmoid(inputs @ coefficients))
        )
    return coefficients


def fit_classifier(
    examples: list[np.ndarray], is_positive: np.ndarray, cost: float = 1.0
) -> QualityModel:
    """Fit the model. If a class is missing, every text scores the smoothed positive rate (0.5 with no examples)."""
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(1 << FEATURE_BITS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )
    ratios = log_count_ratios(examples, is_positive)
    rows = [
        (features, _normalize_features(features, 0, ratios)) for features in examples
    ]
    weights, bias = dual_coordinate_descent(
        rows, np.where(is_positive, 1.0, -1.0), len(ratios), cost
    )
    margins = (
        np.array([weights.take(features) @ values for features, values in rows], float)
        + bias
    )
    slope, intercept = map(float, _fit_platt_scaling(margins, is_positive))
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def _feature_lists(texts: TextBatch) -> Columns:
    features, bounds = ngram_features(texts)
    return [pa.ListArray.from_arrays(bounds, features)]


def _collect_sample(
    examples: DataFrame, sample_key: Column, most_features: int
) -> pa.Table:
    """Collect the examples with the lowest ``sample_key``, up to a total of ``most_features`` features.

    ``examples`` must be materialized and have a bounded row count.
    """
    total_features = 0
    for key, size in sorted(examples.select(sample_key, F.size("features")).collect()):
        if (total_features := total_features + size) > most_features:
            return examples.filter(sample_key < key).toArrow()
    return examples.toArrow()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    most_examples: int = 8000,
    most_features: int = 1 << 24,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on a 0/1 column of ``labels``, which is joined to ``docs`` on doc_id.

    The model is fitted on a sample of at most ``most_examples`` labelled documents, chosen by a hash of the id.
    This limit also allows the labels to be broadcast, so no text is shuffled. Documents are never truncated; instead,
    fewer are sampled to keep the total within ``most_features`` n-grams. Null ids and labels other than 0 and 1
    are ignored, duplicate rows count once, and conflicting labels resolve to the minimum.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(most_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = add_text_features(labelled_df, _feature_lists, "features array<int>")
    examples_df = materialize(
        features_df.groupBy("doc_id", "label").agg(F.min("features").alias("features"))
    )
    sample = _collect_sample(examples_df, sample_key, most_features).sort_by("doc_id")
    feature_lists = sample["features"].combine_chunks()
    features = feature_lists.values.to_numpy()
    examples = [
        features[start:end]
        for start, end in pairwise(
            feature_lists.offsets.to_pylist() if len(feature_lists) else []
        )
    ]
    return fit_classifier(examples, sample["label"].to_numpy() == 1, cost)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality_score, the predicted probability of label 1 based only on the text.

    Null or empty texts are scored from the bias alone, and long texts are not truncated. Duplicate rows get the same
    score. An existing column of the same name is overwritten, and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )

    def score_batch(texts: TextBatch) -> Columns:
        ratios, weights, bias = broadcast_model.value
        features, bounds = ngram_features(texts)
        terms = weights[features] * _normalize_features(
            features, run_indices(bounds), ratios
        )
        return [_sigmoid(run_sums(terms, bounds, np.float64) + bias)]

    return add_text_features(docs, score_batch, "quality_score double")

"""Language identification with a byte-level convolutional neural network (based on Kim, EMNLP 2014).

Each text is split into fixed-length windows. The network applies convolution filters of several widths to each
window, followed by max pooling and a softmax layer. A text's probabilities are the mean over all of its windows,
weighted by letter count, so mixed-language texts get a low score.
"""

import string
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loadwright.llm.batches import (
    Batches,
    Columns,
    add_text_features,
    map_batches,
    text_bytes,
    iter_text_chunks,
)
from loadwright.llm.texts import (
    LETTER,
    TextBatch,
    sizes_to_bounds,
    concat_ranges,
    run_sums,
    splitmix64,
)
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
KERNEL_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
WINDOW_BYTES = 64
# Adjacent windows overlap so that the widest kernel covers every byte n-gram.
STRIDE = WINDOW_BYTES - max(KERNEL_WIDTHS) + 1
PAD_BYTE = 0xFF
WINDOWS_PER_BATCH = 96
# Alphabets used to simulate encoded data: base64, hexadecimal and random letters.
ENCODING_ALPHABETS = (
    string.ascii_letters + string.digits + "+/",
    string.hexdigits,
    string.ascii_letters,
)


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN. ``filters[k][offset, byte]`` holds the weights of a byte at that offset for the k-th width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Convolve (position, window) bytes, yielding one (position, window, filter) feature map per kernel width."""
        for filter_bank in self.filters:
            num_positions = len(windows) - len(filter_bank) + 1
            feature_map = filter_bank[0].take(windows[:num_positions], axis=0)
            for offset in range(1, len(filter_bank)):
                feature_map += filter_bank[offset].take(
                    windows[offset : offset + num_positions], axis=0
                )
            yield feature_map

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.softmax(
            np.hstack(
                [feature_map.max(axis=0) for feature_map in self.responses(windows)]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each filter bank, then the weights and biases."""
        feature_maps = list(self.responses(windows))
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = (
            self.softmax(pooled)
            - np.eye(len(self.languages), dtype=pooled.dtype)[labels]
        ) / len(labels)
        bank_grads = [np.zeros_like(filter_bank) for filter_bank in self.filters]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads,
            feature_maps,
            np.hsplit(logit_grads @ self.weights.T, len(bank_grads)),
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(bank_grad):
                input_bytes = windows[
                    max_positions + offset, np.arange(len(labels))[:, None]
                ]
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(FILTERS_PER_WIDTH)),
                    pooled_grad,
                )
        return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def text_probabilities(self, texts: TextBatch) -> np.ndarray:
        texts = _preprocess_texts(texts)
        window_counts = (texts.sizes + STRIDE - 1) // STRIDE
        starts = np.repeat(texts.bounds[:-1], window_counts) + STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = np.repeat(texts.bounds[1:], window_counts)
        batches = (
            slice(start, start + WINDOWS_PER_BATCH)
            for start in range(0, len(starts), WINDOWS_PER_BATCH)
        )
        window_probs = np.vstack(
            [
                self.probabilities(_extract_windows(texts, starts[batch], ends[batch]))
                for batch in batches
            ]
        )
        letter_counts = run_sums(
            texts.marks(LETTER), np.append(starts, len(texts.data))
        )
        weighted_sums = run_sums(
            window_probs * letter_counts[:, None],
            sizes_to_bounds(window_counts),
            np.float64,
        )
        return weighted_sums / np.maximum(
            weighted_sums.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def predict(self, texts: TextBatch) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = self.text_probabilities(texts)
        has_letters = np.asarray(
            pc.match_substring_regex(
                texts.to_arrow().view(pa.large_string()), LETTER_PATTERN
            )
        )
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letters,
        )


def _preprocess_texts(texts: TextBatch) -> TextBatch:
    return texts.fold_case().wrap(b" ", b" ")


def _extract_windows(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, texts.data.take(positions, mode="clip"), PAD_BYTE
    ).astype(np.intp)


def _sample_random_windows(
    texts: TextBatch, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sample ``counts[i]`` windows at random offsets in text ``i``, as (position, window) bytes.

    About half of the windows are truncated so that the model learns to handle short texts.
    """
    texts = _preprocess_texts(texts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    random_bits = splitmix64(
        (seeds[text_indices] + concat_ranges(np.zeros_like(counts), counts)).view(
            np.uint64
        )
    )
    length_bits, start_bits = (
        bits.view(np.int64) for bits in (random_bits >> 48, random_bits << 16 >> 16)
    )
    lengths = np.minimum(
        8 + length_bits % (2 * WINDOW_BYTES - 8), texts.sizes[text_indices]
    )
    starts = texts.bounds[text_indices] + start_bits % (
        texts.sizes[text_indices] - lengths + 1
    )
    return _extract_windows(texts, starts, starts + lengths).astype(np.uint8)


def _generate_background_windows(count: int, seed: int) -> np.ndarray:
    """Generate synthetic noise windows: encoded data, and random words from a random Unicode code point range."""
    rng, texts = np.random.default_rng(seed), []
    for i in range(count):
        first_code_point = rng.integers(0x370, (0x780, 0xD780)[i % 2])
        script = (
            "".join(map(chr, range(first_code_point, first_code_point + 40))) + " " * 8
        )
        alphabet = (
            script if i % 3 else rng.choice(ENCODING_ALPHABETS) + " " * rng.integers(8)
        )
        texts.append(
            "".join(
                alphabet[index]
                for index in rng.integers(len(alphabet), size=WINDOW_BYTES).tolist()
            )
        )
    return _sample_random_windows(
        TextBatch.of(pa.array(texts, pa.string())),
        np.ones(count, int),
        np.arange(count),
    )


def fit_network(
    windows: np.ndarray,
    labels: list[str],
    steps: int,
    seed: int,
    learning_rate: float = 0.02,
) -> LanguageModel:
    """Train the network with Adam on shuffled mini-batches of (position, window) bytes."""
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(seed)
    shapes = [(width, 256, FILTERS_PER_WIDTH) for width in KERNEL_WIDTHS]
    shapes += [
        (len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH, len(languages)),
        (len(languages),),
    ]
    parameters = [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]
    model = LanguageModel(languages.tolist(), parameters[:-2], *parameters[-2:])
    if not labels:
        return model
    moments = [np.zeros((2, *shape), np.float32) for shape in shapes]
    for step, batch_indices in enumerate(
        np.array_split(rng.permutation(len(labels)), steps), 1
    ):
        gradients = model.gradients(
            windows[:, batch_indices].astype(np.intp), class_ids[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return model


def sample_training_windows(
    labelled_df: DataFrame,
    min_windows: int,
    texts_per_language: int,
    max_texts: int,
    seed: int,
) -> tuple[np.ndarray, list[str]]:
    """Return at least ``min_windows`` training windows, as (position, window) bytes, and their language labels.

    Windows are extracted on the executors from the full text of each sampled row. Each language's share is
    proportional to the square root of its sample size, which upsamples low-resource languages without letting a
    spurious label dominate.
    """
    valid_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    hashed_df = valid_df.select(
        "lang", "text", shiftrightunsigned(xxhash64("text", lit(seed)), 1).alias("draw")
    )
    lang_counts_df = materialize(
        hashed_df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    # Approximate each text's rank within its language from its hash to avoid a per-language shuffle and sort.
    ranked_df = lookup_join(hashed_df, lang_counts_df, ["lang"]).withColumn(
        "rank", col("draw") / 2.0**63 * col("texts")
    )
    sample_df = materialize(
        ranked_df.filter(col("rank") <= texts_per_language).dropDuplicates(
            ["lang", "draw"]
        )
    )
    sampled_keys = (
        sample_df.orderBy("rank", "lang").select("lang", "draw").take(max_texts)
    )
    text_counts = Counter(lang for lang, _ in sampled_keys)
    total_weight = sum(map(sqrt, text_counts.values()))
    quotas = {
        (lang, text_hash): ceil(min_windows / total_weight / sqrt(text_counts[lang]))
        for lang, text_hash in sampled_keys
    }

    def sample_windows(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_chunks(batches):
            counts = np.array(
                [
                    quotas.get(key, 0)
                    for key in zip(batch["lang"].to_pylist(), batch["draw"].to_pylist())
                ]
            )
            windows = _sample_random_windows(texts, counts, batch["draw"].to_numpy())
            yield batch["lang"].take(np.repeat(np.arange(len(counts)), counts)), list(
                map(bytes, windows.T)
            )

    window_table = map_batches(
        sample_df.select("lang", "draw", text_bytes()),
        sample_windows,
        "lang string, window binary",
    ).toArrow()
    window_table = window_table.sort_by(
        [("lang", "ascending"), ("window", "ascending")]
    )
    return (
        TextBatch.of(window_table["window"].combine_chunks())
        .data.reshape(-1, WINDOW_BYTES)
        .T,
        window_table["lang"].to_pylist(),
    )


def train_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 50_000,
    steps: int = 400,
    seed: int = 0,
    background: bool = False,
) -> LanguageModel:
    """Train a language classifier on the text and lang columns, ignoring rows with no label or no letters.

    The network is fitted on a bounded sample selected by text hash: about ``texts_per_language`` distinct texts per
    language, and at most ``max_texts`` in total. Each step uses new windows from random offsets in those texts.

    :param background: also train an ``und`` class on synthetic noise. Without it, the probabilities of the known
        languages sum to 1 for any text, which is suitable for labelling but not for filtering.
    """
    windows, labels = sample_training_windows(
        labelled_df, steps * WINDOWS_PER_BATCH, texts_per_language, max_texts, seed
    )
    if background and labels:
        noise = _generate_background_windows(len(labels) // 6, seed)
        windows = np.hstack([windows, noise])
        labels = labels + [UNDETERMINED] * noise.shape[1]
    return fit_network(windows, labels, steps, seed)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (lang_pred) and its probability (lang_score), using only the text column.

    Texts that are null, empty or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Long texts are scored on all of their windows, and ties are broken alphabetically. Duplicate rows get
    the same prediction. Existing columns with the same names are overwritten, and empty input gives empty output.
    """
    return add_text_features(docs, model.predict, "lang_pred string, lang_score double")


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rejecting unknown scripts and encoded data requires a
    model trained with a background class.
    """
    allowed_languages = list(
        set(model.languages) - {UNDETERMINED} if languages is None else languages
    )
    predictions_df = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return predictions_df.filter(
        col("lang_pred").isin(allowed_languages) & (col("lang_score") >= min_score)
    ).select("row.*")

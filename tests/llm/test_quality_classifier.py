from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.quality_classifier import (
    dual_coordinate_descent,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from loadwright.llm.texts import TextBatch, window_hashes
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps, repeated words or spam, depending on the seed."""
    words = generate_text(seed, 20 + seed % 90).split()
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word} {word}",
        lambda word: f"{word} buy now",
    ]
    return " ".join(map(corruptions[seed % 3], words))


def test_model_trained_on_capped_sample_classifies_held_out_documents(spark):
    texts = [
        (
            generate_text(doc_id, 20 + doc_id % 90)
            if doc_id % 4
            else make_low_quality_text(doc_id)
        )
        for doc_id in range(600)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, texts).coalesce(2)
    scored_by_id = collect_by_doc_id(
        score_quality(
            docs_df, train_quality_model(docs_df, labels_df, most_examples=200)
        )
    )
    assert all(
        (scored_by_id[doc_id].quality_score >= 0.7) == (doc_id % 4 > 0)
        for doc_id in range(400, 600)
    )


def test_feature_limit_samples_fewer_documents_without_truncation(spark, monkeypatch):
    monkeypatch.setattr(
        "loadwright.llm.quality_classifier.fit_classifier",
        lambda examples, *_: examples,
    )
    docs_df = make_documents_df(
        spark, [generate_text(doc_id, 1000) for doc_id in range(30)]
    ).coalesce(2)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(30)], LABELS_SCHEMA
    )
    all_examples = train_quality_model(docs_df, labels_df)
    sampled_examples = train_quality_model(docs_df, labels_df, most_features=15_000)
    assert (
        len(all_examples) == 30 and 13_000 < sum(map(len, sampled_examples)) <= 15_000
    )
    assert set(map(bytes, sampled_examples)) < set(map(bytes, all_examples))


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])],
        np.array([True, True, False]),
    )
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_dual_coordinate_descent_reaches_grid_search_optimum():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 2)).astype(np.float32)
    labels = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=30))
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, 2, 1.0, 1e-4, 5000
    )

    def compute_objective(params):
        margins = labels * (params[:, :2] @ points.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    grid = np.array(list(product(np.linspace(-2, 2, 41), repeat=3)))
    assert (
        compute_objective(np.array([[*weights, bias]]))[0]
        <= compute_objective(grid).min() + 1e-3
    )


def test_classifier_handles_edge_case_rows_and_labels(spark, awkward):
    labels = [
        (0, 0),
        (1, 0),
        (5, 0),
        (5, 1),
        (8, 1),
        (20, 1),
        (22, 1),
        (22, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (99, 0),
    ]
    scored_rows = score_quality(
        awkward,
        train_quality_model(awkward, spark.createDataFrame(labels, LABELS_SCHEMA)),
    ).collect()
    scores = {row.doc_id: row.quality_score for row in scored_rows}
    assert len(scored_rows) == awkward.count()
    assert 0 < scores[5] < scores[22] < 1 and scores[0] == scores[1] == scores[2]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(20, 1), (22, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, awkward, empty, labels, score
):
    model = train_quality_model(awkward, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row[0]
        for row in score_quality(awkward, model)
        .select("quality_score")
        .distinct()
        .collect()
    ] == [pytest.approx(score)]
    assert score_quality(empty, model).collect() == []


def reference_score(model, text):
    def get_char_class(byte):
        char = chr(byte)
        return ord(
            "a" if byte > 127 or char.islower() else "A" if char.isupper() else char
        )

    words = text.encode().split()
    word_hashes = [
        int(TextBatch.of(pa.array([word.lower()])).hashes()[0]) for word in words
    ]
    word_shapes, log_odds = [], model.bias
    for i, word in enumerate(words):
        char_classes = bytes(map(get_char_class, word))
        is_mostly_upper = char_classes.count(b"A") > char_classes.count(b"a")
        is_repeat = i > 0 and word_hashes[i] == word_hashes[i - 1]
        word_shapes.append(
            char_classes[0] << 10
            | char_classes[-1] << 2
            | is_mostly_upper << 1
            | is_repeat
        )
    for feature_offset, tokens, ngram_sizes in (
        (0, word_hashes, (1, 2)),
        (1 << 19, word_shapes, (1, 2, 3)),
    ):
        ngrams = {
            ngram
            for n in ngram_sizes
            for ngram in zip(*(tokens[offset:] for offset in range(n)))
        }
        ngram_hashes = {
            int(
                window_hashes(np.array(ngram, np.uint64), np.zeros(1, int), len(ngram))[
                    0
                ]
            )
            for ngram in ngrams
        }
        features = list(
            {feature_offset + (ngram_hash >> 45) for ngram_hash in ngram_hashes}
        )
        log_odds += (
            model.weights[features]
            @ model.ratios[features]
            / (np.linalg.norm(model.ratios[features]) or 1)
        )
    return 1 / (1 + np.exp(-log_odds))


def test_scores_match_reference_implementation(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_text(doc_id, 30) if doc_id % 2 else make_low_quality_text(doc_id)
            for doc_id in range(40)
        ]
        + ["", "?"],
    )
    model = train_quality_model(
        docs_df,
        spark.createDataFrame(
            [(doc_id, doc_id % 2) for doc_id in range(30)], LABELS_SCHEMA
        ),
    )
    for row in score_quality(docs_df, model).collect():
        assert row.quality_score == pytest.approx(
            reference_score(model, row.text), abs=1e-5
        )

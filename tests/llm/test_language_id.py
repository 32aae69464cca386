import base64
import random

import numpy as np
import pytest

from loadwright.llm.language_id import (
    LanguageModel,
    sample_training_windows,
    identify_language,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 60, lang), lang, "web")
    for lang in SYLLABLES
    for doc_id in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (0, generate_text(0), None, None),
        (0, "1 2 3", "digits", None),
        (0, None, "none", None),
    ]
    return train_language_model(
        spark.createDataFrame(LABELLED_DOCUMENTS + invalid_rows, DOCUMENTS_SCHEMA),
        steps=80,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (generate_text(f"new {num_words}", num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in range(3, 40)
    ]
    predictions = collect_by_doc_id(
        identify_language(
            make_documents_df(
                spark, [text.upper() for text, _ in cases], lang="misleading"
            ),
            model,
        )
    )
    assert model.languages == sorted(SYLLABLES)
    assert [predictions[doc_id].lang_pred for doc_id in range(len(cases))] == [
        lang for _, lang in cases
    ]


def test_prediction_uses_entire_text(spark, model):
    mostly_south = f"{generate_text(1, 3000)} {generate_text(1, 9000, 'south')}"
    even_mix = " ".join(generate_text(1, 100, lang) for lang in SYLLABLES)
    docs_df = make_documents_df(
        spark, [mostly_south, even_mix, generate_text(1), "123 € ?"]
    )
    assert collect_by_doc_id(identify_language(docs_df, model))[0][-2:] == (
        "south",
        pytest.approx(0.75, abs=0.03),
    )
    assert set(collect_by_doc_id(filter_identified_documents(docs_df, model))) == {0, 2}
    assert set(
        collect_by_doc_id(
            filter_identified_documents(docs_df, model, languages=["north"])
        )
    ) == {2}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(0, 0.2, shape)
        for shape in [(1, 256, 16), (3, 256, 16), (32, 2), (2,)]
    ]
    network = LanguageModel(["a", "b"], parameters[:2], *parameters[2:])
    windows = rng.integers(0, 256, (12, 5))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(parameters, network.gradients(windows, labels)):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_training_does_not_depend_on_row_order(spark, model):
    retrained_model = train_language_model(
        spark.createDataFrame(LABELLED_DOCUMENTS[::-1], DOCUMENTS_SCHEMA).repartition(
            3
        ),
        steps=80,
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_handles_edge_case_rows(awkward):
    predictions = identify_language(
        awkward, train_language_model(awkward, steps=2)
    ).collect()
    assert len(predictions) == awkward.count()
    for row in predictions:
        assert row[-2:] == (
            ("north", 1.0) if (row.text or "").strip() else ("und", 0.0)
        )


def test_untrained_model_predicts_undetermined_language(awkward, empty, model):
    predictions_df = identify_language(awkward, train_language_model(empty)).select(
        "lang_pred", "lang_score"
    )
    assert set(predictions_df.collect()) == {("und", 0.0)}
    assert identify_language(empty, model).collect() == []


def reference_probabilities(model, text):
    data = f" {text.lower()} ".encode()
    weighted_sum = 0
    for start in range(0, len(data), 61):
        window, pooled = data[start : start + 64].ljust(64, b"\xff"), []
        for kernel in model.filters:
            activations = [
                sum(kernel[k][window[pos + k]] for k in range(len(kernel)))
                for pos in range(65 - len(kernel))
            ]
            pooled += map(max, zip(*activations))
        exp_logits = np.exp(np.array(pooled, float) @ model.weights + model.biases)
        weighted_sum += (
            sum(byte > 127 or chr(byte).isalpha() for byte in data[start : start + 61])
            * exp_logits
            / exp_logits.sum()
        )
    return weighted_sum / weighted_sum.sum()


def test_predictions_match_reference_forward_pass(spark, model):
    texts = [
        "a",
        "Kä 12",
        f"{generate_text(1, 20)} {'7 ' * 50} {generate_text(1, 25, 'east')}",
        generate_text(2, 9, "south") + generate_text(2, 9),
    ]
    for row in identify_language(make_documents_df(spark, texts), model).collect():
        probabilities = reference_probabilities(model, row.text)
        assert row[-2:] == (
            model.languages[probabilities.argmax()],
            pytest.approx(probabilities.max(), abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = LanguageModel(
        model.languages, model.filters, 0 * model.weights, 0 * model.biases
    )
    assert identify_language(
        make_documents_df(spark, [generate_text(1)]), uniform_model
    ).first()[-2:] == ("east", pytest.approx(1 / 3))


def test_training_windows_are_sampled_from_entire_text(spark):
    windows, labels = sample_training_windows(
        make_documents_df(spark, ["".join(letter * 9000 for letter in "abcdefgh")]),
        500,
        9,
        9,
        0,
    )
    assert (
        set(windows[4].tobytes().decode()) == set("abcdefgh")
        and labels == ["north"] * 500
    )


@pytest.mark.parametrize("known", [["north"], ["north", "south"]])
def test_filter_drops_unknown_scripts_and_encoded_data(spark, known):
    train_df = spark.createDataFrame(
        [row for row in LABELLED_DOCUMENTS if row[2] in known], DOCUMENTS_SCHEMA
    )
    rng = random.Random(2)
    clean = [generate_text(f"new {i}", 30, lang) for lang in known for i in range(50)]
    unknown_scripts = [generate_text(i, 30, "east") for i in range(50)] + [
        "λόγος και έργο " * 9,
        "今天的火车很慢" * 9,
    ]
    encoded = [
        " ".join(base64.b64encode(rng.randbytes(size)).decode() for _ in range(30))
        for size in range(3, 53)
    ]
    filtered_df = filter_identified_documents(
        make_documents_df(spark, clean + unknown_scripts + encoded),
        train_language_model(train_df, background=True),
    )
    assert set(collect_by_doc_id(filtered_df)) == set(range(len(clean)))

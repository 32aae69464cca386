import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from loadwright.llm import quality_rules, quantile_sketches
from loadwright.llm.quality_rules import (
    apply_thresholds,
    fit_thresholds,
    evaluate_quality,
    keep_good,
    add_text_counts,
)
from loadwright.llm.texts import TextBatch
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)


def plain_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference_implementation(spark):
    passage = generate_text("passage", 9)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, passage, passage]
    texts += [f"{passage} x {passage}", f"{LONG_TEXT} {LONG_TEXT[:99]}"]
    counts_by_id = collect_by_doc_id(
        add_text_counts(make_documents_df(spark, texts).coalesce(1)).drop(
            "text", "lang", "source"
        )
    )
    assert [tuple(counts_by_id[doc_id][1:6]) for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )


def test_merged_sketches_match_global_sketch(spark):
    values = np.random.default_rng(1).lognormal(0, 2, 4001)
    values_df = spark.createDataFrame(
        [(index % 7, float(value)) for index, value in enumerate(values)], ["part", "x"]
    )
    merged_df = quantile_sketches.merge_sketches(
        quantile_sketches.build_sketches(values_df, ["part"], "x"), []
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketches.build_sketches(values_df, [], "x").collect()
    )
    actual = (
        quantile_sketches.quantiles(merged_df, [], [0.05, 0.5, 0.75]).first().quantiles
    )
    assert actual == pytest.approx(
        np.quantile(values, [0.05, 0.5, 0.75]), rel=quantile_sketches.RELATIVE_ERROR
    )


def test_thresholds_are_per_group_and_small_groups_shrink_toward_language(
    spark, large_scale
):
    def make_table_text(seed):
        return generate_text(seed, 40).replace(" ", " | ")

    rows = [(i, generate_text(i, 40), "north", "news") for i in range(600)]
    rows += [(1000 + i, make_table_text(i), "north", "tables") for i in range(120)]
    rows += [
        (2000, make_table_text(0), "north", "news"),
        (2001, make_table_text(0), "north", None),
        (2002, generate_text(0), None, "tiny"),
    ]
    results_by_id = collect_by_doc_id(
        evaluate_quality(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    assert len(results_by_id) == len(rows)
    assert {doc_id for doc_id, row in results_by_id.items() if not row.kept} == {
        2000,
        2001,
    }
    assert (
        "symbols_per_word" in results_by_id[2000].outliers
        and not results_by_id[2000].base_failed
    )


def test_quality_filter_preserves_input_columns(awkward):
    filtered_df = keep_good(awkward)
    assert filtered_df.columns == awkward.columns
    actual = Counter(map(tuple, filtered_df.select("doc_id", "kept").collect()))
    assert actual == {
        (8, "mine"): 1,
        (20, "mine"): 1,
        (None, "mine"): 1,
        (22, "mine"): 2,
    }


def test_output_columns_overwrite_input_columns_with_same_name(awkward):
    results = (
        evaluate_quality(awkward)
        .select("text", "kept", "base_failed", "group", "limits")
        .collect()
    )
    assert len(results) == awkward.count()
    assert {tuple(row[1:]) for row in results if not row.text} == {
        (False, True, "mine", "mine")
    }


def test_empty_input_returns_no_rows(empty):
    assert evaluate_quality(empty).select("kept").collect() == []


def test_text_counts_are_independent_of_chunking(monkeypatch):
    monkeypatch.setattr("loadwright.llm.texts.CHUNK_BYTES", 50)
    monkeypatch.setattr(quality_rules, "WINDOWS_AT_ONCE", 16)
    for text in [
        "a " * 300,
        f"{generate_text(1)}\n{generate_text(2)} {generate_text(1)}\n{generate_text(1)}",
        "x" * 200,
        " " * 200,
    ]:
        counts = quality_rules._compute_text_counts(TextBatch.of(pa.array([text])))
        assert tuple(count[0] for count in counts[:5]) == plain_counts(text)


def test_language_with_long_words_is_kept_regardless_of_document_count(spark):
    def make_long_word_text(seed):
        return " ".join(
            generate_text(f"{seed} {position}", 5).replace(" ", "")
            for position in range(40)
        )

    rows = [(i, generate_text(i, 40), "north", "web") for i in range(900)]
    rows += [
        (0, make_long_word_text(i), f"long {size}", "web")
        for size in (1, 3, 99, 100)
        for i in range(size)
    ]
    counts_by_lang = Counter(
        row.lang
        for row in keep_good(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .select("lang")
        .collect()
    )
    assert counts_by_lang == {
        "north": 900,
        "long 1": 1,
        "long 3": 3,
        "long 99": 99,
        "long 100": 100,
    }


def test_thresholds_and_filter_results_match_exact_iqr_fences(spark):
    rng = random.Random(1)
    signals = [
        quality_rules.QualitySignal("rate", "events", "n_words", low_is_bad=True)
    ]
    group_specs = {
        ("a", "calm"): (900, 20),
        ("a", "wild"): (300, 400),
        ("a", "tiny"): (5, 100),
        ("b", "calm"): (60, 20),
    }
    rows = [
        (*group, 100, 0, rng.randrange(event_limit))
        for group, (n_rows, event_limit) in group_specs.items()
        for _ in range(n_rows)
    ]
    rows += [
        ("a", "calm", 100, 0, 300),
        ("a", "wild", 100, 0, 300),
        ("a", "wild", 100, 0, 3000),
    ]
    rows += [("b", "calm", 5, 0, 0)]
    counts_df = spark.createDataFrame(
        rows, ["lang", "source", "n_words", "n_repeat_words", "events"]
    )
    thresholds_df = fit_thresholds(
        quality_rules.sketch_signals(counts_df, signals=signals), signals
    )

    def compute_upper_fence(group):
        lang_rates, group_rates = (
            [row[4] / 100 for row in rows[:-1] if row[:depth] == group[:depth]]
            for depth in (1, 2)
        )
        weight = len(group_rates) / (len(group_rates) + 20)
        q1, q3 = weight * np.quantile(group_rates, [0.25, 0.75]) + (
            1 - weight
        ) * np.quantile(lang_rates, [0.25, 0.75])
        return q3 + 3 * (q3 - q1 + 0.5 * 100**-0.5) * (1 + len(lang_rates) ** -0.5)

    upper_fences = {group: compute_upper_fence(group) for group in group_specs}
    assert {
        tuple(row.group): row.limits.rate.high for row in thresholds_df.collect()
    } == pytest.approx(upper_fences, rel=0.03)
    assert upper_fences["a", "wild"] > 8 * upper_fences["a", "calm"]
    results = apply_thresholds(counts_df, thresholds_df, signals=signals).collect()
    assert all(
        row.kept == (row.n_words >= 20 and row.events / 100 <= upper_fences[row[:2]])
        for row in results
    )
    assert [row.kept for row in results[-4:]] == [False, True, False, False]
    equal_bounds_df = thresholds_df.withColumn(
        "limits", expr("struct(struct(3D AS low, 3D AS high) AS rate)")
    )
    assert {
        row.events
        for row in apply_thresholds(
            counts_df, equal_bounds_df, signals=signals
        ).collect()
        if row.kept
    } == {300}

from collections import Counter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadwright.llm import decontamination
from loadwright.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from loadwright.llm.decontamination import drop_contaminated, find_contamination
from loadwright.llm.stock_wording import min_shared_pairs
from loadwright.llm.texts import TextBatch
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    make_documents_df,
    generate_text,
    split_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
sequences = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def reference_score(query, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for query_word in query:
        row = [0]
        for pos, passage_word in enumerate(passage):
            diagonal_score = prev_row[pos] + (
                MATCH_SCORE if query_word == passage_word else MISMATCH_SCORE
            )
            row.append(
                max(
                    0,
                    diagonal_score,
                    prev_row[pos + 1] + GAP_SCORE,
                    row[-1] + GAP_SCORE,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=5))
def test_alignment_matches_reference_smith_waterman(pairs):
    alignments = align(
        *([np.array(sequence) for sequence in batch] for batch in zip(*pairs))
    )
    for (query, passage), score, first, last in zip(pairs, *alignments):
        assert (
            score
            == reference_score(query, passage)
            == reference_score(query, passage[first : last + 1])
        )


def test_edited_copy_detection_matches_brute_force(spark, large_scale):
    items = [generate_text(f"item {i}", 20 + 8 * i).split() for i in range(5)]
    edits = [
        lambda words: [f"{word.upper()}," for word in words],
        lambda words: [
            "other" if pos % 4 == 3 else word for pos, word in enumerate(words)
        ],
        lambda words: [word for pos, word in enumerate(words) if pos % 6],
        lambda words: [
            f"{word} very" if pos % 3 == 0 else word for pos, word in enumerate(words)
        ],
        lambda words: words[len(words) // 3 :],
        lambda words: words[: len(words) // 3],
        sorted,
    ]
    copies = [" ".join(edit(item)) for item in items for edit in edits]
    texts = [
        f"{generate_text(i, 9 * i)} {copy} {generate_text(-i, 30)}"
        for i, copy in enumerate(copies)
    ]
    scores = {
        (doc_id, item_id): reference_score(
            item, split_words(text.lower().replace(",", ""))
        )
        / (MATCH_SCORE * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    items_df = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    matches = {
        row[:2]: row
        for row in find_contamination(
            make_documents_df(spark, texts).coalesce(2), items_df
        ).collect()
    }
    assert {pair: row.score for pair, row in matches.items()} == {
        p: s for p, s in scores.items() if s >= 0.5
    }
    assert len(matches) == 25 and matches[7, 1][-2:] == (63, 63 + 27)


def test_ignores_common_phrases_but_detects_frequently_copied_items(spark):
    prefix = "which of the following"
    leaked = generate_text("leak", 30)
    edited = " ".join(
        "other" if pos % 5 == 4 else word for pos, word in enumerate(leaked.split())
    )
    snippets = [prefix, leaked, edited] * 100
    texts = [
        f"{generate_text(i, 20)} {snippet} {generate_text(-i, 20)}"
        for i, snippet in enumerate(snippets)
    ]
    items_df = spark.createDataFrame(
        [("quiz", f"{prefix} {generate_text('quiz', 12)}"), ("leak", leaked)],
        ["item_id", "text"],
    )
    matches = (
        find_contamination(make_documents_df(spark, texts).coalesce(2), items_df)
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(matches) == [(doc_id, "leak") for doc_id in range(300) if doc_id % 3]


def test_shared_boilerplate_does_not_generate_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda df: candidate_dfs.append(df) or original_alignments(df),
    )
    prefix = "read the passage and choose the best answer"
    items = [(i, f"{prefix} {generate_text(f'item {i}', 20)}") for i in range(40)]
    snippets = [items[3][1], " ".join(items[5][1].split()[:14]), *[prefix] * 50]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(i, 9, 'south')} {snippet}"
            for i, snippet in enumerate(snippets)
        ],
    )
    matches_df = find_contamination(
        docs_df.coalesce(2), spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1)
    )
    assert sorted(row[:3] for row in matches_df.collect()) == [(0, 3, 1.0), (1, 5, 0.5)]
    assert candidate_dfs[0].count() < 10


def test_detects_items_that_are_mostly_boilerplate(spark):
    boilerplate = generate_text("story", 30).split()
    items = [(i, f"{' '.join(boilerplate)} {i}") for i in range(12)]
    edited = " ".join(
        "other" if pos % 8 == 7 else word for pos, word in enumerate(boilerplate)
    )
    matches_df = find_contamination(
        make_documents_df(spark, [edited]).coalesce(1),
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
    )
    assert sorted(row.item_id for row in matches_df.collect()) == list(range(12))


def brute_force_contamination(texts, items):
    scores = {
        (doc_id, item_id): reference_score(item.split(), text.split())
        / (MATCH_SCORE * len(item.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.5}


def collect_contamination(spark, texts, items):
    items_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA).coalesce(1)
    return {
        row[:2]: row.score
        for row in find_contamination(
            make_documents_df(spark, texts).coalesce(2), items_df
        ).collect()
    }


@pytest.mark.parametrize("copies", [1, 30])
def test_templated_item_detection_matches_brute_force(spark, large_scale, copies):
    # Synthetic template: 40 words with 7 placeholders spread through it.
    def fill_template(value):
        return " ".join(
            f"{value}x{pos}" if pos in range(4, 39, 5) else f"word{pos}"
            for pos in range(40)
        )

    items = [fill_template(f"item{i}") for i in range(12)]
    texts = [f"before{i} {fill_template(f'doc{i}')} after{i}" for i in range(copies)]
    expected = brute_force_contamination(texts, items)
    assert (
        collect_contamination(spark, texts, items) == expected
        and len(expected) == 12 * copies
    )


def test_detects_copy_when_only_short_instruction_is_intact(spark):
    # The items and the edited copy are synthetic.
    prefix = "read the passage and choose the best answer"
    bodies = [[f"item{i}x{pos}" for pos in range(20)] for i in range(12)]
    edited = ["other" if pos % 3 == 0 else word for pos, word in enumerate(bodies[3])]
    *items, text = (" ".join([prefix, *body]) for body in [*bodies, edited])
    assert (
        collect_contamination(spark, [text], items)
        == brute_force_contamination([text], items)
        == {(0, 3): 35 / 56}
    )


@pytest.mark.parametrize("size, enough", [(128, 32), (65, 17), (131, 22)])
def test_detects_excerpt_of_long_item_at_any_offset(spark, size, enough):
    item = [f"word{pos}" for pos in range(size)]
    starts = range(size - enough + 1)
    texts = [
        " ".join(item[start : start + length])
        for length in (enough, enough - 2)
        for start in starts
    ]
    assert set(collect_contamination(spark, texts, [" ".join(item)])) == {
        (start, 0) for start in starts
    }


def test_detects_copies_with_typographic_variations(spark):
    item = f"the clerk's first office - {generate_text('typeset', 20)}"
    copies = [
        item.replace(" ", "\N{NO-BREAK SPACE}"),
        " ".join(f"“{word}”" for word in item.split())
        .replace("'", "’")
        .replace("-", "—"),
        item.replace("a", "a\N{SOFT HYPHEN}").replace("o", "o\N{ZERO WIDTH SPACE}"),
        item.replace("fi", "\N{LATIN SMALL LIGATURE FI}").replace(
            "k", "\N{FULLWIDTH LATIN CAPITAL LETTER K}"
        ),
        normalize("NFD", item),
    ]
    docs_df = make_documents_df(
        spark, [*copies, generate_text("clean").replace(" ", "\N{NO-BREAK SPACE}")]
    ).coalesce(1)
    matches_df = find_contamination(
        docs_df, spark.createDataFrame([(1, item)], ITEMS_SCHEMA).coalesce(1)
    )
    assert sorted(row[:3] for row in matches_df.collect()) == [
        (doc_id, 1, 1.0) for doc_id in range(len(copies))
    ]


def test_detects_copies_in_scripts_without_spaces(spark):
    item = "一列火车每小时行驶八十公里，三小时后它离起点有多远？"
    texts = [
        f"今天的题目是{item}请回答",
        item.replace("八十", "九十").replace("，", ""),
        "今天的火车很慢，我们等了三小时。",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        spark.createDataFrame([(1, item)], ITEMS_SCHEMA).coalesce(1),
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, 1, 1.0, 6, 29),
        (1, 1, 45 / 48, 0, 23),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_keeps_clean_row_that_shares_id_with_contaminated_row(spark, doc_id):
    leaked = generate_text("leak", 30)
    clean = generate_text("clean", 30)
    docs_df = spark.createDataFrame(
        [(doc_id, text, "north", "web") for text in (leaked, clean, leaked)],
        DOCUMENTS_SCHEMA,
    )
    clean_df = drop_contaminated(
        docs_df.coalesce(1),
        spark.createDataFrame([(1, leaked)], ITEMS_SCHEMA).coalesce(1),
    )
    assert [(row.doc_id, row.text) for row in clean_df.collect()] == [(doc_id, clean)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_handles_edge_case_rows_and_items(spark, awkward, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    partly_leaked = (
        f"{generate_text('unseen', 128)} {' '.join(LONG_TEXT.split()[-64:])}"
    )
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, partly_leaked),
        (None, generate_text(21, 30)),
        *[(5, generate_text(22, 30))] * 2,
    ]
    clean_df = drop_contaminated(awkward, spark.createDataFrame(items, ITEMS_SCHEMA))
    assert clean_df.columns == awkward.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [*range(8), 20, None]
    )


@pytest.mark.parametrize("items", [[], [(1, generate_text(1))]])
def test_empty_tables(spark, awkward, empty, items):
    assert (
        find_contamination(
            empty if items else awkward, spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_detects_copies_without_shared_trigrams(spark):
    items = [generate_text(f"item {i}", 16 + 3 * i).split() for i in range(12)]
    edits = [
        lambda words: [
            "other" if pos % 3 == 2 else word for pos, word in enumerate(words)
        ],
        lambda words: [
            f"{word} very" if pos % 2 else word for pos, word in enumerate(words)
        ],
        lambda words: [f"{word} very" for word in words],
    ]
    copies, items = [" ".join(edit(item)) for item in items for edit in edits], list(
        map(" ".join, items)
    )
    texts = [
        f"{generate_text(i, 20)} {copy} {generate_text(-i, 20)}"
        for i, copy in enumerate(copies)
    ]
    expected = brute_force_contamination(texts, items)
    assert (
        collect_contamination(spark, texts, items) == expected and len(expected) == 36
    )


@given(sequences, sequences)
def test_shared_pair_count_meets_lower_bound_for_alignment_score(item, passage):
    skip_bigrams = {*zip(passage, passage[1:]), *zip(passage, passage[2:])}
    shared_count = sum(pair in skip_bigrams for pair in zip(item, item[1:]))
    assert shared_count >= min_shared_pairs(
        len(item), reference_score(item, passage) / MATCH_SCORE
    )


@pytest.mark.parametrize(
    ("shared", "quoted", "own"), [(8, 8, 20), (13, 13, 15), (24, 7, 10)]
)
def test_candidate_generation_avoids_cartesian_product(
    spark, large_scale, monkeypatch, shared, quoted, own
):
    candidate_dfs = []
    original_pairs = decontamination._pairs
    monkeypatch.setattr(
        decontamination,
        "_pairs",
        lambda *args: candidate_dfs.append(original_pairs(*args)) or candidate_dfs[0],
    )
    # Synthetic data: the items share one instruction, and the copy keeps only every other word of the item body.
    prefix = [f"instruction{pos}" for pos in range(shared)]
    items = [
        " ".join([*prefix, *(f"item{i}x{pos}" for pos in range(own))])
        for i in range(60)
    ]
    texts = [" ".join([*prefix[:quoted], generate_text(i, 10)]) for i in range(100)]
    texts.append(
        " ".join(
            [*prefix, *(f"item7x{pos}" if pos % 2 else "other" for pos in range(own))]
        )
    )
    expected = brute_force_contamination(texts[-1:], items)
    assert collect_contamination(spark, texts, items) == {
        (100, item_id): score for (_, item_id), score in expected.items()
    }
    assert candidate_dfs[0].count() == len(expected) == {8: 0, 13: 1, 24: 60}[shared]


def test_reports_first_occurrence_when_scores_tie(spark):
    item = generate_text("twice", 20, "south")
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(gap, 5)} {item} {generate_text(-gap, gap)} {item}"
            for gap in (70, 900)
        ],
    )
    matches_df = find_contamination(
        docs_df, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    assert [row[2:] for row in matches_df.collect()] == [(1.0, 5, 24)] * 2


def test_word_hashes_do_not_depend_on_chunk_size(monkeypatch):
    texts = TextBatch.of(
        pa.array(
            [
                f"{generate_text(1)} ﬁn É \N{COMBINING ACUTE ACCENT}e 漢字 {'x' * 200}\n"
                * 3
            ]
        )
    )
    expected = decontamination._hash_words(texts)
    monkeypatch.setattr("loadwright.llm.texts.CHUNK_BYTES", 1)
    assert len(list(texts.pieces())) > 300
    assert all(map(np.array_equal, decontamination._hash_words(texts), expected))

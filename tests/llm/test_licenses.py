import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm.jobs import license_findings
from loadwright.llm.license_templates import (
    BSD_CONDITIONS,
    MIT_TERMS,
    TEMPLATES,
    TERMS_CONFIDENCE,
    optional,
    replaceable,
)
from loadwright.llm.licenses import scan_licenses
from loadwright.llm.token_automata import compile_markup
from tests.llm.corpus import LONG_TEXT, collect_by_doc_id, make_documents_df

# Each region pairs template markup with the equivalent regex over single-letter words.
regions = st.recursive(
    st.sampled_from(
        [
            ("a", "a"),
            ("b", "b"),
            (replaceable("x", 0, 2), ".{0,2}"),
            (replaceable("x", 1, 2), ".{1,2}"),
        ]
    ),
    lambda children: st.lists(children, min_size=1, max_size=3).map(
        lambda parts: (
            optional(" ".join(part for part, _ in parts)),
            f"({''.join(part for _, part in parts)})?",
        )
    ),
    max_leaves=4,
)


@settings(max_examples=400)
@given(
    st.lists(regions, max_size=3),
    st.lists(regions, max_size=3),
    st.text("abx", max_size=5),
    st.text("abx"),
)
def test_automaton_matches_equivalent_regex(
    leading_regions, trailing_regions, prefix, suffix
):
    markup, pattern = zip(*leading_regions, ("c d", "cd"), *trailing_regions)
    vocabulary, text = {}, f"{prefix}cd{suffix}"
    automaton = compile_markup(" ".join(markup), vocabulary)
    word_ids = [vocabulary.get(letter.encode(), len(vocabulary)) for letter in text]
    spans = [
        span for pos in range(len(word_ids)) if (span := automaton.span(word_ids, pos))
    ]
    assert bool(spans) == bool(re.search("".join(pattern), text))
    assert all(
        re.fullmatch("".join(pattern), text[first : last + 1]) for first, last in spans
    )


@pytest.mark.parametrize(
    "markup",
    ["a b <<beginOptional>>", "a b <<endOptional>>", "a b <<x>>", "a", optional("a b")],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_markup(markup, {})


def fill_license_template(markup):
    return re.sub("<<.*?>>", " ", re.sub("<<var.*?>>", " Acme ", markup))


def test_every_template_matches_its_rendered_text(spark):
    texts = [
        f"Some words. {fill_license_template(template.markup).upper()}\nMore words."
        for template in TEMPLATES
    ]
    results = collect_by_doc_id(scan_licenses(make_documents_df(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        assert (
            2,
            results[doc_id].n_words - 3,
            template.label,
            template.confidence,
            True,
        ) in results[doc_id].licenses


def test_required_text_must_match_exactly(spark):
    terms = fill_license_template(MIT_TERMS)
    cases = {
        terms.replace("Acme", "the authors or copyright holders"): {"mit"},
        terms.replace("(including the next paragraph)", ""): {"mit"},
        terms.replace("(including the next paragraph)", "including the"): set(),
        terms.replace("free of charge", "for a charge"): set(),
        terms.replace("Acme", "someone " * 13): set(),
        terms.replace("Acme", ""): set(),
        fill_license_template(BSD_CONDITIONS): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "under the GNU Lesser General Public License, version 3": {"gpl", "lgpl-3.0"},
        "A permit license ends with MIT": set(),
        "license, but in another text": set(),
        f"{LONG_TEXT} {terms}": {"mit"},
    }
    results = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, cases).coalesce(1))
    )
    assert [
        {match.label for match in results[doc_id].licenses}
        for doc_id in range(len(cases))
    ] == list(cases.values())
    assert [
        (match.first_word, match.confidence)
        for match in results[len(cases) - 1].licenses
    ] == [(200_000, TERMS_CONFIDENCE)]


def test_unicode_punctuation_splits_words_like_ascii(spark):
    unicode_terms = re.sub(
        '"(.*?)"', r"“\1”", fill_license_template(MIT_TERMS)
    ).replace("free of", "free\N{NO-BREAK SPACE}of")
    texts = [
        f"© — {unicode_terms}",
        "Licensed under CC BY–NC 4.0",
        "MIT Licenseé",
        "“”",
    ]
    results = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts).coalesce(1))
    )
    assert results[0].licenses == [
        (2, results[0].n_words - 1, "mit", TERMS_CONFIDENCE, False)
    ]
    assert [match[:3] for match in results[1].licenses] == [(1, 5, "cc-by-nc-4.0")]
    assert results[2].licenses == results[3].licenses == []
    assert compile_markup("the “Work”—as is", {}) == compile_markup(
        'the "Work" - as is', {}
    )


def test_base_count_includes_only_whole_word_mentions(spark, tmp_path):
    texts = [
        'the "MIT License"',
        "the “MIT License”",
        "the MIT — License",
        "“see MIT License here”",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = (
        license_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("n_words", "n_base", "labels")
    )
    assert findings_df.collect() == [
        (3, 1, "mit"),
        (3, 0, "mit"),
        (4, 0, "mit"),
        (4, 1, "mit"),
    ]


def test_handles_edge_case_rows_and_empty_input(awkward, empty):
    results = scan_licenses(awkward).select("licenses", "label").collect()
    assert [tuple(row) for row in results] == [([], "mine")] * awkward.count()
    assert scan_licenses(empty).collect() == []

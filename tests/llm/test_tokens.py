from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm.texts import TextBatch
from loadwright.llm.token_files import count_tokens, write_token_files
from loadwright.llm.tokens import TRAILING_PUNCTUATION, LATIN_LETTERS, Encoder

TRICKY_FRAGMENTS = [
    *LATIN_LETTERS,
    *TRAILING_PUNCTUATION,
    *" \t\n\x0b" * 20,
    *"'s1́̌ Σ",
    "<|endoftext|>",
    "'ll",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(TRICKY_FRAGMENTS), max_size=20).map("".join) | st.text(),
    min_size=1,
)


@cache
def encoders(path):
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@pytest.mark.parametrize(
    "name, splits_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=300)
@given(texts=tricky_texts)
def test_token_ids_match_reference_tokenizer(tokenizer_path, name, splits_words, texts):
    encoder, tokenizer = encoders(Path(tokenizer_path).with_name(name))
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts)), 1)
    assert encoder.splits_words == splits_words
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected


def reference_document_spans(ids, separator):
    start = 0
    for position, token_id in enumerate(ids):
        if token_id == separator:
            yield start, position - start, True
            start = position + 1
    if start < len(ids):
        yield start, len(ids) - start, False


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u4", 7), ("<u2", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr("loadwright.llm.token_files.BLOCKS_PER_SPAN", 3)
    ids_by_file = {
        "mixed.bin": np.random.default_rng(3).integers(5, 12, 90).tolist(),
        "one long.bin": [1] * 60 + [9, 9, 2],
        "separators.bin": [9] * 14,
        "looks like one when misaligned.bin": [0x0900, 0x0100],
        "empty.bin": [],
    }
    for name, ids in ids_by_file.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    actual = count_tokens(
        spark, str(tmp_path), 9, dtype, block_tokens=block_tokens
    ).collect()
    expected = [
        (name, doc_no, *span)
        for name, ids in ids_by_file.items()
        for doc_no, span in enumerate(reference_document_spans(ids, 9))
    ]
    assert sorted(actual) == sorted(expected)


def test_count_tokens_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends within an id"):
        count_tokens(spark, str(tmp_path), 9)


def test_edge_case_rows_round_trip_through_token_files(
    spark, awkward, tmp_path, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    output_dir = str(tmp_path / "token files")
    tokenizer.encode_special_tokens = True
    separator = tokenizer.token_to_id("<|endoftext|>")
    doc_index_df = write_token_files(awkward, output_dir, tokenizer_path, separator)
    token_counts_df = count_tokens(spark, output_dir, separator).join(
        doc_index_df, ["file_path", "doc_no"], "full"
    )
    expected = [
        (row.doc_id, len(tokenizer.encode(row.text or ""))) for row in awkward.collect()
    ]
    assert Counter(
        (row.doc_id, row.n_tokens) for row in token_counts_df.collect()
    ) == Counter(expected)
    with pytest.raises(FileExistsError):
        write_token_files(awkward, output_dir, tokenizer_path, separator)


def test_empty_input_returns_no_rows(spark, empty, tmp_path, tokenizer_path):
    assert (
        write_token_files(
            empty.limit(0), str(tmp_path / "none"), tokenizer_path, 9
        ).collect()
        == []
    )
    assert count_tokens(spark, str(tmp_path / "none"), 9).collect() == []

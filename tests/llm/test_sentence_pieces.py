"""Test encoding and decoding against the sentencepiece library, and the backtracking encoder against standard BPE."""

import hashlib
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadwright.llm.jobs import (
    PIECE_MODEL_FILENAME,
    piece_round_trips,
    resolve_tokenizer_path,
)
from loadwright.llm.piece_model import BacktrackingEncoder, PieceModel
from loadwright.llm.sentence_pieces import decode_ids, encode_texts, round_trip
from tests.helpers import assert_rows_equal, get_physical_plan, read_table_rows
from tests.llm.corpus import make_documents_df

# Synthetic edge cases: character runs with tied merge scores, the model's whitespace marker, and special token names.
TRICKY_TEXTS = [
    " ",
    "  a",
    " " * 37,
    "a" + " " * 33 + "b ",
    "▁a ▁▁",
    "<s> <unk> <0x0A>",
    "\r\r\r;\r\n",
    "=" * 77,
    "𝔘𝔫𝔦 ꙮ",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(name=PIECE_MODEL_FILENAME)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.read(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def copy_model_with_settings(model_file, output_dir, extra_fields):
    """Copy the model and append serialized fields. Protobuf merges later occurrences of a message into the first."""
    (output_dir / "changed.model").write_bytes(
        Path(model_file).read_bytes() + extra_fields
    )
    return str(output_dir / "changed.model")


@settings(max_examples=400)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), max_size=30
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_for_arbitrary_scores(scores, word):
    model = PieceModel([], [], scores)
    assert BacktrackingEncoder(model).split(word) == model.merged(word)


def test_backtracking_matches_bpe_for_exhaustive_vocabulary():
    rng = random.Random(1)
    pieces = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    for _ in range(20):
        model = PieceModel([], [], {piece: rng.randrange(9) for piece in pieces})
        split = BacktrackingEncoder(model).split
        assert all(
            split(word) == model.merged(word)
            for word in map("".join, product("ab", repeat=8))
        )


def test_higher_scoring_merge_takes_precedence_over_longest_match():
    assert BacktrackingEncoder(PieceModel([], [], {"ab": 1, "bc": 2})).split(
        "abcab"
    ) == ["a", "bc", "ab"]


def test_encoding_matches_sentencepiece_for_concatenated_pieces_and_random_characters(
    spark, model, library
):
    rng = random.Random(2)
    texts = TRICKY_TEXTS + [
        "".join(rng.choices(list(model.scores), k=40)) for _ in range(1500)
    ]
    texts += [
        "".join(chr(rng.choice([32, rng.randrange(0xD800)])) for _ in range(30))
        for _ in range(200)
    ]
    for row in decode_ids(
        encode_texts(make_documents_df(spark, texts), model), model
    ).collect():
        assert row.ids == library.encode(row.text), row.text
        assert row.decoded == library.decode(row.ids) == row.text.replace("▁", " ")


def test_decoding_matches_sentencepiece_for_arbitrary_ids(spark, model, library):
    rng = random.Random(3)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *(3 + byte for byte in b"\x80\x81\x96\x9f\xa0\xc3\xe2\xed\xf0\xff"),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)
    ] + [list(range(32_000))]
    for row in decode_ids(
        spark.createDataFrame(zip(id_sequences), "ids array<int>"), model
    ).collect():
        assert row.decoded == library.decode(row.ids), row.ids


def test_decoding_handles_null_and_out_of_range_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None, 1), ([], 2), ([264, None, -5, 1 << 40], 3)],
        "ids array<bigint>, decoded int",
    )
    assert_rows_equal(
        decode_ids(ids_df, model).select("decoded"), [("",), ("",), ("a" + " ⁇ " * 3,)]
    )


def test_encode_and_decode_handle_edge_case_rows_and_column_collisions(
    awkward, empty, model, library
):
    decoded_df = decode_ids(encode_texts(awkward, model), model)
    expected = [
        (row.doc_id, library.encode(row.text or ""), row.text or "", "mine")
        for row in awkward.collect()
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "ids", "decoded", "`odd. name`"), expected
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert decode_ids(encode_texts(empty, model), model).collect() == []


def test_round_trip_matches_encode_then_decode_with_single_python_eval(
    spark, awkward, empty, model
):
    for docs_df in (awkward, make_documents_df(spark, TRICKY_TEXTS), empty):
        assert_rows_equal(
            round_trip(docs_df, model),
            decode_ids(encode_texts(docs_df, model), model).collect(),
        )
    assert get_physical_plan(round_trip(awkward, model)).count("EvalPython") == 1


def test_encodes_word_longer_than_chunk_size(spark, model, library):
    text = "the " + "na" * 600_000 + " end"
    assert encode_texts(
        make_documents_df(spark, [text]), model
    ).first().ids == library.encode(text)


def test_model_without_dummy_prefix_matches_sentencepiece(spark, model_file, tmp_path):
    modified_model_file = copy_model_with_settings(
        model_file, tmp_path, b"\x1a\x02\x18\x00"
    )
    model = PieceModel.read(modified_model_file)
    processor = SentencePieceProcessor(model_file=modified_model_file)
    for row in decode_ids(
        encode_texts(make_documents_df(spark, ["word", *TRICKY_TEXTS]), model), model
    ).collect():
        assert (row.ids, row.decoded) == (
            processor.encode(row.text),
            processor.decode(row.ids),
        )


def user_defined(*pieces):
    """Return serialized protobuf fields that add the given user-defined pieces to a model file."""
    entries = [
        b"\x0a%c%s\x18\x04" % (len(piece.encode()), piece.encode()) for piece in pieces
    ]
    return b"".join(b"\x0a%c%s" % (len(entry), entry) for entry in entries)


def test_user_defined_pieces_are_matched_first_and_never_merged(
    spark, model_file, tmp_path
):
    # Synthetic turn markers, plus pieces that overlap with each other and with ordinary words.
    markers = [
        "<|turn|>",
        "<|turn|>user",
        "▁<|end|>",
        "\n",
        "\n\n",
        "e▁t",
        "thert",
        "ertz",
        "ꙮ",
    ]
    modified_model_file = copy_model_with_settings(
        model_file, tmp_path, user_defined(*markers)
    )
    model = PieceModel.read(modified_model_file)
    processor = SentencePieceProcessor(model_file=modified_model_file)
    rng = random.Random(9)
    fragments = [
        *markers,
        "<|",
        "turn",
        "<|end|>",
        "user",
        "the",
        "ther",
        "er",
        "t",
        "z",
        " ",
        "other",
    ]
    texts = markers + [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
    ]
    rows = round_trip(make_documents_df(spark, texts), model).collect()
    assert {token_id for row in rows for token_id in row.ids} >= set(
        range(32_000, 32_000 + len(markers))
    )
    for row in rows:
        assert (row.ids, row.decoded) == (
            processor.encode(row.text),
            processor.decode(row.ids),
        ), row.text


def test_non_bpe_model_is_rejected(model_file, tmp_path):
    with pytest.raises(ValueError, match="is not of the merge type$"):
        PieceModel.read(
            copy_model_with_settings(model_file, tmp_path, b"\x12\x02\x18\x01")
        )


def test_round_trip_job_checksums_match_sentencepiece(spark, data_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"] or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows_equal(
        piece_round_trips(spark, data_dir),
        map(build_expected_row, read_table_rows(data_dir, "documents")),
    )

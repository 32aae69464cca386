"""Test the jobs on the sample corpus using held-out accuracy and Python reference implementations."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadwright.llm import jobs
from loadwright.llm.token_files import write_token_files
from tests.helpers import read_table_rows
from tests.llm.corpus import collect_by_doc_id

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


@pytest.fixture(scope="module")
def documents(data_dir):
    return {
        row["doc_id"]: row | {"text": row["text"] or ""}
        for row in read_table_rows(data_dir, "documents")
    }


@pytest.fixture(scope="module")
def quality(data_dir, documents):
    labels = [
        row for row in read_table_rows(data_dir, "labels") if row["quality"] is not None
    ]
    return {
        row["doc_id"]: row["quality"]
        for row in labels
        if documents[row["doc_id"]]["text"]
    }


def fraction_true(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def test_quality_verdicts_match_labels(spark, data_dir, quality):
    results = collect_by_doc_id(jobs.quality_verdicts(spark, data_dir))
    assert (
        fraction_true(
            results[doc_id].kept
            for doc_id, label in quality.items()
            if label and not results[doc_id].base_failed
        )
        > 0.99
    )
    assert (
        fraction_true(
            results[doc_id].kept for doc_id, label in quality.items() if not label
        )
        < 0.05
    )


def test_quality_predictions_are_accurate_on_held_out_data(spark, data_dir, quality):
    predictions = collect_by_doc_id(jobs.quality_predictions(spark, data_dir))
    for target in (0, 1):
        held_out = [
            predictions[doc_id]
            for doc_id, label in quality.items()
            if label == target and predictions[doc_id].held_out
        ]
        assert fraction_true(row.predicted == target for row in held_out) > 0.9


def test_language_predictions_are_accurate_on_held_out_data(spark, data_dir, documents):
    predictions = collect_by_doc_id(jobs.language_predictions(spark, data_dir))
    assert all(
        predictions[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in documents
    )
    held_out = [
        doc
        for doc_id, doc in documents.items()
        if predictions[doc_id].held_out and doc["lang"] and doc["text"]
    ]
    assert (
        fraction_true(
            predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
        )
        > 0.98
    )


def test_held_out_bits_per_byte_is_close_to_training(spark, data_dir, documents):
    scores = collect_by_doc_id(jobs.language_model_scores(spark, data_dir)).values()
    train_bpb, held_out_bpb = (
        fraction_true(row.bits_per_byte for row in scores if row.held_out == held_out)
        for held_out in (False, True)
    )
    assert len(scores) == len(documents) and held_out_bpb < 1.15 * train_bpb < 3
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }


def test_license_mentions_match_reference_search(spark, data_dir, documents):
    findings = collect_by_doc_id(jobs.license_findings(spark, data_dir))
    for doc_id, doc in documents.items():
        words = tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                doc["text"].encode().lower().decode(),
            )
        )
        mentions = {
            pos: label
            for p, label in LICENSE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(p)] == p
        }
        position_bounds = (min(mentions, default=None), max(mentions, default=None))
        assert findings[doc_id][1:6] == (
            len(words),
            len(mentions),
            *position_bounds,
            ",".join(sorted(set(mentions.values()))),
        )


def test_piece_checksums_match_tokenizer_output(
    spark, data_dir, documents, tokenizer_path
):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [doc["text"] for doc in documents.values()]
    )
    token_bytes = {
        doc_id: np.array([*encoding.ids, 1], "<u4").tobytes()
        for doc_id, encoding in zip(documents, encodings)
    }
    pieces = jobs.packing_manifest(spark, data_dir).collect()
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, token_bytes.values())
    )
    assert all(
        row.ids_crc32
        == zlib.crc32(token_bytes[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )


def test_shard_manifest_has_size_and_checksum_for_every_document(
    spark, data_dir, documents
):
    manifest = collect_by_doc_id(jobs.shard_manifest(spark, data_dir))
    contents = {doc_id: doc["text"].encode() for doc_id, doc in documents.items()}
    assert {doc_id: row[1:3] for doc_id, row in manifest.items()} == {
        doc_id: (len(content) + 1, zlib.crc32(content))
        for doc_id, content in contents.items()
    }


def test_detects_all_verbatim_leaks_with_few_extra_matches(spark, data_dir, documents):
    def normalize_text(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    texts = {doc_id: normalize_text(doc["text"]) for doc_id, doc in documents.items()}
    items = {
        item["item_id"]: normalize_text(item["text"])
        for item in read_table_rows(data_dir, "benchmark")
    }
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    detected = {row[:2] for row in jobs.benchmark_leaks(spark, data_dir).collect()}
    assert verbatim <= detected and len(detected) < 1.1 * len(verbatim)


def test_fingerprints_are_16_hex_digits_and_duplicates_share_a_component(
    spark, data_dir, documents
):
    results = collect_by_doc_id(jobs.duplicate_groups(spark, data_dir))
    component_by_text = {}
    for doc_id, doc in documents.items():
        assert re.fullmatch("[0-9a-f]{16}", results[doc_id].fingerprint)
        assert (
            component_by_text.setdefault(doc["text"], results[doc_id].component_id)
            == results[doc_id].component_id
            <= doc_id
        )


def test_token_index_counts_match_tokenizer(spark, data_dir, documents, tmp_path):
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path())
    manifest_df = write_token_files(
        jobs.read_documents(spark, data_dir),
        output_dir,
        jobs.resolve_tokenizer_path(),
        49407,
    )
    counts_df = (
        jobs.token_index(spark, output_dir, 49407)
        .join(manifest_df, ["file_path", "doc_no"])
        .select("doc_id", "n_tokens")
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(tokenizer.encode(doc["text"])) for doc_id, doc in documents.items()
    }

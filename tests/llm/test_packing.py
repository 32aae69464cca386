from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadwright.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    pack_documents,
    compute_piece_cost,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_balance(lengths, capacity, parity):
    pending = [(-length, piece_id, 0) for piece_id, length in enumerate(lengths)]
    sequences = [
        [0.0, sequence_id, capacity]
        for sequence_id in range(-(-sum(lengths) // capacity))
    ]
    while pending:
        pending.sort()
        neg_length, piece_id, piece_offset = pending.pop(0)
        length = min(-neg_length, max(free_space for _, _, free_space in sequences))
        target = min(sequence for sequence in sequences if sequence[2] >= length)
        yield piece_id, piece_offset, length, target[1], capacity - target[2]
        target[0] += compute_piece_cost(length, parity)
        target[2] -= length
        if length < -neg_length:
            pending.append((neg_length + length, piece_id, piece_offset + length))


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_heap_based_assignment_matches_linear_search(lengths):
    assert assign_pieces_to_sequences(lengths, 16, 8) == list(
        reference_balance(lengths, 16, 8)
    )


def test_selects_sequence_by_cost_not_length():
    """The first sequence has fewer tokens than the second, but its single long piece gives it a higher cost."""
    sequence_ids = [
        sequence_id
        for _, _, _, sequence_id, _ in assign_pieces_to_sequences(
            [10, 4, 4, 4, 2], 16, 1
        )
    ]
    assert sequence_ids == [0, 1, 1, 1, 1]


def test_documents_round_trip_through_densely_packed_sequences(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(i, i) for i in range(150)),
        *[generate_text(0, 9)] * 75,
    ]
    docs_df = make_documents_df(spark, texts)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    packed_df = pack_documents(
        docs_df.coalesce(2), tokenizer_path, 1, 128, pool_bytes=30_000
    ).checkpoint()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128).collect()
    }
    reconstructed = defaultdict(list)
    for piece in sorted(pieces):
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert (piece.start, piece.ids) == (
            len(reconstructed[piece.doc_id]),
            token_ids.tobytes(),
        )
        reconstructed[piece.doc_id] += token_ids.tolist()
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert all(piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces)
    assert {len(sequence.ids) for sequence in sequences.values()} == {4 * 128}
    assert sum(piece.length for piece in pieces) > 0.98 * 128 * len(sequences)
    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer_path, 1, 128, pool_bytes=30_000
    )
    assert sorted(repacked_df.collect()) == sorted(pieces)


def test_duplicate_rows_are_distributed_evenly_across_pools(spark, tokenizer_path):
    duplicates_df = spark.range(2000, numPartitions=2).selectExpr(
        "bigint(NULL) AS doc_id", "repeat('a ', 18) AS text"
    )
    pieces = pack_documents(
        duplicates_df, tokenizer_path, 1, 19 * 4, pool_bytes=21_000
    ).collect()
    pool_counts = Counter(piece.sequence_id % 10 for piece in pieces)
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces})
        == len(pieces)
        == 2000
    )
    assert len(pool_counts) == 10 and max(pool_counts.values()) < 250


def test_packing_is_independent_of_partitioning_with_duplicates_and_null_ids(
    spark, tokenizer_path, large_scale
):
    rows = [(7, generate_text(7, 20))] * 5000 + [
        (None, f"text {i}") for i in range(100, 400)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    first_df, second_df = (
        pack_documents(
            docs_df.repartition(n), tokenizer_path, 1, 128, pool_bytes=50_000
        )
        for n in (2, 5)
    )
    assert Counter(first_df.collect()) == Counter(second_df.collect())


def test_handles_edge_case_rows_and_empty_input(awkward, empty, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    remaining_tokens = Counter()
    for row in awkward.collect():
        remaining_tokens[row.doc_id] += len(tokenizer.encode(row.text or "")) + 1
    for piece in pack_documents(awkward, tokenizer_path, 1).collect():
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}
    assert pack_documents(empty, tokenizer_path, 1).collect() == []

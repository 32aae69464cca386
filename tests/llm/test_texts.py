"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from loadwright.llm.batches import add_text_features, reduce_to_array, rebatch_by_key
from loadwright.llm.texts import TextBatch

encoded_text_lists = st.lists(
    st.text(" \n\tabcAé\x00", max_size=30).map(str.encode), max_size=8
)


@given(encoded_text_lists, st.integers(1, 40))
def test_chunked_word_splitting_matches_python_split(texts, chunk_bytes):
    joined_texts, hashes_by_word = [], {}
    for _, chunk in TextBatch.of(
        pa.array([b"skipped", *texts], pa.binary())[1:]
    ).chunks(chunk_bytes):
        words, offsets = chunk.words()
        joined_texts += words.join(offsets).to_arrow().to_pylist()
        for word, word_hash in zip(words.to_arrow().to_pylist(), words.hashes()):
            assert hashes_by_word.setdefault(word, word_hash) == word_hash
    assert joined_texts == [b" ".join(text.split()) for text in texts]
    assert len(set(hashes_by_word.values())) == len(hashes_by_word)


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(rebatched_keys, []) == keys
    assert sum(len(set(batch)) for batch in rebatched_keys) == len(set(keys))


def test_reduce_to_array_merges_all_partitions(spark):
    def update_counts(counts, batches):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() % len(counts), 1)

    assert (
        reduce_to_array(
            spark.range(0, 300_000, 1, 4), update_counts, (100_000,), np.int64
        )
        == 3
    ).all()


def test_filtered_feature_is_computed_once_and_invalid_utf8_is_replaced(spark):
    # The second text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT explode(array('abc', string(x'61ff'), NULL)) AS text")
    non_empty_df = add_text_features(
        docs_df, lambda texts: [texts.sizes], "size bigint"
    ).filter("size > 0")
    assert sorted(row.size for row in non_empty_df.select("size").collect()) == [3, 4]
    assert (
        non_empty_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

"""Test that operators that write or number rows are idempotent when each input task fails once after emitting all rows."""

import pytest
from pyspark import TaskContext

from loadwright.llm.packing import pack_documents
from loadwright.llm.sharding import assign_shards
from loadwright.llm.token_files import count_tokens, write_token_files
from loadwright.storage.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text


@pytest.fixture(scope="module")
def inputs(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs_df = materialize(
        make_documents_df(
            spark, [generate_text(doc_id, 30) for doc_id in range(40)]
        ).coalesce(2)
    )
    return docs_df, docs_df.mapInArrow(fail_first_attempt, docs_df.schema)


def test_shard_assignment_is_unchanged_by_retries(inputs):
    baseline_rows, retried_rows = (
        sorted(assign_shards(docs_df, 3).collect()) for docs_df in inputs
    )
    assert baseline_rows == retried_rows


def test_packed_sequences_are_unchanged_by_retries(inputs, tokenizer_path):
    baseline_rows, retried_rows = (
        sorted(pack_documents(docs_df, tokenizer_path, 1, 64).collect())
        for docs_df in inputs
    )
    assert baseline_rows == retried_rows


def test_retries_do_not_duplicate_documents_in_token_files(
    spark, inputs, tokenizer_path, tmp_path
):
    write_token_files(inputs[1], str(tmp_path / "tokens"), tokenizer_path, 0)
    assert count_tokens(spark, str(tmp_path / "tokens"), 0).count() == 40

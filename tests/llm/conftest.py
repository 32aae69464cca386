import hypothesis
import pytest
from pyspark.sql.functions import lit

from loadwright.llm.jobs import resolve_tokenizer_path
from loadwright.storage.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS, generate_text

hypothesis.settings.register_profile("repeatable", deadline=None, derandomize=True)
hypothesis.settings.load_profile("repeatable")

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    kept n_words group limits row key number position lang_pred quality_score licenses fingerprint shard slot
    bits_per_byte start length ids score item_id features label rank draw _range _place _key
""".split()


@pytest.fixture(scope="session")
def awkward(spark):
    """Return edge-case documents: unusual and long texts, nulls, a duplicate row and conflicting column names."""
    rows = [
        (doc_id, text, "north", "web")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    rows += [
        (20, generate_text(20), None, None),
        (None, generate_text(21), "north", None),
        (None, None, None, None),
    ]
    rows += [(22, generate_text(22), "north", "web")] * 2
    extra_columns = {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd. name"]}
    return materialize(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def empty(spark):
    return materialize(spark.createDataFrame([], DOCUMENTS_SCHEMA))


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path()

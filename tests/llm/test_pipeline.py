import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from loadwright.storage.scratch import materialize
from tests.helpers import read_table_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 40))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_each_stage_removes_only_expected_documents(spark, awkward, folder):
    languages = [lang for lang in SYLLABLES for _ in range(20)]
    rows = [
        (100 + i, generate_text(100 + i, lang=lang), lang, "web")
        for i, lang in enumerate(languages)
    ]
    rows += [
        (200, generate_text(200).replace(" ", "### "), "north", "web"),
        (
            201,
            " ".join(generate_text(201, 50, lang) for lang in SYLLABLES),
            None,
            "web",
        ),
        (202, generate_text(100).replace(" ", "\n"), "north", "web"),
        (203, f"{generate_text(203)} {generate_text('item', 40)}", "north", "web"),
    ]
    docs_df = materialize(
        awkward.unionByName(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1), True
        )
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [{*range(8), None, 200}, {201}, {22, 202}, {203}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert ids(docs_df) - ids(filtered_df) == Counter(removed_ids)
        docs_df = filtered_df
    assert set(ids(pack_stage(spark, docs_df, folder))) == set(ids(docs_df))


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, awkward, folder):
    unlabelled_df = awkward.replace("north", None, "lang")
    assert ids(corpus_pipeline.filter_by_language(spark, unlabelled_df, folder)) == ids(
        awkward
    )


def test_empty_corpus_returns_no_rows(spark, empty, folder):
    empty.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_documented_example_writes_full_sequences(spark, small_data, tmp_path):
    guide_path = Path(corpus_pipeline.__file__).with_name("docs") / "corpus.md"
    [example] = re.findall(
        r"```python\n(.*?)```", guide_path.read_text(encoding="utf-8"), re.DOTALL
    )
    exec(
        example,
        {
            "spark": spark,
            "data_dir": small_data,
            "output_dir": str(tmp_path / "shards"),
        },
    )
    sequences = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(8 * row.slot + row.shard for row in sequences) == list(
        range(len(sequences))
    )
    assert sum(2048 - sum(row.lengths) for row in sequences) < 2048
    assert len({doc_id for row in sequences for doc_id in row.doc_ids}) > 0.6 * len(
        read_table_rows(small_data, "documents")
    )

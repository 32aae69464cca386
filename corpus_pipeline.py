"""Pipeline that turns raw documents into packed training sequences. Each stage reads the previous stage's full output.

The four filter stages return rows unchanged and preserve any extra columns, regardless of their names. Null text is
treated as empty, long text is not truncated, null ids, languages and sources are treated as regular values, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from loadwright.llm.decontamination import drop_contaminated
from loadwright.llm.jobs import read_documents, read_table, build_training_pieces
from loadwright.llm.language_id import filter_identified_documents, train_language_model
from loadwright.llm.quality_rules import keep_good
from loadwright.llm.simhash import drop_near_duplicates
from loadwright.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, very short, repetitive, or outliers within their group."""
    return keep_good(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those not predominantly in a known language.

    Unknown scripts and encoded data are dropped. Unlabelled documents can still pass the filter. If no document is
    labelled, there is no training data and the input is returned unchanged.
    """
    model = train_language_model(docs, background=True)
    return filter_identified_documents(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster and one copy of any repeated row."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into full, cost-balanced sequences."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run each operator on a full corpus with production settings. ``data_dir`` contains ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    xxhash64,
)

from loadwright.llm.context_mixing import score_texts, train_context_model
from loadwright.llm.decontamination import find_contamination
from loadwright.llm.hard_negatives import mine_hard_negatives
from loadwright.llm.language_id import identify_language, train_language_model
from loadwright.llm.license_templates import MENTION_CONFIDENCE
from loadwright.llm.licenses import scan_licenses
from loadwright.llm.packing import pack_documents
from loadwright.llm.piece_model import PieceModel
from loadwright.llm.prefix_trie import NODE_KEY, Trie, hash_terminal_ids, prefix_trie
from loadwright.llm.quality_classifier import score_quality, train_quality_model
from loadwright.llm.quality_rules import evaluate_quality
from loadwright.llm.sentence_pieces import round_trip
from loadwright.llm.sharding import assign_shards
from loadwright.llm.simhash import near_duplicate_groups
from loadwright.llm.token_files import count_tokens
from loadwright.llm.unigrams import score_unigrams, train_unigram_model
from loadwright.sizing import spread
from loadwright.storage.files import read_parquet
from loadwright.storage.scratch import materialize

TOKENIZER_FILENAME = "word_bpe_49k.json"
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 8
QUALITY_SCORE_THRESHOLD = 0.7
ANCHOR_FILTER = "vec_id % 100 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, None, [f"{data_dir}/{name}.parquet"])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILENAME
) -> str:
    """Return the path of a production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership by the CRC32 of doc_id, so other tools can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "outliers"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on a 90% split."""
    # Include the text hash in the join key so that rows with duplicate or null ids still get their own scores.
    key = struct("doc_id", xxhash64("text").alias("digest")).alias("key")
    docs = read_documents(spark, data_dir).select("doc_id", "text", key)
    held_out = in_fold(10, 0)
    train_docs = docs.filter(~held_out)
    unigram_model = train_unigram_model(train_docs)
    base_scores = score_unigrams(docs, unigram_model, "key").withColumnRenamed(
        "log10_probability", "base_score"
    )
    context_scores = (
        score_texts(docs, train_context_model(train_docs))
        .drop("text")
        .dropDuplicates(["key"])
    )
    return base_scores.join(context_scores, "key").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's whole-word license mentions (the baseline), all its labels and its highest confidence."""
    licenses = col("licenses")
    mentions = F.filter(
        licenses,
        lambda match: (match["confidence"] == MENTION_CONFIDENCE) & match["as_written"],
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        coalesce(array_max(licenses["confidence"]), lit(0.0)).alias("score"),
    )


def token_index(
    spark: SparkSession, token_dir: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Return the start offset and token count of each document in a directory of flat token files.

    See :func:`count_tokens` for how empty documents, empty files and a missing trailing separator are handled.
    """
    return count_tokens(spark, token_dir, separator, dtype)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position, checksum, cost and token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the cost-balanced sequences, without the token ids."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    A ``law`` of ``rows`` means the shards are balanced by row count. Changing the number of shards requires a full
    reshuffle, so ``grown_shard`` is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64("text").alias("digest"),
    )
    return assign_shards(
        materialize(doc_metadata), NUM_SHARDS, order_by=["doc_id", "digest"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on 75% of the documents."""
    held_out = in_fold(4, 2)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_language(read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on 75% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    score = col("quality_score")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (score >= QUALITY_SCORE_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id, match score and word positions."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    model = PieceModel.read(resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILENAME))
    return round_trip(read_documents(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def summarize_trie(trie: Trie) -> DataFrame:
    """Return each node's conversation, child, leaf and saved-token counts, and a checksum of the ids ending there."""
    summary_cols = [
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    checksum = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(hash_terminal_ids(trie.ends), NODE_KEY, "left").select(
        *NODE_KEY, *summary_cols, checksum
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefixes shared by conversations and the number of words saved by computing each prefix once."""
    return summarize_trie(prefix_trie(read_table(spark, data_dir, "conversations")))


def training_triplets(
    spark: SparkSession, data_dir: str, is_anchor: str = ANCHOR_FILTER
) -> DataFrame:
    """Return the top five positives for each anchor embedding, with ten hard negatives per positive."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor)

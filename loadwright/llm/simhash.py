"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts' fingerprints differ in few bits."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, xxhash64, zeroifnull
from xxhash import xxh64_intdigest

from loadwright.llm.batches import Columns, add_text_features
from loadwright.llm.bloom import apply_with_bloom_prefilter
from loadwright.llm.components import with_roots
from loadwright.llm.pigeonring import HASH_BITS, Ring, hamming_components
from loadwright.llm.texts import TextBatch, sizes_to_bounds, run_indices, concat_ranges
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize, materialize_with_metric

SEED = 42
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _bit_votes(words: TextBatch, bounds: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with that bit set minus the number without."""
    joined_words = words.join(np.array([0, len(words)])).data.tobytes()
    offsets = words.bounds + np.arange(len(words) + 1)
    shingle_counts = np.maximum(np.diff(bounds) - widths + 1, 0) * (widths > 0)
    starts = concat_ranges(bounds[:-1], shingle_counts)
    spans = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(SEED)),
        "<u8",
        len(starts),
    )
    # Building a histogram of byte values and expanding it to bits takes an eighth of the work of counting each bit.
    bin_offsets = 256 * run_indices(sizes_to_bounds(shingle_counts)).astype(np.int64)
    set_bit_counts = np.hstack(
        [
            np.bincount(
                bin_offsets + byte, minlength=256 * len(shingle_counts)
            ).reshape(-1, 256)
            @ BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, HASH_BITS // 8).T
        ]
    )
    return 2 * set_bit_counts - shingle_counts[:, None]


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> Columns:
    """Compute SimHash fingerprints. Long texts are processed in pieces that overlap so that no shingle is lost."""
    *leading_pieces, last_piece = texts.pieces()
    votes, overlap, word_count = 0, b"", 0
    for piece in [*leading_pieces, last_piece]:
        words, bounds = (piece.wrap(overlap, b"") if overlap else piece).lower().words()
        word_count = np.maximum(word_count, np.diff(bounds))
        widths = (
            np.minimum(word_count, shingle_words)
            if piece is last_piece
            else np.array([shingle_words])
        )
        votes += _bit_votes(words, bounds, widths)
        overlap = b" ".join(
            words.to_arrow()[max(len(words) - shingle_words + 1, 0) :].to_pylist()
        )
    return [np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()]


def add_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a bigint ``fingerprint`` column with the bits set in more than half of the text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; every occurrence counts.
    A text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return add_text_features(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def _with_representatives(
    keyed_df: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Map (key, text) to (key, fingerprint, leader, has_copies), where ``leader`` is the group's smallest key.

    Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
    """
    fingerprints_df = materialize(
        add_fingerprints(keyed_df, shingle_words).drop("text")
    )
    distinct_df, distinct_count = materialize_with_metric(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key")),
        count("*"),
    )
    roots_df = hamming_components(
        distinct_df.select("fingerprint"), Ring.sized_for(distance, distinct_count)
    )
    clustered_df = materialize(
        with_roots(fingerprints_df, roots_df, "fingerprint", "root")
    )
    groups_df = clustered_df.groupBy("root").agg(
        F.min("key").alias("leader"), count("*").alias("size")
    )
    labeled_df = lookup_join(
        clustered_df,
        materialize(groups_df.filter("size > 1")),
        ["root"],
        "left",
        ["key"],
    )
    return labeled_df.selectExpr(
        "key",
        "fingerprint",
        "coalesce(leader, key) AS leader",
        "size IS NOT NULL AS has_copies",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id, the smallest doc_id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``distance``. Null and empty texts all fall in one
    component, long texts are not truncated, and duplicate rows are preserved. Rows with a null id are linked as usual
    but never supply the component_id, which is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    keyed_df = docs.select(col("doc_id").alias("key"), "text")
    labeled_df = _with_representatives(keyed_df, shingle_words, distance)
    return labeled_df.selectExpr(
        "key AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns: the row with the smallest doc_id, nulls last.

    Ties on doc_id are broken by a hash of the text, and any remaining ties arbitrarily.
    As long as the dropped rows are few enough for a Bloom filter to be selective, few other rows are shuffled.
    """
    key_cols = {
        "unnamed": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "digest": xxhash64("text"),
    }
    keyed_df = docs.select(
        *(column.alias(name) for name, column in key_cols.items()),
        "text",
        struct("*").alias("row")
    )
    labeled_df = _with_representatives(
        keyed_df.select(struct(*key_cols).alias("key"), "text"), shingle_words, distance
    )
    key_counts_df = (
        labeled_df.filter("has_copies")
        .groupBy("key", expr("key <> leader AS goes"))
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("goes OR count > 1").select("key.*", "goes")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        # Duplicates are reduced map-side, and keeping the key in top-level columns lets the join reuse that shuffle.
        return df.dropDuplicates(list(key_cols)).join(
            duplicate_keys_df.filter("goes"), list(key_cols), "left_anti"
        )

    return apply_with_bloom_prefilter(
        keyed_df, duplicate_keys_df, ["unnamed", "id"], deduplicate
    ).select("row.*")

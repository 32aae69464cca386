"""Candidate pairs of passages and test items that share boilerplate, such as an instruction, without a cross join.

Items with the same boilerplate form a class, and a passage containing one of its seeds is matched to that class once.
The amount of boilerplate in the passage gives an exact bound on how much item-specific text it must contain to be a
copy of an item. The passage is paired only with the items for which it meets that bound.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize


def min_shared_pairs(size: Column, required_words: Column) -> Column:
    """Return a lower bound on how many of an item's bigrams appear in any copy with a gap of at most one word.

    The first match of an alignment scores 2, and each such bigram scores at most 2. Any other step to the next match
    scores at most 0.5 per item word that it advances.
    """
    return (2 * required_words - 2 - (size - 1) / 2) / 1.5


def _pair_keys(words_col: str, distance: int) -> Column:
    left_words = F.slice(words_col, 1, greatest(F.size(words_col) - distance, lit(0)))
    return transform(
        left_words, lambda word, i: xxhash64(word, get(words_col, i + distance))
    )


def _member_specific_keys(
    members_df: DataFrame, required_words: Callable[[Column], Column]
) -> DataFrame:
    """Return each member's non-boilerplate bigrams as join keys, plus such words if a copy needs no such bigram."""

    def is_member_specific(position: Column) -> Column:
        return ~array_contains("covered", position)

    size = col("size")
    pair_keys = F.filter(
        _pair_keys("item_words", 1),
        lambda _, i: is_member_specific(i) | is_member_specific(i + 1),
    )
    needs_no_pair = F.size("covered") - 1 >= min_shared_pairs(
        size, required_words(size)
    )
    word_keys = F.filter(
        "item_words", lambda _, i: is_member_specific(i) & needs_no_pair
    )
    keys_by_type_df = members_df.select(
        "class",
        "segment",
        "size",
        posexplode(array(word_keys, pair_keys)).alias("is_pair", "keys"),
    )
    return keys_by_type_df.withColumn("key", explode("keys")).drop("keys")


def class_candidate_pairs(
    class_matches_df: DataFrame,
    members_df: DataFrame,
    required_words: Callable[[Column], Column],
) -> DataFrame:
    """Return the (passage, segment) pairs that may be copies, among those matched through a class.

    :param class_matches_df: rows of passage, words and class.
    :param members_df: materialized rows of segment, item_words, class, wording (the class's boilerplate) and
        covered (the word positions that the boilerplate covers).
    :param required_words: maps a segment's size to the score a copy must reach, expressed in matching words.
    """
    members_df = members_df.withColumn("size", F.size("item_words"))
    classes_df = materialize(
        members_df.groupBy("class", "wording").agg(collect_set("size").alias("sizes"))
    )
    overlap_expr = F.size(
        F.filter("wording", lambda word: array_contains("words", word))
    )
    class_matches_df = materialize(
        lookup_join(
            class_matches_df, classes_df, ["class"], spread_by=["passage"]
        ).withColumn("had", overlap_expr)
    )
    overlap, size = col("had"), col("size")

    def count_missing_pairs(size: Column) -> Column:
        return min_shared_pairs(size, required_words(size)) - greatest(
            overlap - 1, lit(0)
        )

    sufficient_overlap_df = class_matches_df.withColumn(
        "size", explode(F.filter("sizes", lambda size: overlap >= required_words(size)))
    )
    boilerplate_pairs_df = sufficient_overlap_df.join(
        members_df, ["class", "size"]
    ).select("passage", "segment")
    word_keys = when(
        exists("sizes", lambda size: count_missing_pairs(size) <= 0), col("words")
    ).otherwise(array())
    join_keys = array_distinct(
        concat(_pair_keys("words", 1), _pair_keys("words", 2), word_keys)
    )
    passage_keys_df = class_matches_df.select(
        "passage", "class", "had", explode(join_keys).alias("key")
    )
    member_specific_pairs_df = (
        lookup_join(
            passage_keys_df,
            materialize(_member_specific_keys(members_df, required_words)),
            ["class", "key"],
            spread_by=["passage"],
        )
        .groupBy("passage", "segment", "had", "size")
        .agg(
            F.sum("is_pair").alias("pairs"),
            count_if(col("is_pair") == 0).alias("words"),
        )
        .filter(col("pairs") >= count_missing_pairs(size))
        .filter(
            (count_missing_pairs(size) > 0)
            | (overlap + col("words") >= required_words(size))
        )
    )
    return boilerplate_pairs_df.union(
        member_specific_pairs_df.select("passage", "segment")
    )

"""Detect test items in training documents, including partially edited or reworded copies.

Uses seed-and-extend matching. The seeds are the items' rare n-grams and rare word pairs; a pair also matches with one
word inserted in between. Each passage that contains a seed is joined to that seed's items and verified by local
alignment. The corpus is scanned twice, once to find the rare n-grams and once to extract candidate passages, and
those passages are the only document text that is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadwright.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align
from loadwright.llm.batches import (
    COUNT_BUFFER_ROWS,
    Batches,
    Columns,
    map_batches,
    text_bytes,
    iter_text_chunks,
)
from loadwright.llm.bloom import build_bloom_filter, apply_with_bloom_prefilter
from loadwright.llm.stock_wording import class_candidate_pairs
from loadwright.llm.texts import (
    LETTER_OR_DIGIT,
    TextBatch,
    run_bounds,
    splitmix64,
    window_hashes,
)
from loadwright.operators.joins import lookup_join
from loadwright.sizing import fits_broadcast
from loadwright.storage.scratch import materialize, materialize_with_metric

ALIGNMENT_BATCH_SIZE = 128


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that determine when a passage matches a test item.

    :param least_score: minimum alignment score, as a fraction of an exact match's score. 0.5 is reached by half of
        the item verbatim, or by the whole item with every third word changed.
    :param least_words: the score must also reach that of this many matching words, or of the whole item if shorter.
    :param segment_words: longer items are split into equal segments with 50% overlap. A match on any one suffices.
    :param seed_words: n-gram length. Items with fewer words never match.
    :param rare_share: an n-gram is rare if its context count is at most this fraction of the document count, plus ten.
    :param sure_words: in every window of this many item words, the rarest n-gram is a seed even if it is common.
    :param stock_items: an n-gram shared by more items than this is boilerplate, such as an instruction before every
        question. If boilerplate and common n-grams cover enough of an item to form a match, all of them are seeds.
    """

    least_score: float = 0.5
    least_words: int = 8
    segment_words: int = 64
    seed_words: int = 3
    rare_share: float = 1e-4
    sure_words: int = 6
    stock_items: int = 10

    def needed_words(self, size: Column) -> Column:
        """Return the minimum score, expressed in matching words, for a segment of ``size`` words."""
        return greatest(self.least_score * size, least(size, lit(self.least_words)))

    def longest_copy(self) -> int:
        """Return the maximum number of document words an alignment can span and still reach the minimum score."""
        return int(
            self.segment_words * (1 + MATCH_SCORE * (1 - self.least_score) / -GAP_SCORE)
        )


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and each text's offsets into them. Long texts are normalized and tokenized in chunks."""
    tokenized = (
        piece.fold_typography().fold_case().words(LETTER_OR_DIGIT)
        for piece in texts.pieces()
    )
    hashes, bounds = zip(
        *((words.hashes() >> 1, bounds) for words, bounds in tokenized)
    )
    return np.concatenate(hashes), sum(bounds)


def _hash_word_pairs(words: np.ndarray, distance: int = 1) -> np.ndarray:
    return splitmix64(splitmix64(words[:-distance]) + words[distance:])


def _find_filter_hits(
    grams: np.ndarray, span: int, bounds: np.ndarray, probe: Callable
) -> np.ndarray:
    """Given one hash per position, return the position, hash and text index of each one that passes the filter."""
    positions = probe(grams)
    rows = np.searchsorted(bounds, positions, "right") - 1
    return np.array([positions, grams[positions].view(np.int64), rows])[
        :, positions + span <= bounds[rows + 1]
    ]


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(words, np.arange(len(words) - length + 1), length)


def _split_with_overlap(item: np.ndarray, max_words: int) -> list[np.ndarray]:
    """Split into equal parts, plus one centered on each boundary, so any run of half a part fits entirely in one."""
    parts = np.array_split(item, -(-len(item) // max_words))
    return parts + [
        np.append(left[len(left) // 2 :], right[: len(right) // 2])
        for left, right in pairwise(parts)
    ]


def _build_segments(items: DataFrame, matching: MatchConfig) -> tuple[DataFrame, int]:
    """Return materialized (segment, item_id, item_words, grams, pairs) rows and the total n-gram and pair count."""

    def split_items(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_chunks(batches):
            words, bounds = _hash_words(texts)
            rows, parts = [], []
            for row in np.flatnonzero(np.diff(bounds) >= matching.seed_words):
                item = words[bounds[row] : bounds[row + 1]]
                for part in _split_with_overlap(item, matching.segment_words):
                    rows.append(row)
                    parts.append(
                        (
                            part,
                            _hash_ngrams(part, matching.seed_words),
                            _hash_word_pairs(part),
                        )
                    )
            hashes = (
                [part[field].view(np.int64) for part in parts] for field in range(3)
            )
            yield batch["item_id"].take(np.array(rows, int)), *hashes

    array_fields = "item_words array<bigint>, grams array<bigint>, pairs array<bigint>"
    schema = f"item_id {dict(items.dtypes)['item_id']}, {array_fields}"
    segments = map_batches(items.select("item_id", text_bytes()), split_items, schema)
    with_ids = segments.withColumn("segment", monotonically_increasing_id())
    return materialize_with_metric(
        with_ids, coalesce(F.sum(F.size("grams") + F.size("pairs")), lit(0))
    )


def _deduplicate_contexts(contexts: np.ndarray, limit: int) -> np.ndarray:
    """Deduplicate (gram, context) columns and keep at most ``limit`` per gram.

    That many already mark a gram as common, so the rest need not be shuffled.
    """
    contexts = contexts[:, np.unique(contexts[0] ^ contexts[1], return_index=True)[1]]
    contexts = contexts[:, np.argsort(contexts[0])]
    return contexts[
        :,
        np.append(
            np.ones(min(limit, contexts.shape[1]), bool),
            contexts[0, limit:] != contexts[0, :-limit],
        ),
    ]


def _count_contexts(
    docs: DataFrame, length: int, probe: Callable, rare_threshold: int
) -> DataFrame:
    """Count the distinct (previous word, next word) contexts of each n-gram or word pair that passes the filter.

    A common phrase has many contexts. A leaked passage has few, however often it was copied, so it stays rare.
    Word pair counts are exact up to ``rare_threshold``; a higher count only indicates that the pair is common.
    """

    def hash_contexts(
        words: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, span: int
    ) -> np.ndarray:
        positions, grams, rows = _find_filter_hits(hashes, span, bounds, probe)
        prev_words = words[positions - 1] * (positions > bounds[rows])
        next_words = words.take(positions + span, mode="clip") * (
            positions + span < bounds[rows + 1]
        )
        return np.array([grams, (splitmix64(prev_words) + next_words).view(np.int64)])

    def extract_contexts(batches: Batches) -> Iterator[Columns]:
        pair_buffer = [np.zeros((2, 0), np.int64)]
        for _, texts in iter_text_chunks(batches):
            words, bounds = _hash_words(texts)
            yield hash_contexts(words, bounds, _hash_ngrams(words, length), length)
            pair_buffer.append(hash_contexts(words, bounds, _hash_word_pairs(words), 2))
            if sum(part.shape[1] for part in pair_buffer) >= COUNT_BUFFER_ROWS:
                pair_buffer = [
                    pair_buffer[0],
                    _deduplicate_contexts(np.hstack(pair_buffer), rare_threshold + 1),
                ]
                if 2 * pair_buffer[1].shape[1] >= COUNT_BUFFER_ROWS:
                    yield pair_buffer.pop()
        yield _deduplicate_contexts(np.hstack(pair_buffer), rare_threshold + 1)

    contexts = map_batches(
        docs.select(text_bytes()), extract_contexts, "gram bigint, context bigint"
    )
    return contexts.distinct().groupBy("gram").count()


def _classify_ngrams(
    docs: DataFrame, segments: DataFrame, gram_count: int, matching: MatchConfig
) -> tuple[DataFrame, int]:
    """Return materialized (gram, segment, place, span, items, is_seed) rows and the seed count.

    Rarity depends only on the corpus, regardless of how many items share an n-gram.
    """
    grams, pairs = (
        segments.select(
            "segment", lit(span).alias("span"), posexplode(name).alias("place", "gram")
        )
        for name, span in (("grams", matching.seed_words), ("pairs", 2))
    )
    all_grams = grams.union(pairs)
    rare_threshold = int(matching.rare_share * docs.count()) + 10
    context_counts = _count_contexts(
        docs,
        matching.seed_words,
        build_bloom_filter(all_grams.select("gram"), gram_count),
        rare_threshold,
    )
    gram_stats = materialize(
        context_counts.unionByName(
            all_grams.selectExpr("gram", "0L AS count", "segment"),
            allowMissingColumns=True,
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("uses"), count("segment").alias("items"))
    )
    by_segment = Window.partitionBy("segment")
    size = count("*").over(by_segment) + matching.seed_words - 1
    by_position = by_segment.orderBy("place")
    span = matching.sure_words - matching.seed_words
    lookahead = by_position.rowsBetween(0, span)
    lookbehind = by_position.rowsBetween(-span, 0)
    is_window_start = (count("*").over(lookahead) > span) | (col("place") == 0)
    is_rare = col("uses") <= rare_threshold
    shared_pos = when((col("items") > matching.stock_items) | ~is_rare, col("place"))
    prev_pos = F.max(shared_pos).over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = when(
        shared_pos.isNotNull(), least(shared_pos - prev_pos, lit(matching.seed_words))
    )
    rated_grams = (
        lookup_join(grams, gram_stats, ["gram"])
        .withColumn("newly_covered", newly_covered)
        .withColumn(
            "rarest_ahead", when(is_window_start, F.min("uses").over(lookahead))
        )
        .withColumn("needed", col("uses") == F.max("rarest_ahead").over(lookbehind))
        .withColumn(
            "templated",
            F.sum("newly_covered").over(by_segment) >= matching.needed_words(size),
        )
        .withColumn("is_seed", is_rare | col("needed") | col("templated"))
    )
    rated_pairs = (
        lookup_join(pairs, gram_stats, ["gram"])
        .withColumn("is_seed", is_rare)
        .drop("uses")
    )
    return materialize_with_metric(
        rated_grams.select(rated_pairs.columns).union(rated_pairs), count_if("is_seed")
    )


def _find_candidate_passages(
    docs: DataFrame, matching: MatchConfig, probe: Callable
) -> DataFrame:
    """Return materialized (passage, doc_id, first, words, grams) rows, one per document window with seed hits.

    Each passage is padded on both sides to cover any match that includes one of its seeds.
    """
    window_size = matching.segment_words
    padding = matching.longest_copy()
    length = matching.seed_words

    def extract_passages(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_text_chunks(batches):
            words, bounds = _hash_words(texts)
            patterns = (
                (_hash_ngrams(words, length), length),
                (_hash_word_pairs(words), 2),
                (_hash_word_pairs(words, 2), 3),
            )
            hits = np.hstack(
                [
                    _find_filter_hits(hashes, span, bounds, probe)
                    for hashes, span in patterns
                ]
            )
            positions, grams, rows = hits[:, np.argsort(hits[0])]
            runs = run_bounds(positions - (positions - bounds[rows]) % window_size)
            rows = rows[runs[:-1]]
            starts = np.maximum(positions[runs[:-1]] - padding, bounds[rows])
            ends = np.minimum(positions[runs[1:] - 1] + padding, bounds[rows + 1])
            yield (
                batch["doc_id"].take(rows),
                starts - bounds[rows],
                [words[start:end].view(np.int64) for start, end in zip(starts, ends)],
                [grams[start:end] for start, end in zip(runs, runs[1:])],
            )

    schema = "doc_id bigint, first bigint, words array<bigint>, grams array<bigint>"
    passages = map_batches(
        docs.select("doc_id", text_bytes()), extract_passages, schema
    )
    return materialize(passages.withColumn("passage", monotonically_increasing_id()))


def _find_boilerplate_segments(
    rated: DataFrame, segments: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, int]:
    """Return the materialized segments that have a boilerplate seed, and their count.

    A segment's ``wording`` is the text shared by at least half as many items as its most widely shared seed.
    """
    max_items = F.max(when(col("is_seed"), col("items"))).over(
        Window.partitionBy("segment")
    )
    boilerplate = rated.withColumn("most", max_items).filter(
        f"most > {matching.stock_items} AND 2 * items >= most"
    )
    positions = sort_array(
        array_distinct(flatten(collect_list(expr("sequence(place, place + span - 1)"))))
    )
    members = (
        boilerplate.groupBy("segment")
        .agg(positions.alias("covered"))
        .join(segments, "segment")
    )
    with_wording = members.selectExpr(
        "segment",
        "item_words",
        "covered",
        "transform(covered, at -> item_words[at]) wording",
    )
    return materialize_with_metric(
        with_wording.withColumn("class", xxhash64("wording")), count("*")
    )


def _pairs(
    passages: DataFrame, rated: DataFrame, segments: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return distinct (passage, segment) pairs that share a seed, pruning boilerplate hits that cannot match."""
    passage_grams = passages.select("passage", explode("grams").alias("gram"))

    def join_seeds(seeds: DataFrame, target_col: str) -> DataFrame:
        joined = lookup_join(
            passage_grams,
            seeds.select("gram", target_col),
            ["gram"],
            spread_by=["passage"],
        )
        return joined.select("passage", target_col)

    seeds = rated.filter("is_seed")
    is_boilerplate = col("items") > matching.stock_items
    pairs = join_seeds(seeds.filter(~is_boilerplate), "segment")
    members, member_count = _find_boilerplate_segments(rated, segments, matching)
    if member_count:
        class_seeds = materialize(
            seeds.filter(is_boilerplate)
            .join(members, "segment")
            .select("gram", "class")
            .distinct()
        )
        class_hits = (
            join_seeds(class_seeds, "class")
            .distinct()
            .join(passages.select("passage", "words"), "passage")
        )
        pairs = pairs.union(
            class_candidate_pairs(class_hits, members, matching.needed_words)
        )
    return pairs.distinct()


def _can_reach_min_score(matching: MatchConfig) -> Column:
    """Check whether a pair could reach the minimum score if every item word in the passage were ideally positioned.

    This is an upper bound on the alignment score, so pairs that fail can skip alignment. That includes most pairs
    that share only boilerplate.
    """

    def make_state(running: Column, best: Column) -> Column:
        return struct(running.alias("run"), best.alias("best"))

    def update_state(acc: Column, gain: Column) -> Column:
        running = greatest(acc["run"] + gain, lit(0))
        return make_state(running, greatest(running, acc["best"]))

    penalty = max(MISMATCH_SCORE, GAP_SCORE)
    gains = transform(
        "item_words",
        lambda word: when(array_contains("words", word), MATCH_SCORE).otherwise(
            penalty
        ),
    )
    upper_bound = aggregate(gains, make_state(lit(0), lit(0)), update_state)["best"]
    return upper_bound >= MATCH_SCORE * matching.needed_words(F.size("item_words"))


def _alignments(pairs: DataFrame) -> DataFrame:
    def align_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), ALIGNMENT_BATCH_SIZE):
                chunk = batch[start : start + ALIGNMENT_BATCH_SIZE]
                items, passages = (
                    [row.values.to_numpy() for row in chunk[name]]
                    for name in ("item_words", "words")
                )
                scores, *span = align(items, passages)
                yield chunk["doc_id"], chunk["item_id"], list(
                    map(len, items)
                ), scores, *(span + chunk["first"].to_numpy())

    item_type = dict(pairs.dtypes)["item_id"]
    schema = f"doc_id bigint, item_id {item_type}, size int, points bigint, first_word bigint, last_word bigint"
    return map_batches(
        pairs.select("doc_id", "item_id", "first", "item_words", "words"),
        align_batches,
        schema,
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, item_id, score, first_word, last_word) for each test item (item_id, text) found in a document.

    The score is that of the best match and ranges from 0 to 1 (exact); ties go to the earliest match. A word is a run
    of letters and digits, ignoring case and typography, or a single Chinese or Japanese character. Word positions are
    zero-based. Null texts, empty texts and empty tables on either side produce no matches, and long texts are searched
    in full. Rows that share an id, including null, are treated as one document or item. Other columns are ignored.
    """
    segments, gram_count = _build_segments(items, matching)
    rated, seed_count = _classify_ngrams(docs, segments, gram_count, matching)
    passages = _find_candidate_passages(
        docs,
        matching,
        build_bloom_filter(rated.filter("is_seed").select("gram"), seed_count),
    )
    pairs = _pairs(passages, rated, segments, matching)
    candidates = lookup_join(
        pairs, segments.drop("grams", "pairs"), ["segment"], spread_by=["passage"]
    )
    match = struct(
        (col("points") / (MATCH_SCORE * col("size"))).alias("score"),
        "first_word",
        "last_word",
    )
    return (
        _alignments(
            candidates.join(passages, "passage").filter(_can_reach_min_score(matching))
        )
        .filter(col("points") >= MATCH_SCORE * matching.needed_words(col("size")))
        .groupBy("doc_id", "item_id")
        .agg(
            min_by(match, struct(-match["score"], "first_word", "last_word")).alias(
                "best"
            )
        )
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows whose text has a match according to :func:`find_contamination`, preserving all columns.

    Rows are keyed by a hash of id and text, so a clean row is kept even if a contaminated row has the same id or both
    ids are null. If there are too many contaminated keys to broadcast, a Bloom filter limits the shuffle to rows that
    may be contaminated.
    """
    keyed = docs.select(
        xxhash64("doc_id", "text").alias("key"), "text", struct("*").alias("row")
    )
    matches = find_contamination(
        keyed.selectExpr("key AS doc_id", "text"), items, matching
    )
    leaked_keys = materialize(matches.selectExpr("doc_id AS key").distinct())
    keyed = keyed.drop("text")

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(leaked_keys, "key", "left_anti")

    return (
        anti_join(keyed)
        if fits_broadcast(leaked_keys)
        else apply_with_bloom_prefilter(keyed, leaked_keys, ["key"], anti_join)
    ).select("row.*")

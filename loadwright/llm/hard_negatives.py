"""Mine hard negatives for contrastive training: rows with a different label that score high, but below a positive.

Positives and negatives both come from an exact top-k search within a score range, called a *window*. Each anchor
first searches its own shelf (a partition of index blocks), and the results raise the lower bounds of its windows.
Zone maps then prune the other blocks that cannot contain a result. Only the remaining blocks are shuffled, once each,
and cogrouped with the anchors that need them, so anchor-candidate pairs are never expanded into rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from loadwright.llm.batches import Batches, Columns, map_batches
from loadwright.llm.texts import sizes_to_bounds, run_indices, run_bounds
from loadwright.llm.vector_blocks import (
    BLOCK_ROWS,
    MAX_SCORE,
    ZONE_MAP_SCHEMA,
    BlockIndex,
    to_padded_matrix,
    build_index,
    repartition_round_robin,
    inner_products,
    quantize,
    score_bounds,
)
from loadwright.schema import as_schema
from loadwright.storage.scratch import materialize

ANCHOR_BATCH_SIZE = 256
# Maximum number of shelves whose zone maps one task holds in memory while selecting blocks.
BLOCKS_PER_GROUP = 32
# An anchor with the lower and upper score bound of each of its windows.
SEARCH_SCHEMA = (
    "row_no bigint, vec_id bigint, label bigint, vector array<bigint>, lows array<bigint>, highs array<bigint>, "
    "shelf int"
)
NEIGHBORS_SCHEMA = "found array<struct<window: int, score: bigint, found_id: bigint>>"
_NO_SCORE = -MAX_SCORE - 1


class _WindowBatch:
    """A batch of ``SEARCH_SCHEMA`` rows as NumPy arrays. ``owner`` maps each window to the index of its anchor."""

    def __init__(self, anchors: pa.RecordBatch, dimensions: int, same_label: bool):
        self.ids = anchors["vec_id"].to_numpy()
        self.labels = anchors["label"].to_numpy()
        self.vectors = to_padded_matrix(anchors["vector"], dimensions)
        self.same_label = same_label
        self.bounds = sizes_to_bounds(anchors["lows"].value_lengths().to_numpy())
        self.owner = run_indices(self.bounds)
        self.lows, self.highs = (
            np.array(anchors[name].flatten()) for name in ("lows", "highs")
        )

    def must_read(self, zone_maps: pa.RecordBatch) -> np.ndarray:
        """Return a (window, block) mask of the blocks that may contain a row with an eligible label and score."""
        ranges = (
            to_padded_matrix(zone_maps[name], self.vectors.shape[1])
            for name in ("least", "most")
        )
        min_scores, max_scores = score_bounds(self.vectors, *ranges)
        label_counts = zone_maps["label_set"].value_lengths().to_numpy()
        labels, label_idx = np.unique(self.labels, return_inverse=True)
        block_labels = zone_maps["label_set"].flatten().to_numpy()
        is_shared = np.isin(block_labels, labels)
        has_label = np.zeros((len(labels), len(zone_maps)), bool)
        has_label[
            np.searchsorted(labels, block_labels[is_shared]),
            run_indices(sizes_to_bounds(label_counts))[is_shared],
        ] = True
        is_eligible = (has_label if self.same_label else label_counts > has_label)[
            label_idx[self.owner]
        ]
        lower_bounds = np.maximum(min_scores[self.owner], self.lows[:, None])
        return is_eligible & (
            lower_bounds <= np.minimum(max_scores[self.owner], self.highs[:, None])
        )

    def scores(
        self, windows: np.ndarray, block: pa.RecordBatch, dtype: np.dtype
    ) -> np.ndarray:
        """Score a block's rows for the given windows, masking self-matches, ineligible labels and too-high scores."""
        ids, labels = (block[name].flatten().to_numpy() for name in ("ids", "labels"))
        vectors = np.frombuffer(block["vectors"][0].as_buffer(), dtype).reshape(
            len(ids), -1
        )
        anchors, anchor_idx = np.unique(self.owner[windows], return_inverse=True)
        scores = inner_products(self.vectors[anchors], vectors)
        is_ineligible = (self.labels[anchors, None] == labels) != self.same_label
        scores[is_ineligible | (self.ids[anchors, None] == ids)] = _NO_SCORE
        scores = scores[anchor_idx]
        scores[scores > self.highs[windows, None]] = _NO_SCORE
        return scores


def _cogroup_with_anchors(
    build_side: DataFrame,
    anchors: DataFrame,
    num_groups: int,
    func: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by ``place`` and call ``func`` with all of a group's ``build_side`` rows and each batch of its anchors.

    The build side of a group is buffered in memory, so its size must be bounded.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        current_group, buffered = None, []
        for batch in batches:
            sort_keys = batch["turn"].to_numpy()
            for run_start, run_end in pairwise(run_bounds(sort_keys)):
                group, is_anchor_side = divmod(sort_keys[run_start], 2)
                current_group, buffered = group, (
                    buffered if group == current_group else []
                )
                rows = pa.RecordBatch.from_struct_array(
                    batch["anchor" if is_anchor_side else "held"][run_start:run_end]
                )
                if not is_anchor_side:
                    buffered = [pa.concat_batches([*buffered, rows])]
                elif buffered:
                    for start in range(0, len(rows), ANCHOR_BATCH_SIZE):
                        yield from func(
                            buffered[0], rows[start : start + ANCHOR_BATCH_SIZE]
                        )

    def tag_side(df: DataFrame, name: str, order: int) -> DataFrame:
        packed = struct(*df.drop("place").columns).alias(name)
        return df.select("place", (2 * col("place") + order).alias("turn"), packed)

    combined = tag_side(build_side, "held", 0).unionByName(
        tag_side(anchors, "anchor", 1), allowMissingColumns=True
    )
    return map_batches(
        repartition_round_robin(combined, "place", num_groups).sortWithinPartitions(
            "turn"
        ),
        process_partition,
        schema,
    )


@dataclass(frozen=True)
class WindowSearch:
    """Finds the top ``count`` neighbors in each window of a ``SEARCH_SCHEMA`` row, with the same or another label."""

    index: BlockIndex
    count: int
    same_label: bool

    def choose_blocks(self, searches: DataFrame) -> DataFrame:
        """Return a search row for each other shelf an anchor must read, with a ``slots`` bitmask of blocks to scan."""
        dimensions = self.index.dimensions
        same_label = self.same_label
        columns = as_schema(SEARCH_SCHEMA).names
        parallelism = searches.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            ceil(self.index.shelves / BLOCKS_PER_GROUP),
            min(self.index.shelves, parallelism),
        )

        def prune_blocks(
            zone_maps: pa.RecordBatch, anchors: pa.RecordBatch
        ) -> Iterator[Columns]:
            windows = _WindowBatch(anchors, dimensions, same_label)
            zone_maps = zone_maps.sort_by("shelf")
            read_mask = np.logical_or.reduceat(
                windows.must_read(zone_maps), windows.bounds[:-1]
            )
            shelves, starts = np.unique(zone_maps["shelf"], return_index=True)
            slots = np.bitwise_or.reduceat(
                read_mask.astype(np.int64) << zone_maps["slot"].to_numpy(),
                starts,
                axis=1,
            )
            rows, cols = np.nonzero(
                (slots != 0) & (anchors["shelf"].to_numpy()[:, None] != shelves)
            )
            yield *anchors.take(rows).columns[:-1], shelves[cols], slots[rows, cols]

        zone_maps = self.index.blocks.select(
            *as_schema(ZONE_MAP_SCHEMA).names,
            (col("shelf") % num_groups).alias("place"),
        )
        replicated = searches.select(
            *columns, explode(sequence(lit(0), lit(num_groups - 1))).alias("place")
        )
        return _cogroup_with_anchors(
            zone_maps,
            replicated,
            num_groups,
            prune_blocks,
            f"{SEARCH_SCHEMA}, slots bigint",
        )

    def read_blocks(self, searches: DataFrame) -> DataFrame:
        """Scan the blocks in each search's ``slots`` and append the neighbors found (``NEIGHBORS_SCHEMA``).

        Once a window has ``count`` neighbors, its lower bound is raised to the lowest of their scores.
        """
        dimensions = self.index.dimensions
        dtype = self.index.stored_as
        k, same_label = self.count, self.same_label

        def scan_blocks(
            blocks: pa.RecordBatch, anchors: pa.RecordBatch
        ) -> Iterator[Columns]:
            windows = _WindowBatch(anchors, dimensions, same_label)
            top_k = np.zeros((3, 0), np.int64)
            slots = anchors["slots"].to_numpy()[windows.owner]
            for block in (blocks[i : i + 1] for i in range(len(blocks))):
                active = np.flatnonzero(
                    slots >> block["slot"][0].as_py() & windows.must_read(block)[:, 0]
                )
                scores = windows.scores(active, block, dtype)
                if scores.shape[1] > k:
                    windows.lows[active] = np.maximum(
                        windows.lows[active], np.partition(scores, -k)[:, -k]
                    )
                rows, cols = np.nonzero(scores >= windows.lows[active, None])
                top_k = np.hstack(
                    [
                        top_k,
                        [
                            active[rows],
                            scores[rows, cols],
                            block["ids"].flatten().take(cols),
                        ],
                    ]
                )
                top_k = top_k[:, np.lexsort([top_k[2], -top_k[1], top_k[0]])]
                ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
                windows.lows[top_k[0, ranks == k - 1]] = top_k[1, ranks == k - 1]
                top_k = top_k[:, ranks < k]
            window_idx = (top_k[0] - windows.bounds[windows.owner[top_k[0]]]).astype(
                np.int32
            )
            neighbors = pa.StructArray.from_arrays(
                [window_idx, *top_k[1:]], ["window", "score", "found_id"]
            )
            updated = {"lows": pa.ListArray.from_arrays(windows.bounds, windows.lows)}
            search_columns = (
                updated.get(name, anchors[name]) for name in anchors.schema.names[:-1]
            )
            yield *search_columns, pa.ListArray.from_arrays(
                np.searchsorted(top_k[0], windows.bounds), neighbors
            )

        required_slots = searches.groupBy("shelf").agg(bit_or("slots").alias("slots"))
        blocks = (
            self.index.blocks.join(required_slots, "shelf")
            .filter("getbit(slots, slot) = 1")
            .drop("slots")
        )
        build_side, anchors = (
            df.withColumn("place", col("shelf")) for df in (blocks, searches)
        )
        return _cogroup_with_anchors(
            build_side,
            anchors,
            self.index.shelves,
            scan_blocks,
            f"{SEARCH_SCHEMA}, {NEIGHBORS_SCHEMA}",
        )

    def best(self, searches: DataFrame) -> DataFrame:
        """Return row_no, window (0-based), rank (1-based), score and found_id. Ties go to the smaller id."""
        local_searches = searches.select(
            *as_schema(SEARCH_SCHEMA).names, lit(-1).cast("bigint").alias("slots")
        )
        local_results = materialize(self.read_blocks(local_searches))
        remote_results = self.read_blocks(
            materialize(self.choose_blocks(local_results))
        )
        by_score = Window.partitionBy("row_no", "window").orderBy(
            desc("score"), "found_id"
        )
        neighbors = local_results.union(remote_results).select(
            "row_no", inline("found")
        )
        return neighbors.withColumn("rank", row_number().over(by_score)).filter(
            col("rank") <= self.count
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return training triplets as (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors from :func:`quantize`, which also defines which rows are excluded. An
    anchor's positives are its top-scoring rows with the same integer label and a different vec_id. Each positive's
    negatives are the top-scoring rows with a different label whose score falls in the inclusive ``percent`` range of
    the positive's score.

    Scores are clamped to the bigint range, and ties go to the smaller vec_id. Duplicate rows count separately, both as
    anchors and as candidates. Other columns are ignored, and an empty input produces no rows.

    :param is_anchor: a SQL predicate on the columns of ``embeddings`` that selects the anchors.
    """
    input_df = embeddings.selectExpr(
        "bigint(vec_id)", "bigint(label)", "embedding", f"({is_anchor}) AS is_anchor"
    )
    index = build_index(quantize(input_df, scale), block_rows)
    anchors = index.rows.filter("is_anchor")
    full_range = {"lows": lit([-MAX_SCORE]), "highs": lit([MAX_SCORE])}
    positive_matches = WindowSearch(index, positives, same_label=True).best(
        anchors.withColumns(full_range)
    )
    positive_list = sort_array(collect_list(struct("rank", "found_id", "score"))).alias(
        "positives"
    )
    with_positives = materialize(
        anchors.join(positive_matches.groupBy("row_no").agg(positive_list), "row_no")
    )
    window_bounds = {
        name: expr(
            f"transform(positives.score, score -> bigint({round_fn}(score * {pct}BD / 100)))"
        )
        for name, round_fn, pct in zip(("lows", "highs"), ("ceil", "floor"), percent)
    }
    negative_matches = WindowSearch(index, negatives, same_label=False).best(
        with_positives.withColumns(window_bounds)
    )
    return negative_matches.join(with_positives, "row_no").selectExpr(
        "vec_id AS anchor_id",
        "positives[window].found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )

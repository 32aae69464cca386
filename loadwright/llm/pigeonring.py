"""Cluster 64-bit fingerprints by Hamming distance (Qin and Xiao, "Pigeonring", VLDB 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits. This property is
used twice. First, the budgets allow only a few positions for a chain's first matching segments, and each combination
becomes a bucketing key. Second, candidate pairs within a bucket are filtered along their chain, and only those within
every budget get the full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadwright.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from loadwright.llm.components import (
    find_connected_components,
    union_components,
    with_roots,
)
from loadwright.llm.texts import run_bounds
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize, materialize_with_metric

HASH_BITS = 64
# Maximum average number of unrelated fingerprints per bucket before longer keys are used.
EXPECTED_RANDOM_NEIGHBOURS = 16
KEY_SEGMENT_COUNTS = (2, 3, 4)


@dataclass(frozen=True)
class Ring:
    distance: int
    segments: int

    @classmethod
    def sized_for(cls, distance: int, num_fingerprints: int) -> "Ring":
        """Choose the segment count. More segments give longer keys and smaller buckets, but more keys per fingerprint."""
        for key_segments in KEY_SEGMENT_COUNTS:
            if num_fingerprints <= EXPECTED_RANDOM_NEIGHBOURS * 2 ** (
                HASH_BITS * key_segments / (distance + key_segments)
            ):
                break
        return cls(distance, distance + key_segments)

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> int:
        """Return the bitmask of the segments at the given offsets from segment ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(HASH_BITS)
            if bit * self.segments // HASH_BITS in segment_ids
        )

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield (start, mask) for every placement of a chain's first matching segments that satisfies the budgets.

        At least ``segments - distance`` segments match, and each mismatch consumes at least one bit of the budget.
        """
        for match_offsets in combinations(
            range(self.segments), self.segments - self.distance
        ):
            if all(
                offset - prior_matches <= self.budget(offset)
                for prior_matches, offset in enumerate(match_offsets)
            ):
                yield from (
                    (start, self.mask(start, match_offsets))
                    for start in range(self.segments)
                )

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks indexed by start segment, budget) for each chain length from 2 to ``segments - 1``."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in starts], np.uint64
                ),
                self.budget(length),
            )
            for length in range(2, self.segments)
        ]


def _spanning_edges(entries: DataFrame, ring: Ring) -> DataFrame:
    """Compare the entries within each cell and emit an edge from each to the smallest one in its local component.

    This produces fewer edges than entries, regardless of how many pairs match.
    """
    chains = ring.chains()

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "cell"):
            fingerprints = batch["fingerprint"].to_numpy()
            starts = batch["start"].to_numpy()
            cell_bounds = run_bounds(batch["cell"].to_numpy())
            ends = np.repeat(cell_bounds[1:], np.diff(cell_bounds))
            roots = np.arange(len(batch))
            rows = np.arange(len(batch))
            for offset in count(1):
                if not len(rows := rows[rows + offset < ends[rows]]):
                    break
                candidates = rows[roots[rows] != roots[rows + offset]]
                diff_bits = (
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                ).view(np.uint64)
                for masks, budget in chains:
                    within_budget = (
                        np.bitwise_count(diff_bits & masks[starts[candidates]])
                        <= budget
                    )
                    candidates = candidates[within_budget]
                    diff_bits = diff_bits[within_budget]
                matches = candidates[np.bitwise_count(diff_bits) <= ring.distance]
                roots = union_components(roots, matches, matches + offset)
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            yield fingerprints[non_roots], fingerprints[roots[non_roots]]

    cells = entries.select("cell", "start", "fingerprint").repartition("cell")
    return map_batches(
        cells.sortWithinPartitions("cell", "fingerprint"),
        find_edges,
        "one bigint, other bigint",
    )


def _sub_bucket_id(num_parts: Column) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), num_parts)


def _unresolved_cells(
    skewed_entries: DataFrame, part_size: int
) -> tuple[DataFrame, int]:
    """Return cells covering the pairs in skewed buckets that could still add an edge, and the number of such buckets.

    Skew is usually caused by a single cluster of near-duplicates, whose members need no further comparison. Only
    entries outside a bucket's largest component are compared with every sub-bucket.
    """
    component_sizes = skewed_entries.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("main_root"),
        ceil(F.max("count") / part_size).alias("main_parts"),
        ceil((F.sum("count") - F.max("count")) / part_size).alias("stray_parts"),
    )
    unresolved_buckets, num_unresolved = materialize_with_metric(
        bucket_stats.filter("stray_parts > 0"), F.count("*")
    )
    is_main = col("root") == col("main_root")
    main_parts = col("main_parts")
    other_parts = col("stray_parts")
    cells = (
        lookup_join(
            skewed_entries, unresolved_buckets, ["bucket"], spread_by=["fingerprint"]
        )
        .withColumn(
            "own",
            when(is_main, other_parts + _sub_bucket_id(main_parts)).otherwise(
                _sub_bucket_id(other_parts)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), other_parts - 1 + when(is_main, 0).otherwise(main_parts)
                )
            ),
        )
        .withColumn(
            "cell",
            xxhash64("bucket", least("own", "partner"), greatest("own", "partner")),
        )
    )
    return cells, num_unresolved


def hamming_components(
    fingerprints: DataFrame, ring: Ring, part_size: int = 1024
) -> DataFrame:
    """Return (node, root) for each fingerprint connected to a smaller one. The input must be materialized and distinct.

    Buckets with more than ``part_size`` fingerprints are first searched in sub-buckets. A second pass compares pairs
    across sub-buckets, skipping those already known to be connected.
    """
    keys = [
        expr(
            f"struct({start} AS start, xxhash64({key_index}, fingerprint & {np.uint64(mask).view(int)}L) AS bucket)"
        )
        for key_index, (start, mask) in enumerate(ring.keys())
    ]
    entries = fingerprints.select("fingerprint", inline(array(*keys)))
    part_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / part_size).alias("parts")
    )
    skewed_buckets, num_skewed = materialize_with_metric(
        part_counts.filter("parts > 1"), F.count("*")
    )
    entries = lookup_join(
        entries, skewed_buckets, ["bucket"], "left", ["fingerprint"]
    ).fillna({"parts": 1})
    salted_entries = entries.withColumn(
        "cell", xxhash64("bucket", _sub_bucket_id(col("parts")))
    )
    roots = find_connected_components(_spanning_edges(salted_entries, ring))
    if not num_skewed:
        return roots
    skewed_entries = materialize(
        with_roots(entries.filter("parts > 1"), roots, "fingerprint", "root")
    )
    cells, num_unresolved = _unresolved_cells(skewed_entries, part_size)
    return (
        find_connected_components(_spanning_edges(cells, ring).union(roots))
        if num_unresolved
        else roots
    )

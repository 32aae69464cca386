"""Distributed list ranking by contraction, for lists too large for one machine (based on Reid-Miller, SPAA 1994).

Elements are partitioned into blocks of bounded size, and consecutive elements within a block are contracted into
runs. The runs become the elements of the next, shorter list. An element's block is chosen by the lower of the hashes
of its own id and its successor's id, so about a third of all links fall within a block in each round, and the total
shuffle volume is linear in the row count. Each round is materialized, so losing an executor reruns only its tasks.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, least, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from loadwright.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from loadwright.schema import as_schema
from loadwright.storage.scratch import materialize, materialize_with_metric

BLOCK_ELEMENTS = 1 << 18


def _rank_local_runs(
    elements_df: DataFrame, block_key: Column, weight_cols: Sequence[str]
) -> DataFrame:
    """Add each element's run ``head``, an ``is_tail`` flag, and each weight's exclusive prefix sum within the run."""

    def contract_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "block"):
            successors = (
                pc.index_in(batch["next"], batch["id"]).fill_null(-1).to_numpy()
            )
            linked_rows = np.flatnonzero(successors >= 0)
            weights = np.column_stack([batch[name].to_numpy() for name in weight_cols])
            predecessors = np.arange(len(batch))
            prefix_sums = np.zeros_like(weights)
            (
                predecessors[successors[linked_rows]],
                prefix_sums[successors[linked_rows]],
            ) = (linked_rows, weights[linked_rows])
            for _ in range(len(batch).bit_length()):
                prefix_sums = prefix_sums + prefix_sums[predecessors]
                predecessors = predecessors[predecessors]
            if np.isin(predecessors, successors).any():
                raise ValueError("the links form a cycle")
            yield *batch.columns[:-1], batch["id"].take(
                predecessors
            ), successors < 0, *prefix_sums.T

    prefix_sum_ddl = ", ".join(f"{name}_before bigint" for name in weight_cols)
    added_schema = as_schema(
        f"head {dict(elements_df.dtypes)['id']}, is_tail boolean, {prefix_sum_ddl}"
    )
    partitioned_df = (
        elements_df.withColumn("block", block_key)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    return map_batches(
        partitioned_df,
        contract_blocks,
        StructType([*elements_df.schema.toNullable(), *added_schema]),
    )


def rank_lists(
    elements_df: DataFrame,
    weight_cols: Sequence[str],
    initial_block_key: Column,
    block_size: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Add ``<weight>_before`` for each bigint weight column: its exclusive prefix sum along the linked list.

    Each element has a unique ``id`` and a ``next`` column with its successor's id, which is null at the end of a
    list. A constant weight of 1 gives the element's rank.

    :param initial_block_key: bigint partition key for the first round. Each value must be shared by a bounded number
        of elements, ideally adjacent ones.
    """
    rounds = []
    block_key = initial_block_key
    input_cols = elements_df.columns
    remaining_counts = expr(
        "struct(count_if(is_tail), count_if(is_tail AND next IS NOT NULL))"
    )
    while True:
        runs_df, (run_count, link_count) = materialize_with_metric(
            _rank_local_runs(elements_df, block_key, weight_cols), remaining_counts
        )
        rounds.append(runs_df)
        if not link_count:
            break
        run_totals = (f"{name}_before + {name} AS {name}" for name in weight_cols)
        elements_df = runs_df.filter("is_tail").selectExpr(
            "head AS id", "next", *run_totals
        )
        endpoint_hashes = (
            xxhash64(lit(len(rounds)), endpoint)
            for endpoint in ("id", coalesce("next", "id"))
        )
        block_key = pmod(least(*endpoint_hashes), lit(ceil(run_count / block_size)))
    ranked_df = rounds.pop()
    while rounds:
        run_offsets_df = ranked_df.selectExpr(
            "id AS head", *(f"{name}_before AS {name}_earlier" for name in weight_cols)
        )
        prefix_sum_cols = {
            f"{name}_before": expr(f"{name}_before + {name}_earlier")
            for name in weight_cols
        }
        ranked_df = (
            rounds.pop().join(run_offsets_df, "head").withColumns(prefix_sum_cols)
        )
        if rounds:
            ranked_df = materialize(ranked_df.select("id", *prefix_sum_cols))
    return ranked_df.select(*input_cols, *(f"{name}_before" for name in weight_cols))

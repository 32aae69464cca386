import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from loadwright.llm.sharding import (
    Permutation,
    assign_shards,
    row_no_for_slot,
    write_shards,
)
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize("size", [1, 2, 3, 7, 17, 64, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=5)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "position", permutation.forward(col("id"))
    )
    ids, positions, restored_ids = zip(
        *permuted_df.withColumn("back", permutation.backward(col("position"))).collect()
    )
    assert tuple(sorted(positions)) == restored_ids == ids


def test_large_permutation_maps_consecutive_ids_to_uniform_uncorrelated_positions(
    spark,
):
    size = 10**13 + 37
    seed0_position, seed1_position = (
        Permutation(size, seed).forward(col("id")) for seed in (0, 1)
    )
    samples = np.array(
        spark.range(size - 4000, size)
        .select("id", seed0_position, seed1_position)
        .collect()
    ).T
    assert (
        np.abs(np.corrcoef([*samples[:, 1:], samples[1, :-1]]) - np.eye(4)).max() < 0.06
    )
    assert np.histogram(samples[1], 4, (0, size))[0] == pytest.approx(
        [1000] * 4, abs=100
    )


def test_shards_are_balanced_contiguous_deterministic_and_written_in_order(
    spark, tmp_path, large_scale
):
    docs_df = make_documents_df(
        spark, ["copy"] * 100 + [f"text {i}" for i in range(103)]
    )
    sharded_df = assign_shards(docs_df, 8, seed=3)
    rows = sharded_df.withColumn(
        "found", row_no_for_slot(col("shard"), col("slot"), 8, 203, seed=3)
    ).collect()
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(203))
    assert all(row.doc_id == row.row_no == row.found for row in rows)
    assert sorted(assign_shards(docs_df.repartition(5), 8, seed=3).collect()) == sorted(
        sharded_df.collect()
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(26))


def test_identical_rows_are_numbered_across_multiple_tasks(spark, large_scale):
    duplicates_df = spark.range(4000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'copy' AS text"
    )
    sharded_df = assign_shards(duplicates_df, 8)
    assert sorted(8 * row.slot + row.shard for row in sharded_df.collect()) == list(
        range(4000)
    )
    assert max(pq.read_table(file).num_rows for file in sharded_df.inputFiles()) <= 1000


def test_assign_shards_handles_edge_case_rows_and_empty_input(awkward, empty):
    rows = assign_shards(awkward, 4).collect()
    assert sorted(4 * row.slot + row.shard for row in rows) == list(
        range(awkward.count())
    )
    assert {
        (row.key, row.position, row["_range"], row["odd. name"]) for row in rows
    } == {("mine",) * 4}
    assert {row.row_no for row in rows if row.doc_id is None} == {0, 1}
    assert assign_shards(empty, 4).collect() == []


@pytest.mark.parametrize(
    ("size", "height", "width"), [(5, 3, 2), (101, 11, 10), (1000, 32, 32)]
)
def test_permutation_matches_reference_feistel_cycle_walk(spark, size, height, width):
    def apply_feistel(index):
        for round_no in range(1, 9):
            (left, right), round_hash = divmod(index, width), 42
            for value, n_bytes in ((5, 8), (round_no, 4), (right, 8)):
                round_hash = xxh64_intdigest(
                    value.to_bytes(n_bytes, "little"), round_hash
                )
            index = (
                right * height + (left + round_hash - (round_hash >> 63 << 64)) % height
            )
        return index

    def cycle_walk(index):
        return index if (index := apply_feistel(index)) < size else cycle_walk(index)

    positions_df = spark.range(size).select(
        Permutation(size, seed=5).forward(col("id"))
    )
    assert [position for (position,) in positions_df.collect()] == list(
        map(cycle_walk, range(size))
    )

"""Test hard-negative mining against brute force, along with its Hilbert curve and score bounds."""

from itertools import product
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, lit, size

from loadwright.llm.hard_negatives import WindowSearch, mine_hard_negatives
from loadwright.llm.jobs import training_triplets
from loadwright.llm.vector_blocks import (
    MAX_SCORE,
    build_index,
    hilbert_keys,
    inner_products,
    quantize,
    score_bounds,
)
from tests.helpers import assert_rows_equal, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label bigint"


def brute_force_negatives(rows, anchor_stride):
    def is_valid(vec_id, embedding, label):
        return None not in (vec_id, embedding, label) and all(
            x is not None and isfinite(x) for x in embedding
        )

    points = [
        (row[0], [floor(256 * x) for x in row[1]], row[2])
        for row in rows
        if is_valid(*row)
    ]
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % anchor_stride == 0
    ):
        scores = (
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in points
        )
        candidates = sorted(
            (row for row in scores if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, positive_id, _ in [
            row for row in candidates if row[2] == anchor_label
        ][:5]:
            negatives = [
                row
                for row in candidates
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            for rank, (neg_score, negative_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score


def make_clustered_embeddings(count, dimensions, spread):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return [
        (vec_id, rng.normal(centroids[vec_id % 12], spread).tolist(), vec_id % 12)
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_are_attained_at_bounding_box_corners():
    rng = np.random.default_rng(8)
    vectors, (zone_min, zone_max) = rng.integers(-9, 9, (20, 4)), np.sort(
        rng.integers(-9, 9, (2, 4)), axis=0
    )
    scores = vectors @ np.transpose(list(product(*zip(zone_min, zone_max))))
    lower_bounds, upper_bounds = score_bounds(vectors, zone_min[None], zone_max[None])
    assert (lower_bounds[:, 0] == scores.min(axis=1)).all() and (
        upper_bounds[:, 0] == scores.max(axis=1)
    ).all()


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    ("dimensions", "spread", "block_rows"), [(3, 0.1, 2), (16, 0.5, 40)]
)
def test_matches_brute_force_with_small_blocks_and_skewed_data(
    spark, dimensions, spread, block_rows
):
    rows = make_clustered_embeddings(1000, dimensions, spread)
    rows += [(vec_id, rows[5][1], vec_id % 3) for vec_id in range(1000, 1500)]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "vec_id % 5 = 0",
        block_rows=block_rows,
    )
    assert_rows_equal(triplets_df, brute_force_negatives(rows, 5))


def test_zone_maps_prune_most_blocks_of_clustered_vectors(spark):
    index = build_index(
        quantize(
            spark.createDataFrame(
                make_clustered_embeddings(6000, 4, 0.05), EMBEDDINGS_SCHEMA
            ),
            256,
        ),
        20,
    )
    score_window = {"lows": expr("array(50000L)"), "highs": expr("array(52000L)")}
    queries_df = index.rows.filter("vec_id < 60").withColumns(score_window)
    candidate_blocks_df = WindowSearch(index, 10, same_label=False).choose_blocks(
        queries_df
    )
    assert index.blocks.select(F.count("*"), F.sum(size("ids"))).first()[:] == (
        300,
        6000,
    )
    assert (
        0
        < candidate_blocks_df.agg(F.sum(bit_count("slots"))).first()[0]
        < 0.25 * 60 * 300
    )


def test_handles_edge_case_rows_window_boundaries_and_conflicting_columns(spark):
    def dequantize(*components):
        return [component / 256 for component in components]

    rows = [
        (0, dequantize(10, 0), 1),
        (1, dequantize(10, 0), 1),
        (1, dequantize(10, 0), 1),
        (2, dequantize(-1), 1),
        (3, [], 1),
    ]
    rows += [(10 + i, dequantize(i, 5), 2) for i in range(11)] + [
        (100, dequantize(1, 1, 1), 9),
        (-100, dequantize(7.5), 2),
    ]
    rows += [
        (200, None, 1),
        (300, [1.0, None], 1),
        (400, [nan, 1.0], 2),
        (31, [inf, 0.0], 2),
        (500, [1.0], None),
    ]
    rows += [
        (600, dequantize(2**31 - 1, 3), 5),
        (61, dequantize(2**31 - 3), 5),
        (62, dequantize(2**30 + 1), 6),
    ]
    rows += [(None, dequantize(5, 0), 2)]
    overflow_rows = [(700, [1e30, 1.0], 1)]
    conflicting_columns = dict.fromkeys(
        ["vector", "row_no", "shelf", "place", "rank", "is_anchor"], lit("mine")
    )
    embeddings_df = spark.createDataFrame(
        rows + overflow_rows, EMBEDDINGS_SCHEMA
    ).withColumns(conflicting_columns)
    expected = list(brute_force_negatives(rows, 100))
    assert {(0, 1, 1, 19, 100, 90), (0, 1, 8, 13, 100, 30), (0, 3, 1, 10, 0, 0)} <= set(
        expected
    )
    assert_rows_equal(
        mine_hard_negatives(embeddings_df, "vec_id % 100 = 0", block_rows=3), expected
    )


def test_large_magnitude_vectors_are_scored_exactly(spark):
    rows = make_clustered_embeddings(300, 4, 0.3)
    rows += [
        (401 + i, [scale * x for x in rows[0][1]], i % 2)
        for i, scale in enumerate([9e12, 5e12, 3e9, 2e9])
    ]
    expected = list(brute_force_negatives(rows, 100))
    assert {(0, 401, 1, 402), (0, 403, 1, 404)} <= {row[:4] for row in expected}
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        mine_hard_negatives(embeddings_df, "vec_id % 100 = 0", block_rows=9), expected
    )


def test_inner_products_are_exact_or_clamped_to_bigint_range():
    rng = np.random.default_rng(9)
    left, right = (
        rng.integers(-MAX_SCORE, MAX_SCORE, (2, 63, 5)) >> np.arange(63)[:, None]
    )
    expected = np.clip(
        left.astype(object) @ right.T.astype(object), -MAX_SCORE, MAX_SCORE
    )
    assert inner_products(left, right).tolist() == expected.tolist()


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA), "true"
        ).collect()
        == []
    )


def test_training_triplets_job_matches_brute_force(spark, data_dir):
    triplets_df = training_triplets(spark, data_dir)
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert_rows_equal(
        triplets_df,
        brute_force_negatives(
            [tuple(row.values()) for row in read_table_rows(data_dir, "embeddings")],
            100,
        ),
    )

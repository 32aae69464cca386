"""Tests for row numbering, joins and graph traversal on data with skewed keys."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit, raise_error, spark_partition_id

from loadwright.operators.graphs import (
    transitive_closure,
    explode_assemblies,
    shortest_hop_counts,
    find_roots,
)
from loadwright.operators.joins import lookup_join
from loadwright.operators.mutations import delete_by_key, find_existing_keys
from loadwright.operators.numbering import number_rows
from loadwright.storage.scratch import materialize
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 97 END AS key"
    )


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_sequential_count(skewed, within):
    counts, expected = Counter(), []
    for row in reversed(skewed.collect()):
        group = row.key if within else "all"
        counts[group] += 1
        expected.append((*row, counts[group]))
    numbered_df = number_rows(skewed, [desc("id")], "number", within)
    assert_rows_equal(numbered_df, expected)
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert number_rows(skewed.filter("id < 0"), ["id"], "number", within).isEmpty()


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["int", "double", "string"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, key_type):
    lookup_df = spark.range(60).selectExpr(
        f"{key_type}(id DIV 2) AS key", "id AS detail"
    )
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.usefixtures("large_scale")
def test_salted_join_splits_hot_key_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_size(skewed.join(counts_df, "key")) >= 1000
    assert max_partition_size(lookup_join(skewed, counts_df, ["key"])) < 600
    assert "_salt" in get_physical_plan(
        lookup_join(skewed, counts_df.selectExpr("string(key) AS key"), ["key"])
    )


@pytest.mark.usefixtures("large_scale")
def test_salting_preserves_column_pruning(skewed):
    materialized_df = materialize(skewed.withColumn("payload", lit("wide")))
    joined_df = lookup_join(
        materialized_df, skewed.select("key").distinct(), ["key"], "left_semi"
    ).select("key")
    assert "_salt" in get_physical_plan(joined_df) and re.findall(
        "ReadSchema: (.*)", get_physical_plan(joined_df)
    ) == ["struct<key:bigint>"]


@pytest.mark.usefixtures("large_scale")
def test_unique_key_delete_and_key_lookup_do_not_trigger_count_job(skewed):
    unreadable_df = skewed.filter(raise_error("a job was run").isNull())
    delete_by_key(unreadable_df, skewed, ["id"], unique=True)
    find_existing_keys(unreadable_df, skewed, ["key"])


@pytest.mark.usefixtures("large_scale")
def test_shared_subassembly_is_distributed_across_partitions(spark):
    links_df = spark.range(605).selectExpr(
        "id AS link_id",
        "if(id < 600, id, 1000) AS assembly_id",
        "if(id < 600, 1000, 1000 + id) AS component_id",
        "1 AS quantity",
        "TIMESTAMP_NTZ '2020-01-01' AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )
    exploded_df = explode_assemblies(links_df, datetime(2024, 1, 1))
    assert exploded_df.count() == 3600 and max_partition_size(exploded_df) < 1200


def reference_hop_counts(edges, start):
    successors = defaultdict(set)
    hops = {start: 0}
    frontier = [start]
    for node, successor in edges:
        successors[node].add(successor)
    for node in frontier:
        for successor in successors[node] - hops.keys():
            hops[successor] = hops[node] + 1
            frontier.append(successor)
    return hops


def test_graph_traversals_match_reference_bfs_on_chains_cycles_and_hubs(spark):
    rng = random.Random(4)
    edges = [(node, (node + 1) % 9) for node in range(9)] + [(5, 5), (8, 20), (8, 20)]
    edges += [
        (rng.choice([20, rng.randrange(20, 40)]), rng.randrange(20, 40))
        for _ in range(40)
    ]
    edges_df = spark.createDataFrame(edges, "node int, successor int")
    reachable = [
        (start, *node_hops)
        for start in range(40)
        for node_hops in reference_hop_counts(edges, start).items()
    ]
    starts_df = spark.createDataFrame([(0,), (20,), (15,)], "start int")
    assert_rows_equal(
        shortest_hop_counts(starts_df, edges_df),
        [row for row in reachable if row[0] in (0, 20, 15)],
    )
    assert_rows_equal(
        transitive_closure(edges_df), [row for row in reachable if row[2] > 0]
    )


def test_find_roots_handles_long_chain_and_wide_tree(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 140)
    ]
    expected = [
        (node, parent, 0, node) if node < 100 else (node, 100, 100, 1)
        for node, parent in parents
    ]
    assert_rows_equal(
        find_roots(spark.createDataFrame(parents, "node int, parent int")), expected
    )

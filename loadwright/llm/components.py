"""Connected components for in-memory arrays and distributed DataFrames."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from loadwright.operators.graphs import find_roots
from loadwright.operators.joins import lookup_join
from loadwright.storage.scratch import materialize_with_metric


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges (left, right) to a union-find array mapping each node to the smallest node in its component."""
    while (roots[left] != roots[right]).any():
        low, high = np.sort((roots[left], roots[right]), axis=0)
        np.minimum.at(roots, high, low)
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter("one <> other").selectExpr(
        "greatest(one, other) AS one", "least(one, other) AS other"
    )
    return materialize_with_metric(normalized.distinct(), count("*"))


def with_roots(
    df: DataFrame, roots_df: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Set ``root_col`` to the root of ``node_col``, defaulting to the node itself if it is not in ``roots_df``."""
    joined_df = lookup_join(
        df,
        roots_df.select("node", "root").toDF(node_col, "_root"),
        [node_col],
        "left",
        df.columns,
    )
    return joined_df.withColumn(root_col, coalesce("_root", node_col)).drop("_root")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (one, other), return (node, root) for every node except the smallest in each component.

    Each iteration hooks nodes to their smallest neighbour, contracts the resulting trees to their roots, and keeps
    the edges between trees for the next iteration. Every tree merges with another within two iterations, so the
    iteration count is logarithmic. Neighbours are only aggregated, never collected into a list, and every iteration
    is materialized.
    """
    edges, num_edges = _materialize_edges(edges)
    forests = []
    while num_edges:
        parents_df = edges.groupBy(col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        forests.append(forest := find_roots(parents_df).select("node", "root"))
        edges, num_edges = _materialize_edges(
            with_roots(
                with_roots(edges, forest, "one", "one"), forest, "other", "other"
            )
        )
    if len(forests) < 2:
        return forests[0] if forests else edges.toDF("node", "root")
    return find_roots(reduce(DataFrame.union, forests).toDF("node", "parent")).select(
        "node", "root"
    )

"""Graph traversal to any depth. Each pass is materialized to truncate the lineage and survive executor loss."""

from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit

from loadwright.functions.times import timestamp_literal
from loadwright.operators.joins import lookup_join
from loadwright.sizing import fits_broadcast
from loadwright.storage.scratch import materialize, materialize_with_metric


def shortest_hop_counts(
    start_nodes: DataFrame, edges: DataFrame, hops_per_pass: int = 4
) -> DataFrame:
    """Run a breadth-first search from every start node and return (start, node, hops), including 0-hop self pairs.

    ``start_nodes`` has a start column of distinct values, and ``edges`` has node and successor. Both are read in
    every pass, so they should be materialized. Only unvisited nodes are expanded, so the search terminates on
    cycles. If the edges are too large to broadcast, each pass makes one hop and hub nodes are salted by start.
    """
    hops_per_pass = hops_per_pass if fits_broadcast(edges) else 1
    frontier = start_nodes.selectExpr("start", "start AS node")
    visited = frontier.withColumn("hops", lit(0))
    for hop_offset in count(0, hops_per_pass):
        levels = []
        for step in range(1, hops_per_pass + 1):
            expanded = lookup_join(frontier, edges, ["node"], spread_by=["start"])
            frontier = expanded.selectExpr("start", "successor AS node").distinct()
            levels.append(frontier.withColumn("hops", lit(step)))
        new_paths, max_hops = _next_frontier(reduce(DataFrame.union, levels), visited)
        visited = visited.union(new_paths.withColumn("hops", col("hops") + hop_offset))
        if max_hops != hops_per_pass:
            return visited
        frontier = new_paths.filter(col("hops") == hops_per_pass)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (start, node, hops) for every pair of distinct nodes where node is reachable from start.

    Each pass extends the longest known shortest paths by all known paths, doubling the search depth.
    """
    direct_paths = edges.filter("node <> successor").selectExpr(
        "node AS start", "successor AS node", "1 AS hops"
    )
    closure = new_paths = materialize(direct_paths.distinct())
    search_depth = max_hops = 1
    while max_hops == search_depth:
        frontier = new_paths.filter(col("hops") == search_depth)
        extended = lookup_join(
            frontier,
            closure.toDF("node", "beyond", "more"),
            ["node"],
            spread_by=["start"],
        )
        paths = extended.selectExpr(
            "start", "beyond AS node", "hops + more AS hops"
        ).filter("start <> node")
        new_paths, max_hops = _next_frontier(paths, closure)
        closure = closure.union(new_paths)
        search_depth = 2 * search_depth
    return closure


def _next_frontier(
    paths: DataFrame, visited: DataFrame
) -> tuple[DataFrame, int | None]:
    """Materialize the shortest paths to unvisited nodes and return them with their maximum hop count."""
    shortest_paths = paths.groupBy("start", "node").agg(F.min("hops").alias("hops"))
    return materialize_with_metric(
        shortest_paths.join(visited, ["start", "node"], "left_anti"), F.max("hops")
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Add root and depth to the (node, parent) rows of a forest.

    Uses pointer jumping, so the number of passes is logarithmic in the depth.
    """
    pointers = materialize(
        parents.selectExpr("node", "parent", "parent AS root", "1 AS depth")
    )
    changed = True
    while changed:
        ancestors = pointers.selectExpr(
            "node AS root", "root AS higher", "depth AS rise"
        )
        # Broadcast joins need no shuffle, so do several jumps per pass when the ancestors can be broadcast.
        for _ in range(3 if fits_broadcast(ancestors) else 1):
            pointers = lookup_join(
                pointers, ancestors, ["root"], "left", spread_by=["node"]
            ).selectExpr(
                "node",
                "parent",
                "coalesce(higher, root) AS root",
                "depth + coalesce(rise, 0) AS depth",
                "rise IS NOT NULL AS moved",
            )
        pointers, changed = materialize_with_metric(pointers, bool_or("moved"))
    return pointers.drop("moved")


def explode_assemblies(links: DataFrame, as_of_date: datetime) -> DataFrame:
    """Explode every product's bill of materials as of a date.

    A product is an assembly that is not a component of any assembly. Each reachable (assembly, component) pair
    appears once per product, with the pair's own quantity and its minimum depth.
    """
    as_of = timestamp_literal(as_of_date)
    is_effective = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )
    pairs = materialize(
        links.filter(isnotnull("assembly_id") & is_effective)
        .select("link_id", "assembly_id", "component_id", "quantity")
        .distinct()
        .groupBy("assembly_id", "component_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    assemblies = pairs.selectExpr("assembly_id AS start").distinct()
    products = materialize(
        assemblies.join(
            pairs.selectExpr("component_id AS start").distinct(), "start", "anti"
        )
    )
    # Leaf parts have no outgoing edges, so search only the sub-assemblies and join the parts back at the end.
    edges = pairs.selectExpr("assembly_id AS node", "component_id AS successor")
    subassembly_edges = materialize(
        lookup_join(edges, assemblies.toDF("successor"), ["successor"], "left_semi")
    )
    reachable = shortest_hop_counts(products, subassembly_edges).selectExpr(
        "start AS product_id", "node AS assembly_id", "hops + 1 AS depth"
    )
    return lookup_join(
        reachable, pairs, ["assembly_id"], spread_by=["product_id"]
    ).select("product_id", "assembly_id", "component_id", "quantity", "depth")

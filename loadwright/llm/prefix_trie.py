"""Build a prefix trie of conversation turns and measure the tokens saved by computing each shared prefix once.

Subtree aggregates use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry arc and an exit
arc, and each arc's successor depends only on the node's parent, first child and next sibling. After list ranking, a
subtree is the range between two arcs, and its totals are differences of prefix sums. The number of steps is therefore
independent of the depth, and no task holds an entire long conversation or all children of a node.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    lead,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from loadwright.llm.batches import Batches, map_batches
from loadwright.llm.list_ranking import BLOCK_ELEMENTS, rank_lists
from loadwright.operators.joins import lookup_join
from loadwright.operators.numbering import number_rows
from loadwright.storage.scratch import materialize

NODE_KEY = ["conv_id", "depth"]
# Long conversations are scanned in chunks, and a node's children are linked within hash buckets.
TURNS_PER_CHUNK = 512
SIBLING_BUCKETS = 1 << 16
LOCALITY_ID_BITS = 6
CHUNK_ID_BITS = 12
_HASH_COLUMNS = ("lane_0", "lane_1")


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by their smallest member conv_id and their depth.

    ``nodes`` has conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens, the digest and
    n_tokens of the node's turn, and enter and exit: the Euler tour positions of its arcs, which enclose those
    of all its descendants. ``ends`` maps every conversation (member_id) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256))
    return conversations.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def number_turns(conversations: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) to materialized rows of conv_id, depth (1-based), digest and n_tokens (words).

    Null turns sort first, and ties are broken by role and text; text is sorted only for tied turns. A null role or
    text is treated as empty, long texts are not truncated, and a duplicate row counts as an additional turn. Rows
    with a null conv_id are dropped, and other columns are ignored.
    """
    turns = (
        _normalize_turns(conversations)
        .filter(isnotnull("conv_id"))
        .withColumn("slot", struct("conv_id", "turn"))
    )
    ties = materialize(turns.groupBy("slot").count().filter("count > 1"))
    word_initials = regexp_replace("text", r"\s++|(\S)\S*+", "$1")
    hashed_turns = lookup_join(turns, ties, ["slot"], "left").select(
        col("conv_id").cast("bigint"),
        "turn",
        when(isnotnull("count"), struct("role", "text")).alias("tie"),
        # Range partitioning cannot split a single key, so add a unique tiebreaker to spread duplicate rows.
        monotonically_increasing_id().alias("repeat"),
        "digest",
        length(word_initials).cast("bigint").alias("n_tokens"),
    )
    numbered = number_rows(
        materialize(hashed_turns),
        ["turn", "tie", "repeat"],
        "depth",
        within=["conv_id"],
    )
    return numbered.select(*NODE_KEY, "digest", "n_tokens")


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return every prefix of every conversation, with the keys of its node and that node's parent.

    A key is the depth plus a 128-bit cumulative XOR of the turn hashes, each of which includes its depth. The
    prefix scan uses one window within each chunk and another over the chunk totals.
    """
    hashes = {name: xxhash64(lit(name), "depth", "digest") for name in _HASH_COLUMNS}
    roots = conv_ids.withColumns(
        dict.fromkeys(["depth", "n_tokens", *_HASH_COLUMNS], lit(0).cast("bigint"))
    )
    hashed_turns = turns.withColumns(hashes).unionByName(
        roots, allowMissingColumns=True
    )
    hashed_turns = hashed_turns.withColumn(
        "stretch", expr(f"depth DIV {TURNS_PER_CHUNK}")
    )
    conv_window = Window.partitionBy("conv_id")
    chunk_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    chunk_totals = hashed_turns.groupBy("conv_id", "stretch").agg(
        F.max("depth").alias("last"),
        *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
    )
    preceding_xor = {
        f"to_{name}": bit_xor(name)
        .over(conv_window.orderBy("stretch"))
        .bitwiseXOR(col(name))
        for name in _HASH_COLUMNS
    }
    chunk_offsets = chunk_totals.withColumns(
        preceding_xor | {"last": F.max("last").over(conv_window)}
    ).drop(*_HASH_COLUMNS)
    running_xor = {
        f"to_{name}": bit_xor(name).over(chunk_window).bitwiseXOR(col(f"to_{name}"))
        for name in _HASH_COLUMNS
    }
    return (
        hashed_turns.join(chunk_offsets, ["conv_id", "stretch"])
        .withColumns(running_xor)
        .selectExpr(
            *NODE_KEY,
            "digest",
            "n_tokens",
            "depth = last AS is_end",
            "array(depth, to_lane_0, to_lane_1) AS key",
            "array(depth - 1, to_lane_0 ^ lane_0, to_lane_1 ^ lane_1) AS parent",
        )
    )


def _add_tree_links(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id, n_children, first_child and next_sibling, the last two as conv_ids.

    Siblings are ordered by hash bucket (``brood``), then by id. Only one row per bucket is joined to the parent.
    """
    nodes = nodes.withColumn(
        "brood",
        pmod(xxhash64(shiftright("conv_id", LOCALITY_ID_BITS)), lit(SIBLING_BUCKETS)),
    )
    buckets = nodes.groupBy("parent", "brood").agg(
        F.min("conv_id").alias("eldest"), count("*").alias("size")
    )
    child_stats = buckets.groupBy(col("parent").alias("key")).agg(
        min_by("eldest", "brood").alias("first_child"),
        F.sum("size").alias("n_children"),
    )
    next_bucket_head = lead("eldest").over(
        Window.partitionBy("parent").orderBy("brood")
    )
    bucket_links = buckets.select(
        "parent", "brood", next_bucket_head.alias("next_eldest")
    ).join(
        nodes.selectExpr("key AS parent", "conv_id AS parent_conv_id"), "parent", "left"
    )
    next_in_bucket = lead("conv_id").over(
        Window.partitionBy("parent", "brood").orderBy("conv_id")
    )
    return (
        nodes.join(child_stats, "key", "left")
        .join(bucket_links, ["parent", "brood"])
        .withColumn("next_sibling", coalesce(next_in_bucket, "next_eldest"))
        .withColumn("n_children", zeroifnull("n_children"))
        .drop("key", "parent", "brood", "next_eldest")
    )


def _euler_tour_arcs(linked_nodes: DataFrame) -> DataFrame:
    """Return each node's entry and exit arcs with their successors. The entry arc carries the node's weights."""

    def arc_id(direction: str, conv_id_col: str, depth_offset: int = 0) -> Column:
        """Build an arc's id, which is null if the node does not exist."""
        return concat(
            col(conv_id_col).cast("string"),
            lit(direction),
            (col("depth") + depth_offset).cast("string"),
        )

    entry_arc = struct(
        arc_id(">", "conv_id").alias("id"),
        coalesce(arc_id(">", "first_child", 1), arc_id("<", "conv_id")).alias("next"),
        expr("bigint(n_children = 0)").alias("leaves"),
        expr("(n_convs - 1) * n_tokens").alias("savings"),
    )
    exit_arc = struct(
        arc_id("<", "conv_id").alias("id"),
        coalesce(arc_id(">", "next_sibling"), arc_id("<", "parent_conv_id", -1)).alias(
            "next"
        ),
        *(lit(0).cast("bigint").alias(name) for name in ("leaves", "savings")),
    )
    return linked_nodes.select(
        *NODE_KEY,
        lit(1).cast("bigint").alias("arcs"),
        inline(array(entry_arc, exit_arc)),
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_arcs: int = BLOCK_ELEMENTS,
) -> Trie:
    """Build a trie from the output of :func:`number_turns`. ``conv_ids`` can add conversations that have no turns.

    Every distinct turn prefix is a node, and its members are the conversations with that prefix. A subtree includes
    its own root. Its leaves are its childless nodes, and each of its nodes saves its turn's tokens for all members
    but one. The trie's root has depth 0, no turn and no parent; it is absent if there are no conversations.
    """
    all_ids = (
        turns.select("conv_id")
        if conv_ids is None
        else turns.select("conv_id").union(conv_ids.select("conv_id"))
    )
    prefixes = materialize(
        _build_prefixes(
            turns.select(*NODE_KEY, "digest", "n_tokens"), all_ids.dropna().distinct()
        )
    )
    prefix_groups = prefixes.groupBy("key", "parent", "depth", "digest", "n_tokens")
    nodes = materialize(
        prefix_groups.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
        )
    )
    linked_nodes = materialize(_add_tree_links(nodes))
    locality_key = xxhash64(
        shiftright("conv_id", LOCALITY_ID_BITS), expr(f"depth DIV {TURNS_PER_CHUNK}")
    )
    tour = rank_lists(
        _euler_tour_arcs(linked_nodes),
        ["arcs", "leaves", "savings"],
        locality_key,
        block_arcs,
    )
    subtree_stats = tour.groupBy(*NODE_KEY).agg(
        (F.max("leaves_before") - F.min("leaves_before")).alias("n_leaves"),
        (F.max("savings_before") - F.min("savings_before")).alias("saved_tokens"),
        F.min("arcs_before").alias("enter"),
        F.max("arcs_before").alias("exit"),
    )
    node_attrs = linked_nodes.select(
        *NODE_KEY, "parent_conv_id", "n_convs", "n_children", "digest", "n_tokens"
    )
    ends = prefixes.filter("is_end").selectExpr("conv_id AS member_id", "key")
    return Trie(
        node_attrs.join(subtree_stats, NODE_KEY),
        lookup_join(ends, nodes.select("key", *NODE_KEY), ["key"]).drop("key"),
    )


def prefix_trie(conversations: DataFrame) -> Trie:
    """Build a trie from a table of turns. See :func:`number_turns` for edge cases; empty input yields no nodes."""
    return build_trie(number_turns(conversations))


def with_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the role and text of each node's turn, producing the corpus with shared prefixes deduplicated."""
    turns = (
        _normalize_turns(conversations)
        .select("digest", "role", "text")
        .dropDuplicates(["digest"])
    )
    return lookup_join(nodes.drop("role", "text"), turns, ["digest"], "left")


def hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each terminal node: the hash of its sorted, comma-separated conversation ids.

    SHA-256 must be computed sequentially. The ids are first concatenated into bounded chunks in parallel, and each
    node's chunks are then streamed through the hash, so the full id list is never held in memory.
    """

    def hash_chunks(batches: Batches) -> Iterator[tuple[int, int, str]]:
        chunks = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_chunks in groupby(chunks, lambda row: row[:2]):
            hasher = hashlib.sha256(next(node_chunks)[2])
            for *_, ids in node_chunks:
                hasher.update(b"," + ids)
            yield *node_key, hasher.hexdigest()

    joined_ids = array_join(
        sort_array(collect_list("member_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = ends.groupBy(
        *NODE_KEY, shiftright("member_id", CHUNK_ID_BITS).alias("chunk")
    ).agg(joined_ids.alias("ids"))
    return map_batches(
        chunks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "chunk")
        .drop("chunk"),
        lambda batches: (zip(*rows) for rows in batched(hash_chunks(batches), 10_000)),
        "conv_id bigint, depth bigint, ends_sha256 string",
    )

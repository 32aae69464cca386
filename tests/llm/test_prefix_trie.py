"""Test the conversation trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from loadwright.llm.jobs import shared_prefixes, summarize_trie
from loadwright.llm.list_ranking import rank_lists
from loadwright.llm.prefix_trie import build_trie, number_turns, prefix_trie, with_turns
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, split_words

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(rows, empty_conv_ids=()):
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    filled_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in filled_rows if row[0] is not None
    ):
        paths[conv_id] += ((role, text),)
    conv_ids_by_node = defaultdict(list)
    children_by_node = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, children = conv_ids_by_node[node], children_by_node[node]
        n_leaves = sum(child[0] for child in children) or 1
        saved_tokens = sum(child[1] for child in children) + (len(conv_ids) - 1) * len(
            split_words(node[-1][1] if node else "")
        )
        ends_hash = hashlib.sha256(
            ",".join(
                str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
            ).encode()
        ).hexdigest()
        yield conv_ids[0], len(node), (
            conv_ids_by_node[node[:-1]][0] if node else None
        ), len(conv_ids), len(children), n_leaves, saved_tokens, ends_hash
        children_by_node[node[:-1]].append((n_leaves, saved_tokens))


def make_branching_conversations(seed, conv_ids):
    rng = random.Random(seed)
    texts = ["yes", "no thanks", "tell me more"]
    return [
        (conv_id, 3 * turn, "user", rng.choice(texts))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 6))
    ]


def test_small_trie_matches_hand_computed_result(spark):
    chats = {
        7: ["hi there", "a b c"],
        3: ["hi there", "a b c", "x"],
        9: ["hi there", "no"],
        5: ["bye"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    conversations_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    nodes_df, ends_df = prefix_trie(conversations_df)
    columns = "conv_id depth text parent_conv_id n_convs n_children n_leaves saved_tokens".split()
    assert_rows_equal(
        with_turns(nodes_df, conversations_df).select(columns),
        [
            (3, 0, None, None, 4, 2, 3, 7),
            (3, 1, "hi there", 3, 3, 2, 2, 7),
            (3, 2, "a b c", 3, 2, 1, 1, 3),
            (3, 3, "x", 3, 1, 0, 1, 0),
            (9, 2, "no", 3, 1, 0, 1, 0),
            (5, 1, "bye", 3, 1, 0, 1, 0),
        ],
    )
    assert_rows_equal(ends_df, [(7, 3, 2), (3, 3, 3), (9, 9, 2), (5, 5, 1)])
    nodes_by_key = {(node.conv_id, node.depth): node for node in nodes_df.collect()}
    assert sorted(
        position
        for node in nodes_by_key.values()
        for position in (node.enter, node.exit)
    ) == list(range(12))
    for node in nodes_by_key.values():
        parent = nodes_by_key.get((node.parent_conv_id, node.depth - 1))
        assert parent is None or parent.enter < node.enter < node.exit < parent.exit


@pytest.mark.usefixtures("large_scale")
def test_trie_handles_sparse_ids_skew_and_duplicate_conversations(spark):
    rng = random.Random(4)
    rows = make_branching_conversations(
        5, {rng.randrange(-(1 << 62), 1 << 62) for _ in range(300)}
    )
    rows += [
        (conv_id, turn, "user", f"again {turn % 3}")
        for conv_id in (1, 2)
        for turn in range(1100 * conv_id)
    ]
    rows += [(conv_id, 0, "user", "yes") for conv_id in range(4000, 9000, 5)]
    trie = build_trie(
        number_turns(spark.createDataFrame(rows, TURNS_SCHEMA)), block_arcs=200
    )
    assert_rows_equal(summarize_trie(trie), reference_trie(rows))


def test_trie_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    rows = [
        (conv_id, 0, None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
        for conv_id in (i, i + 50)
    ]
    rows += [
        (20, None, "b", "x"),
        (20, 1, "b", "z"),
        (20, 1, "b", "y"),
        (20, 1, "a", "z"),
        (20, 1, "a", "z"),
    ]
    rows += [
        (21, turn, *role_and_text)
        for turn, role_and_text in enumerate(["bx", "az", "az", "by", "bz"])
    ]
    rows += [
        (22, 0, "1:a", "b"),
        (23, 0, "1", "a:b"),
        (None, 0, "user", "lost"),
        (None, None, None, None),
    ]
    colliding_columns = dict.fromkeys(
        ["depth", "digest", "slot", "count", "key", "n_tokens", "_range"], lit("mine")
    )
    turns_df = number_turns(
        spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(colliding_columns)
    )
    conv_ids_df = spark.createDataFrame(
        [(-4,), (-4,), (20,), (None,)], "conv_id bigint"
    )
    assert_rows_equal(
        summarize_trie(build_trie(turns_df, conv_ids_df)), reference_trie(rows, [-4])
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        summarize_trie(prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))).collect()
        == []
    )


def test_shared_prefixes_job_matches_reference_trie(spark, data_dir):
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    assert_rows_equal(shared_prefixes(spark, data_dir), reference_trie(rows))


def test_rank_lists_computes_prefix_sums_over_multiple_rounds(spark):
    ids = random.Random(6).sample(range(10**9), 900)
    linked_lists = [ids[:1], ids[1:40], ids[40:]]
    links = [
        (node, next_node, node % 7)
        for nodes in linked_lists
        for node, next_node in zip(nodes, [*nodes[1:], None])
    ]
    ranked_df = rank_lists(
        spark.createDataFrame(links, "id long, next long, weight long"),
        ["weight"],
        col("id"),
        150,
    )
    expected = [
        pair
        for nodes in linked_lists
        for pair in zip(nodes, accumulate((node % 7 for node in nodes), initial=0))
    ]
    assert_rows_equal(ranked_df.select("id", "weight_before"), expected)


def test_rank_lists_raises_on_cycle(spark):
    cycle_df = spark.range(8).selectExpr("id", "(id + 1) % 8 AS next", "1L AS weight")
    with pytest.raises(PythonException, match="cycle"):
        rank_lists(cycle_df, ["weight"], col("id"))

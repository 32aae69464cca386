import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loadwright.llm.components import find_connected_components
from loadwright.llm.pigeonring import Ring, hamming_components
from loadwright.llm.simhash import (
    _compute_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from loadwright.llm.texts import TextBatch
from loadwright.storage.scratch import materialize
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(left, right):
    return ((left ^ right) % (1 << 64)).bit_count() <= 4


@pytest.mark.parametrize(
    "ring", [Ring(0, 2), Ring(3, 5), Ring(4, 6), Ring(4, 7), Ring(4, 8)]
)
def test_pairs_at_max_distance_share_a_key_and_pass_its_chain_filter(ring):
    segment_bits = [
        [bit for bit in range(64) if ring.mask(start, (0,)) >> bit & 1]
        for start in range(ring.segments)
    ]
    keys, chains = list(ring.keys()), ring.chains()
    for segments in combinations_with_replacement(range(ring.segments), ring.distance):
        diff_mask = sum(
            1 << segment_bits[segment][index] for index, segment in enumerate(segments)
        )
        assert any(
            not diff_mask & key_mask
            and all(
                (diff_mask & int(masks[start])).bit_count() <= max_distance
                for masks, max_distance in chains
            )
            for start, key_mask in keys
        )


def test_segment_count_scales_with_corpus_size():
    assert [
        Ring.sized_for(4, corpus_size).segments
        for corpus_size in (0, 10**7, 10**9, 10**11)
    ] == [6, 6, 7, 8]


def test_hamming_components_match_reference_with_skewed_buckets(spark):
    rng = random.Random(1)
    fingerprints = set()
    for centre in [rng.getrandbits(64) - (1 << 63) for _ in range(3)]:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(30), rng.randint(0, 8)))
            for _ in range(120)
        }
    expected = reference_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )
    fingerprints_df = materialize(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        )
    )
    actual = dict(
        hamming_components(fingerprints_df, Ring(4, 6), part_size=8).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_connected_components_of_long_path_and_star_graph(spark, large_scale):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 100),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = dict(
        find_connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    originals = [generate_text(seed, 400) for seed in range(8)]
    variants = [
        f"{text} {generate_text('end', n_extra_words)}".title()
        for text in originals
        for n_extra_words in (0, 1, 3, 9, 27, 81)
    ]
    texts = [*EDGE_CASE_TEXTS, "a b", "a b c d", "a b c d e", *originals, *variants]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    roots = reference_components(
        range(len(texts)),
        (
            (a, b)
            for a, b in pairs
            if is_near_duplicate(fingerprints[a], fingerprints[b])
        ),
    )
    results_by_id = collect_by_doc_id(
        near_duplicate_groups(make_documents_df(spark, texts).coalesce(2))
    )
    assert [
        results_by_id[doc_id].fingerprint % (1 << 64) for doc_id in range(len(texts))
    ] == fingerprints
    assert {doc_id: row.component_id for doc_id, row in results_by_id.items()} == roots
    assert len(set(roots.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(awkward):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        20,
        22,
    ]


def test_deduplication_shuffles_rows_and_group_representatives_once_each(
    awkward, large_scale
):
    assert (
        get_physical_plan(drop_near_duplicates(awkward)).count(
            "Exchange hashpartitioning(unnamed"
        )
        == 2
    )


def test_null_doc_ids_are_ignored_when_choosing_component_id(awkward):
    rows = near_duplicate_groups(awkward).collect()
    assert len(rows) == awkward.count()
    assert {row.component_id for row in rows if row.doc_id is None} == {None, 0}


def test_empty_input_returns_no_rows(empty):
    assert near_duplicate_groups(empty).collect() == []


def test_fingerprint_is_independent_of_chunking(monkeypatch):
    monkeypatch.setattr("loadwright.llm.texts.CHUNK_BYTES", 9)
    for n_words in [*range(8), 200]:
        for text in (
            generate_text(n_words, n_words),
            generate_text(n_words, n_words).replace(" ", " " * 30) + "\n" * 30,
        ):
            [[fingerprint]] = _compute_fingerprints(TextBatch.of(pa.array([text])), 4)
            assert int(fingerprint) % (1 << 64) == plain_fingerprint(text)

"""Test SimHash grouping against brute-force pairwise Hamming distances."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from foldfit.llm import queries, simhash
from foldfit.llm.bk_trees import BKForest, build_trees
from foldfit.llm.components import connected_components, reduce_to_star_edges
from foldfit.sources.folders import materialize
from foldfit.sources.tables import create_small_dataframe
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    replace_words,
    split_on_whitespace,
    create_test_df,
)


def _compute_simhash(text):
    words = split_on_whitespace((text or "").encode().lower().decode())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1) if words else 0)]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _roots(ids, edges):
    groups = {node: {node} for node in ids}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def _find_connected_components(fingerprints, radius=3):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return _roots(fingerprints, edges)


def _make_clustered_fingerprints(count):
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng, fingerprints = random.Random(0), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        if (value := rng.choice(fingerprints) ^ flip_mask) not in fingerprints:
            fingerprints.append(value)
    rng.shuffle(fingerprints)
    return fingerprints


def test_sample_corpus_groups_match_brute_force(typical):
    fingerprints = {
        doc["doc_id"]: _compute_simhash(doc["text"])
        for doc in typical.dicts("documents")
    }
    components = _find_connected_components(fingerprints)
    assert len(set(components.values())) < len(components)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    typical.check(queries.simhash_groups, expected)


def test_groups_edge_case_rows(spark):
    long_text = generate_text(70_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        "a tie of four",
        long_text,
        replace_words(long_text, 69_999).upper(),
    ]
    docs = [*enumerate(texts), (4, texts[4]), (None, "ONE"), (None, "like no other")]
    components = _find_connected_components(
        {doc_id: _compute_simhash(text) for doc_id, text in enumerate(texts)}
    )
    assert components[2] == 0 and components[10] == 4 and components[13] == 12
    expected = [
        (doc_id, _compute_simhash(text), components[doc_id])
        for doc_id, text in docs[:-2]
    ]
    expected += [
        (None, _compute_simhash("one"), 3),
        (None, _compute_simhash("like no other"), None),
    ]
    groups = collect_rows(
        simhash.find_near_duplicate_groups(create_test_df(spark, docs))
    )
    assert_rows_equal(
        [(doc_id, value % 2**64, root) for doc_id, value, root in groups], expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(3000, 1)
    expected = [(1, text), (4, "short"), (6, None), (None, "no id")]
    duplicates = [
        (2, replace_words(text, 7)),
        (3, text),
        (7, ""),
        (None, "short"),
        expected[1],
        expected[3],
    ]
    docs_df = create_test_df(spark, expected + duplicates)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert_columns_preserved(deduplicated_df, docs_df)
    assert_rows_equal(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_groups(spark):
    groups_df = simhash.find_near_duplicate_groups(create_test_df(spark, []))
    assert (
        groups_df.columns == ["doc_id", "fingerprint", "component_id"]
        and not groups_df.collect()
    )


def test_skewed_shards_preserve_connectivity_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_BYTES", 0)
    fingerprints = _make_clustered_fingerprints(400)
    rows = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    edges_df = simhash.find_near_duplicate_edges(
        create_small_dataframe(spark, rows, "doc_id long, fingerprint long"), 3, 8
    )
    expected = [
        pair
        for pair in _find_connected_components(dict(enumerate(fingerprints))).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(collect_rows(connected_components(edges_df)), expected)


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = np.array(_make_clustered_fingerprints(300), np.uint64)
    offsets = np.array([0, 1, 120, 300])
    forest = BKForest(fingerprints, build_trees(fingerprints, offsets), offsets)
    for tree, (low, high) in enumerate(zip(offsets, offsets[1:])):
        query_indices, match_indices = forest.search(
            fingerprints, np.full(300, tree), radius
        )
        within_radius = (
            np.bitwise_count(fingerprints[:, None] ^ fingerprints[low:high]) <= radius
        )
        assert sorted(zip(query_indices, match_indices - low)) == list(
            zip(*np.nonzero(within_radius))
        )


@pytest.mark.parametrize("n_fingerprints, n_masks", [(0, 4), (10**8, 10), (10**11, 20)])
def test_three_bit_flips_preserve_at_least_one_shard_key(n_fingerprints, n_masks):
    masks = simhash.build_shard_masks(n_fingerprints, 3)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_long_chains_reduce_to_star_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((node, node + 1) for node in range(100, 140)),
        (7, 7),
        (200, 200),
    ]
    expected = [
        pair for pair in _roots(range(201), edges).items() if pair[0] != pair[1]
    ]
    assert_rows_equal(zip(*reduce_to_star_edges(*np.array(edges).T)), expected)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    assert_rows_equal(collect_rows(components_df), expected)


def test_salted_joins_handle_high_degree_nodes_with_min_and_max_ids(
    spark, many_partitions
):
    edges = [(0, node) for node in range(1, 5000)] + [
        (node, 10_000) for node in range(5000, 10_000)
    ]
    plans = []

    def materialize_spy(df):
        plans.append(explain_plan(df))
        return materialize(df)

    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), materialize_spy
    )
    assert_rows_equal(
        collect_rows(components_df.groupBy("root").count()), [(0, 4999), (5000, 5000)]
    )
    edge_joins = [
        step for step in "".join(plans).split("\n\n") if "type: LeftOuter" in step
    ]
    assert edge_joins and all("salt#" in step for step in edge_joins)

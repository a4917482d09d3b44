"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_extra_columns,
    split_words,
)
from tillstream.llm.pivots import build_similarity_edges, find_close_pairs
from tillstream.llm.simhash import drop_near_duplicates, near_duplicate_groups


def signed(value):
    return value - (value >> 63 << 64)


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def brute_force_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def make_clustered_fingerprints():
    """Generate random walks that flip a few bits per step, plus a dense cluster that varies in only nine bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    dense_cluster = (
        sum(rng.getrandbits(1) << bit for bit in range(0, 36, 4)) for _ in range(60)
    )
    return sorted({*fingerprints, *dense_cluster})


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (10 * seed + n, f"{prose(seed, 400)} {prose(n, n)}")
        for seed in range(10, 16)
        for n in range(6)
    ]
    exact_duplicates = [(doc_id, prose(10, 400).upper()) for doc_id in range(500, 560)]
    return [
        *near_duplicates,
        *exact_duplicates,
        (None, prose(11, 400)),
        (110, prose(10, 400)),
        (None, prose(4, 30)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def grouped(rows):
    fingerprints = {text: simhash(text) for text in {text for _, text in rows}}
    components = find_connected_components(
        fingerprints.values(), brute_force_close_pairs(set(fingerprints.values()))
    )
    return [
        [
            (*row, fingerprints[row[1]])
            for row in rows
            if fingerprints[row[1]] in component
        ]
        for component in set(components.values())
    ]


def pick_representative(group):
    return min(group, key=lambda row: (row[0] is None, row[0], row[1] or ""))


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_pivot_pruning_retains_all_close_pairs(distance):
    fingerprints = make_clustered_fingerprints()
    pair_batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints), int), distance
    )
    pairs = [
        tuple(sorted((fingerprints[a], fingerprints[b])))
        for left, right in pair_batches
        for a, b in zip(left, right)
    ]
    assert sorted(pairs) == brute_force_close_pairs(fingerprints, distance)


@pytest.mark.parametrize("cell_rows", [12, 2048])
def test_splitting_oversized_cells_preserves_connected_components(spark, cell_rows):
    fingerprints = [*map(signed, make_clustered_fingerprints())]
    edges = build_similarity_edges(
        table(spark, zip(fingerprints), "fingerprint long"), 3, cell_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )


def test_groups_match_brute_force_with_edge_case_rows(spark, rows, grouped):
    actual = near_duplicate_groups(
        with_extra_columns(table(spark, rows), "fingerprint", "component_id")
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (row[0], row[2], pick_representative(group)[0])
        for group in grouped
        for row in group
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, grouped, tiny_limits):
    docs_df = with_extra_columns(
        table(spark, rows), "fingerprint", "component", "place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(pick_representative(group)[:2] for group in grouped)


def test_handles_empty_input(spark):
    assert (
        near_duplicate_groups(table(spark, [])).collect()
        == drop_near_duplicates(table(spark, [])).collect()
        == []
    )

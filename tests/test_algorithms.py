"""Tests for graph, similarity, market basket and sampling algorithms on pathological inputs."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, invoice, task_metrics
from tillstream.baskets.support import compute_min_support_count
from tillstream.baskets.together import (
    compute_pair_affinities,
    count_item_pairs,
    to_baskets,
)
from tillstream.operators import graph
from tillstream.operators.graph import connected_components, pagerank
from tillstream.operators.similarity import generate_candidate_pairs, similar_owners
from tillstream.quality.sampling import draw_audit_sample
from tillstream.schemas import INVOICE
from tillstream.session import BROADCAST_BYTES, SLICE_ROWS, overridden
from tillstream.storage import checkpointed


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (2000, 2000),
        (1001, 1000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(400)),
        list(range(1000, 1300)),
        [2000],
    ]


def test_pagerank_converges_on_bipartite_graph(spark):
    edges = [("hub", leaf, 1) for leaf in "abc"] + [("x", "y", 5)]
    scores = {
        row.node: row.score
        for row in pagerank(
            spark.createDataFrame(edges, ["a", "b", "weight"])
        ).collect()
    }
    hub_score = (1 + 3 * 0.85) / (6 * 1.85)
    expected = {
        "hub": hub_score,
        **dict.fromkeys("abc", (4 / 6 - hub_score) / 3),
        "x": 1 / 6,
        "y": 1 / 6,
    }
    assert scores == pytest.approx(expected, rel=1e-8)


def test_pagerank_stops_early_on_fast_mixing_graph(spark, monkeypatch):
    checkpoint_calls = []
    monkeypatch.setattr(
        graph,
        "checkpointed",
        lambda df: checkpoint_calls.append(df) or checkpointed(df),
    )
    edges = [(a, b, 1 + a * b % 3) for a, b in itertools.combinations(range(30), 2)]
    scores = pagerank(spark.createDataFrame(edges, ["a", "b", "weight"])).collect()
    assert (
        sum(row.score for row in scores) == pytest.approx(1)
        and len(checkpoint_calls) <= 5
    )


def make_clustered_sets(count):
    """Generate sets that each combine elements from one random cluster with globally popular elements."""
    rng = random.Random(4)
    clusters = [rng.sample(range(2000), 40) for _ in range(60)]
    popular_sets = (
        {int(2000 * rng.random() ** 4) for _ in range(rng.randrange(2, 12))}
        for _ in range(count)
    )
    return [
        elements.union(rng.sample(rng.choice(clusters), rng.randrange(3, 15)))
        for elements in popular_sets
    ]


def test_finds_similar_sets_when_one_third_are_duplicates(spark):
    sets = make_clustered_sets(6000)
    sets += [sets[0]] * 3000
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "owner int, elements array<int>"
    )
    actual = similar_owners(
        sets_df.selectExpr("owner", "explode(elements) AS element"), 0.2
    ).collect()

    membership = np.zeros((len(sets), 2000), np.float32)
    for owner, elements in enumerate(sets):
        membership[owner, list(elements)] = 1
    set_sizes = membership.sum(axis=1)
    similarity_masks = (
        6 * (rows @ membership.T) >= rows.sum(axis=1, keepdims=True) + set_sizes
        for rows in np.split(membership, 9)
    )
    expected_owner_count = sum(
        (mask.sum(axis=1) > 1).sum() for mask in similarity_masks
    )
    assert all(
        a != b and 0.2 <= jaccard == len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b, jaccard in actual
    )
    assert (
        len({row.owner for row in actual}) == len(actual) >= 0.95 * expected_owner_count
    )


def test_candidate_pair_count_scales_linearly(spark):
    sets_df = spark.createDataFrame(
        enumerate(map(list, make_clustered_sets(6000))),
        "owner int, elements array<int>",
    )
    half_count, full_count = (
        generate_candidate_pairs(df, bands=16).count()
        for df in (sets_df.filter("owner < 3000"), sets_df)
    )
    assert full_count <= 16 * 6000 and full_count == pytest.approx(
        2 * half_count, rel=0.1
    )


def test_sets_too_large_to_broadcast_are_not_shuffled_once_per_pair(spark, tmp_path):
    sets_df = spark.createDataFrame(
        enumerate(map(list, make_clustered_sets(2000))),
        "owner int, elements array<int>",
    )
    no_broadcast_conf = {
        BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, no_broadcast_conf), task_metrics(spark, tmp_path) as tasks:
        assert (
            similar_owners(
                sets_df.selectExpr("owner", "explode(elements) AS element"), 0.2
            ).count()
            == 1175
        )
    assert (
        0
        < sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        / 2000
        < 6000
    )


def test_splitting_skewed_buckets_preserves_candidate_pairs(spark):
    sets = make_clustered_sets(200)
    sets = spark.createDataFrame(
        enumerate(map(list, sets + [sets[0]] * 200)), "owner int, elements array<int>"
    )
    expected = generate_candidate_pairs(sets, bands=4).collect()
    with overridden(spark, {SLICE_ROWS.key: "8"}):
        assert sorted(generate_candidate_pairs(sets, bands=4).collect()) == sorted(
            expected
        )
    assert len(expected) >= 4 * 200


def test_counts_all_item_pairs_in_large_baskets(spark):
    baskets = [
        [str(code) for code in codes]
        for codes in (range(150), range(150), range(60, 190), range(64), [1])
    ]
    rows = [
        invoice(str(number), *codes, codes[0]) for number, codes in enumerate(baskets)
    ]
    expected = Counter(
        pair for codes in baskets for pair in itertools.combinations(sorted(codes), 2)
    )
    pair_counts_df = count_item_pairs(
        to_baskets(spark.createDataFrame(rows + rows, INVOICE))
    )
    assert_same_rows(
        pair_counts_df.collect(), [(*pair, count) for pair, count in expected.items()]
    )


def test_large_basket_is_still_counted_after_pruning_infrequent_items(spark):
    bulk_invoice = invoice("bulk", "a", "b", *map(str, range(3_000)))
    rows = [bulk_invoice] * 4 + [
        invoice("1", "a", "b"),
        invoice("2", "b", "a"),
        invoice("3", "rare"),
    ]
    invoices_df = spark.createDataFrame(rows, INVOICE)
    assert sorted(
        row.items for row in to_baskets(invoices_df, min_baskets=3).collect()
    ) == [[], *[["a", "b"]] * 3]
    assert compute_pair_affinities(invoices_df).collect() == [
        ("a", "b", 3, 1.0, 1.0, 4 / 3)
    ]


def test_min_support_count_is_not_inflated_by_floating_point_error():
    assert [
        compute_min_support_count(100, 0.07, 1),
        compute_min_support_count(101, 0.07, 1),
        compute_min_support_count(10, 0.07, 3),
    ] == [7, 8, 3]


def test_audit_samples_are_uniform_and_deterministic_per_seed(spark, tiny_limits):
    invoices_df = spark.range(10_000, 20_000).selectExpr(
        "'S' AS StoreID", "CAST(id AS STRING) AS InvoiceNumber"
    )
    with_duplicates_df = invoices_df.union(
        invoices_df.filter("InvoiceNumber < '12'")
    ).repartition(3)

    def sample_invoice_numbers(df, seed):
        return {
            row.InvoiceNumber
            for row in draw_audit_sample(df, share=0.07, seed=seed).collect()
        }

    sample = sample_invoice_numbers(invoices_df, 1)
    assert len(sample) == 700 and 300 < sum(number < "15" for number in sample) < 400
    assert sample == sample_invoice_numbers(with_duplicates_df, 1)
    assert len(sample & sample_invoice_numbers(invoices_df, 2)) < 100

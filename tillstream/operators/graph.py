"""Algorithms on undirected graphs, represented as edge DataFrames with node columns ``a`` and ``b``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.joins import Join, choose_join_strategy, lookup_join
from tillstream.session import SHUFFLE_PARTITIONS, SLICE_ROWS, overridden, parallelism
from tillstream.storage import cached, checkpointed, materialize, materialized, release

_STEPS_PER_CHECKPOINT = 3
_ROUNDING_ERROR = 1e-13
_RATE_MARGIN = 1.2
_SYMMETRIC_EDGES_EXPR = "inline(array(struct(a, b), struct(b AS a, a AS b)))"


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``.

    Each iteration contracts every node into its lowest-hashed neighbour (or itself), using a new salt. This
    removes a steady fraction of the nodes, so even a long chain takes a logarithmic number of progressively
    cheaper iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    contractions: list[tuple[DataFrame, Join]] = []
    edges = materialize(edges.select("a", "b"))
    while not edges.isEmpty():
        src_key, dst_key = (
            f"struct(xxhash64({endpoint}, {len(contractions)}) AS lot, {endpoint} AS node)"
            for endpoint in "ab"
        )
        by_node = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy(F.expr("a AS node"))
        component_map = materialize(
            by_node.agg(F.expr(f"min(least({src_key}, {dst_key})).node AS component"))
        )
        contractions.append((component_map, choose_join_strategy(component_map)))
        prev_edges = edges
        edges = materialize(_contract_edges(edges, *contractions[-1]))
        release(prev_edges)

    labels = contractions.pop()[0] if contractions else edges.toDF("node", "component")
    for component_map, join in reversed(contractions):
        # The labels have one row per node of the next iteration, so they are the smaller side of the join.
        joined = join(
            component_map, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


@materialized
def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` per ``node`` from distinct edges with a positive ``weight``.

    Iteration stops once the residual bounds the L1 error of the scores below ``tolerance``. The random walk
    on an undirected graph has real eigenvalues, which allows Chebyshev-style acceleration (Golub and Varga,
    1961). The relaxation factor is estimated from the convergence rate of the initial, unaccelerated steps.
    """
    spark = edges.sparkSession
    directed_edges = materialize(edges).selectExpr(_SYMMETRIC_EDGES_EXPR, "weight")
    nodes = materialize(
        directed_edges.groupBy("a").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    [(node_count, edge_count)] = nodes.agg(
        F.count("*"), sum_or_zero("degree")
    ).collect()
    uniform_score = 1 / max(node_count, 1)

    state_cols = ("score", "previous", "residual")
    score, prev_score = (
        F.expr(f"max(IF(chance = 0, {name}, NULL))") for name in state_cols[:2]
    )
    next_score = damping * F.expr("sum(chance * score)") + (1 - damping) * uniform_score

    scores = nodes.select(
        "a", F.lit(uniform_score), F.lit(uniform_score), F.lit(0.0)
    ).toDF("a", *state_cols)
    transition_lists = materialize(_build_transition_lists(directed_edges, nodes))
    # A fixed partition count co-partitions new scores with the cached transitions, so those aren't reshuffled.
    shuffle_conf = {
        SHUFFLE_PARTITIONS: str(
            min(1 + edge_count // SLICE_ROWS.of(spark), parallelism(spark))
        )
    }
    with overridden(spark, shuffle_conf), cached(
        transition_lists.repartition("a")
    ) as transitions:
        residual, base_rate = math.inf, 0.0
        while residual > max(tolerance * (1 - damping), _ROUNDING_ERROR):
            relaxation = 2 / (1 + math.sqrt(1 - base_rate**2))
            next_state = (
                prev_score + relaxation * (next_score - prev_score),
                score,
                F.abs(next_score - score),
            )
            for _ in range(_STEPS_PER_CHECKPOINT):
                messages = transitions.join(
                    scores.hint("shuffle_hash"), "a"
                ).selectExpr(*state_cols, "inline(moves)")
                scores = messages.groupBy("b").agg(*next_state).toDF("a", *state_cols)
            scores = checkpointed(scores)
            prev_residual, [(residual,)] = (
                residual,
                scores.agg(sum_or_zero("residual")).collect(),
            )
            if (
                observed_rate := (residual / prev_residual)
                ** (1 / _STEPS_PER_CHECKPOINT)
            ) > base_rate:
                # Early rate estimates are optimistic, so add a margin. The damping factor is an upper bound.
                base_rate = min(_RATE_MARGIN * observed_rate, damping)
    return nodes.join(scores, "a").selectExpr("a AS node", "degree", "score")


def _contract_edges(
    edges: DataFrame, component_map: DataFrame, join: Join
) -> DataFrame:
    """Replace each endpoint with its ``component``, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = join(
            edges, component_map.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    cross_edges = edges.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _build_transition_lists(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build bounded-size ``moves`` arrays for each node ``a``, holding target ``b`` and probability ``chance``.

    Each node also gets a zero-probability self-loop that carries its last two scores forward, so that an
    iteration reads the scores only once and several iterations fit into one query plan.
    """
    chunk_size = SLICE_ROWS.of(directed_edges.sparkSession)
    out_edges = lookup_join(directed_edges, nodes, ["a"], "inner").selectExpr(
        "a",
        f"pmod(xxhash64(b), ceil(degree / {chunk_size})) AS part",
        "b",
        "weight / total AS chance",
    )
    transitions = out_edges.union(nodes.selectExpr("a", "0", "a", "0D"))
    return transitions.groupBy("a", "part").agg(
        F.collect_list(F.struct("b", "chance")).alias("moves")
    )

"""Recommend items by clustering members with similar purchases.

Each cluster is a distribution over items (a mixture of multinomials, fitted by hard assignment). A member
is recommended the most probable items in their cluster that they haven't bought yet. Every step is linear
in the number of purchases: no member is scored against all items, or against other members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.invoices.lines import explode_items_with_code
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.groups import count_by, top_n_per_group
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import running, total
from tillstream.storage import materialize

# Smooth each cluster's item counts with this many pseudo-counts, distributed by overall item popularity.
_PRIOR_PURCHASES = 200


def recommend(
    invoices: DataFrame,
    top_n: int = 10,
    num_clusters: int = 24,
    num_iterations: int = 2,
) -> DataFrame:
    """Recommend the ``top_n`` highest-scoring items that each member in ``invoices`` hasn't bought.

    ``score`` is the item's smoothed share of purchases in the member's cluster. Each cluster is seeded
    with the buyers of one of the most popular items, then refined for ``num_iterations`` iterations.
    """
    purchases = materialize(
        explode_items_with_code(filter_member_rows(invoices), keep=[CARD]).distinct()
    )
    popular_items = (
        count_by(purchases, "ItemCode")
        .orderBy(F.desc("count"), "ItemCode")
        .limit(num_clusters)
    )
    seeds = [row.ItemCode for row in popular_items.collect()] or [""]

    seed_index = (F.array_position(F.lit(seeds), F.col("ItemCode")) - 1).cast("int")
    assignments = purchases.filter(F.col("ItemCode").isin(seeds)).select(
        CARD, seed_index.alias("taste")
    )
    for _ in range(num_iterations):
        assignments = materialize(
            _assign_clusters(
                purchases,
                _compute_item_shares(purchases, assignments, len(seeds)),
                len(seeds),
            )
        )

    shares = _compute_item_shares(purchases, assignments, len(seeds))
    scores = shares.selectExpr(
        "ItemCode", "posexplode(shares) AS (taste, score)"
    ).withColumn("order", -F.col("score"))
    ranked_items = running(
        scores, ["taste"], ["order", "ItemCode"], rank=total(F.lit(1))
    )
    # Take the first owned + top_n ranks so that enough candidates remain after excluding purchased items.
    ranks = assignments.select(
        CARD,
        "taste",
        F.explode(F.sequence(F.lit(1), F.col("owned") + top_n)).alias("rank"),
    )
    candidates = lookup_join(
        ranks, materialize(ranked_items), ["taste", "rank"], "inner"
    )
    top_items = top_n_per_group(
        candidates.join(purchases, [CARD, "ItemCode"], "left_anti"),
        [CARD],
        ["rank"],
        top_n,
    )
    return top_items.select(CARD, "place", "ItemCode", "score")


def _compute_item_shares(
    purchases: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each item's smoothed share of purchases per cluster, as the array column ``shares``."""
    count_exprs = [
        F.expr(f"count_if(taste = {cluster}) AS taste{cluster}")
        for cluster in range(num_clusters)
    ]
    clustered_purchases = purchases.join(assignments, CARD, "left")
    counts = materialize(
        clustered_purchases.groupBy("ItemCode").agg(
            F.count("*").alias("overall"), *count_exprs
        )
    )
    total_count, *sizes = (count or 0 for count in counts.groupBy().sum().first())
    prior = f"{_PRIOR_PURCHASES} * overall / {max(total_count, 1)}"
    share_exprs = (
        f"(taste{cluster} + {prior}) / {size + _PRIOR_PURCHASES}"
        for cluster, size in enumerate(sizes)
    )
    return counts.selectExpr("ItemCode", f"array({', '.join(share_exprs)}) AS shares")


def _assign_clusters(
    purchases: DataFrame, shares: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each member to the maximum-likelihood cluster, with their item count in ``owned``."""
    log_likelihoods = F.array(
        *[F.expr(f"sum(ln(shares[{cluster}]))") for cluster in range(num_clusters)]
    )
    by_member = lookup_join(purchases, shares, ["ItemCode"], "inner").groupBy(CARD)
    scored = by_member.agg(log_likelihoods.alias("fits"), F.count("*").alias("owned"))
    best_cluster = (F.array_position("fits", F.array_max("fits")) - 1).cast("int")
    return scored.select(CARD, best_cluster.alias("taste"), "owned")

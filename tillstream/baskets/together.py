"""Item co-occurrence analysis: pair affinities, PageRank and frequent itemsets.

A basket is the set of item codes across all rows with the same invoice number. Quantities are dropped and
items are deduplicated before the shuffle, so basket size is bounded by the number of distinct items, however
often an invoice number repeats.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.baskets.support import (
    nullify_rare_items,
    compute_min_support_count,
    count_to_support,
)
from tillstream.invoices.lines import explode_items_with_code
from tillstream.operators.graph import pagerank
from tillstream.operators.groups import count_by
from tillstream.operators.joins import choose_join_strategy
from tillstream.operators.literals import literal_table
from tillstream.session import parallelism
from tillstream.storage import materialize

_ITEMS_PER_TILE = 64


def to_baskets(
    invoices: DataFrame, min_support: float = 0.0, min_baskets: int = 1
) -> DataFrame:
    """Return the sorted ``items`` of each basket, pruning items that can't meet the support thresholds."""
    lines = explode_items_with_code(
        invoices.dropna(subset="InvoiceNumber"), keep=["InvoiceNumber"]
    )
    if min_support or min_baskets > 1:
        lines = nullify_rare_items(lines, "InvoiceNumber", min_support, min_baskets)
    return (
        lines.groupBy("InvoiceNumber")
        .agg(F.sort_array(F.collect_set("ItemCode")).alias("items"))
        .select("items")
    )


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Return the ``basket_count`` of each co-occurring item pair, with ``item_a`` < ``item_b``.

    Identical baskets are deduplicated and weighted by their count. To avoid skew without truncating large
    baskets, each basket's pair matrix is split into tiles of at most 64 by 64 items, which are repartitioned
    across the cluster. Pairs are aggregated map-side, so only their partial sums are shuffled.
    """
    items = F.col("items")
    basket_size = F.size("items")
    weighted_baskets = count_by(baskets.filter(basket_size > 1), "items")

    def slice_items(offset_col: str) -> Column:
        return F.slice(items, F.col(offset_col), _ITEMS_PER_TILE)

    def explode_offsets(start: Column) -> Column:
        return F.explode(F.sequence(start, basket_size, F.lit(_ITEMS_PER_TILE)))

    offsets = weighted_baskets.withColumn("row", explode_offsets(F.lit(1))).withColumn(
        "column", explode_offsets(F.col("row"))
    )
    tiles = offsets.select(
        slice_items("row").alias("rows"),
        slice_items("column").alias("columns"),
        "count",
    )
    repartitioned = tiles.repartition(
        parallelism(baskets.sparkSession), "rows", "columns"
    )
    pairs = repartitioned.withColumn("item_a", F.explode("rows")).withColumn(
        "item_b", F.explode("columns")
    )
    canonical_pairs = pairs.filter(F.col("item_a") < F.col("item_b"))
    return canonical_pairs.groupBy("item_a", "item_b").agg(
        F.sum("count").alias("basket_count")
    )


def compute_pair_affinities(invoices: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence in both directions and lift for item pairs in at least ``min_baskets`` baskets."""
    baskets = materialize(to_baskets(invoices, min_baskets=min_baskets))
    num_baskets = baskets.count()
    basket_items = baskets.select(F.explode("items").alias("ItemCode"))
    frequent_items = materialize(
        count_by(basket_items, "ItemCode").filter(F.col("count") >= min_baskets)
    )
    join = choose_join_strategy(frequent_items)

    pair_count = F.col("basket_count")
    pairs = count_item_pairs(baskets).filter(pair_count >= min_baskets)
    for side in "ab":
        pairs = join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"with_{side}"),
            [f"item_{side}"],
            "inner",
        )
    return pairs.select(
        "item_a",
        "item_b",
        pair_count,
        (pair_count / F.col("with_a")).alias("confidence_ab"),
        (pair_count / F.col("with_b")).alias("confidence_ba"),
        (
            pair_count
            * float(num_baskets)
            / (F.col("with_a").cast("double") * F.col("with_b"))
        ).alias("lift"),
    )


def compute_item_pagerank(invoices: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each item's degree and PageRank ``score`` in the co-purchase graph, with basket counts as weights."""
    edges = count_item_pairs(to_baskets(invoices)).toDF("a", "b", "weight")
    return pagerank(edges, damping).toDF("ItemCode", "partner_count", "score")


def mine_frequent_itemsets(
    invoices: DataFrame, min_support: float = 0.002, min_baskets: int = 3
) -> DataFrame:
    """Mine itemsets of any size that meet both ``min_support`` (a fraction of baskets) and ``min_baskets``."""
    baskets = materialize(to_baskets(invoices, min_support, min_baskets))
    num_baskets = baskets.count()
    min_count = compute_min_support_count(num_baskets, min_support, min_baskets)
    if min_count > num_baskets:
        itemsets = literal_table(
            invoices.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        miner = FPGrowth(
            minSupport=count_to_support(min_count, num_baskets),
            numPartitions=parallelism(baskets.sparkSession),
        )
        itemsets = miner.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("item_codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / max(num_baskets, 1)).alias("support"),
    )

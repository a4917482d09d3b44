"""Market basket queries over the invoice archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.baskets import sequences, together
from tillstream.sources.tables import read_table


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three baskets, with confidence and lift."""
    return together.compute_pair_affinities(read_table(spark, data_dir, "invoices"))


def rank_anchor_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-purchase graph."""
    return together.compute_item_pagerank(read_table(spark, data_dir, "invoices"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets that appear in at least 0.2% of all baskets."""
    return together.mine_frequent_itemsets(read_table(spark, data_dir, "invoices"))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two- and three-item sequences that at least 1% of members buy on strictly increasing dates."""
    return sequences.mine_frequent_sequences(read_table(spark, data_dir, "invoices"))

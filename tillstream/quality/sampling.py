"""Stratified sampling of invoices for manual audits."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import running, total
from tillstream.storage import materialize


def draw_audit_sample(invoices: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample exactly ``share`` of each store's distinct invoice numbers, rounded up, with the store's invoice count.

    Each invoice number is hashed with its store and ``seed``, and the lowest hashes are selected. The sample
    is therefore deterministic for a given seed, regardless of input order, partitioning or duplicates.
    """
    if not 0 < share <= 1:
        raise ValueError("the share must lie above 0 and at most at 1")
    ratio = Fraction(share).limit_denominator(10**6)
    population = materialize(
        invoices.select("StoreID", "InvoiceNumber").dropna().distinct()
    )
    store_counts = population.groupBy("StoreID").agg(
        F.count("*").alias("store_invoices")
    )
    hashed = population.withColumn(
        "lot", F.xxhash64(F.lit(seed), "StoreID", "InvoiceNumber")
    )
    ranked = running(
        hashed, ["StoreID"], ["lot", "InvoiceNumber"], place=total(F.lit(1))
    )
    # Use integer arithmetic: in floating point, a product like 0.07 * 100 would round up to 8.
    is_sampled = (F.col("place") - 1) * ratio.denominator < F.col(
        "store_invoices"
    ) * ratio.numerator
    return (
        lookup_join(ranked, store_counts, ["StoreID"], "inner")
        .filter(is_sampled)
        .drop("lot", "place")
    )

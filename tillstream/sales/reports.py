"""Sales reports over a table of nested invoices.

Unless noted otherwise, rows are not deduplicated, refunds count as negative amounts, and null keys form their
own group. Window functions run over daily aggregates, so their size scales with days rather than sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.invoices.lines import (
    explode_items_with_code,
    with_valid_sale_day,
    explode_line_items,
)
from tillstream.loyalty.cards import CARD
from tillstream.operators.groups import count_by, top_n_per_group
from tillstream.operators.joins import lookup_join
from tillstream.operators.literals import literal_table
from tillstream.operators.sketches import distinct_sketch
from tillstream.schemas import INVOICE_SCALARS
from tillstream.words.counts import explode_words

HOME_DELIVERY = "HOME-DELIVERY"
TAKEAWAY = "TAKEAWAY"


def daily_sales(invoices: DataFrame) -> DataFrame:
    """Return invoice count, distinct cards and revenue per store and day, with rolling 7-day revenue."""
    by_store_day = with_valid_sale_day(invoices).groupBy("StoreID", "sale_day")
    return by_store_day.agg(
        F.count("*").alias("invoice_count"),
        F.count_distinct(CARD).alias("card_count"),
        sum_or_zero("TotalAmount").alias("revenue"),
    ).withColumn("revenue_7d", F.sum("revenue").over(_trailing_days_window(7)))


def tax_return(invoices: DataFrame) -> DataFrame:
    """Deduplicate rows, then roll up totals and taxes by month and store. ``level`` labels the rollup level."""
    amount_cols = ("TotalAmount", "CGST", "SGST", "CESS")
    sums = [sum_or_zero(name).alias(name) for name in amount_cols]
    deduplicated = with_valid_sale_day(
        invoices.select(*INVOICE_SCALARS.names).distinct()
    )
    level = F.when(F.grouping("sale_month") == 1, "all").when(
        F.grouping("StoreID") == 1, "month"
    )
    totals = (
        deduplicated.withColumn("sale_month", F.trunc("sale_day", "month"))
        .rollup("sale_month", "StoreID")
        .agg(
            level.otherwise("store").alias("level"),
            F.count("*").alias("invoice_count"),
            *sums,
        )
    )
    # A rollup of empty input returns no rows, but a period without sales still needs a grand total.
    zero_total = literal_table(
        invoices.sparkSession, [("all", 0)], "level string, invoice_count bigint"
    )
    return (
        totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "sale_month", "StoreID")
        .agg(F.sum("invoice_count").alias("invoice_count"), *sums)
    )


def sales_cube(
    invoices: DataFrame,
    keys: Sequence[str] = ("CustomerType", "PaymentMethod", "DeliveryType"),
) -> DataFrame:
    """Return invoice count, revenue and mean invoice total for every subset of ``keys``.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up keys, with the first key as the highest bit.
    """
    # Pre-aggregate at the finest grain so the cube expands those groups instead of every invoice.
    pre_aggregated = invoices.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count("TotalAmount").alias("totals"),
        F.sum("TotalAmount").alias("amount"),
    )
    cube = pre_aggregated.cube(*keys).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("invoice_count"),
        F.sum("amount").alias("revenue"),
        F.try_divide(F.sum("amount"), F.sum("totals")).alias("mean_amount"),
    )
    return cube.select("rolled_up", *keys, "invoice_count", "revenue", "mean_amount")


def sales_by_delivery_area(invoices: DataFrame) -> DataFrame:
    """Return distinct invoices, line count, units and revenue of home deliveries by state, city and postal code."""
    area_cols = ["State", "City", "PinCode"]
    header_cols = ["InvoiceNumber", *[f"DeliveryAddress.{name}" for name in area_cols]]
    deliveries = invoices.filter(F.col("DeliveryType") == HOME_DELIVERY)
    return (
        explode_line_items(deliveries, "ItemQty", "TotalValue", keep=header_cols)
        .groupBy(*area_cols)
        .agg(
            F.count_distinct("InvoiceNumber").alias("invoice_count"),
            F.count("*").alias("line_count"),
            sum_or_zero("ItemQty").alias("units"),
            sum_or_zero("TotalValue").alias("revenue"),
        )
    )


def best_sellers(invoices: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return each store's top ``n`` items by units sold, with descriptions from ``products`` where available."""
    line_items = explode_items_with_code(
        invoices.dropna(subset="StoreID"), "ItemQty", "TotalValue", keep=["StoreID"]
    )
    totals = line_items.groupBy("StoreID", "ItemCode").agg(
        sum_or_zero("ItemQty").alias("units"),
        sum_or_zero("TotalValue").alias("revenue"),
    )
    top_items = top_n_per_group(totals, ["StoreID"], [F.desc("units"), "ItemCode"], n)
    enriched = lookup_join(
        top_items, products.select("ItemCode", "ItemDescription"), ["ItemCode"]
    )
    return enriched.select(
        "StoreID", "place", "ItemCode", "ItemDescription", "units", "revenue"
    )


def count_description_words(invoices: DataFrame) -> DataFrame:
    """Count occurrences and distinct item codes for each word in the line item descriptions."""
    # An item's description repeats on every sale, so aggregate first and tokenize each one only once.
    descriptions = count_by(
        explode_line_items(invoices, "ItemCode", "ItemDescription"),
        "ItemCode",
        "ItemDescription",
    )
    words = explode_words(descriptions, "ItemDescription", keep=["ItemCode", "count"])
    return words.groupBy("word").agg(
        F.sum("count").alias("count"), F.count_distinct("ItemCode").alias("item_count")
    )


def daily_card_sketches(invoices: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct cards per store and day, to be persisted and merged later."""
    by_store_day = (
        with_valid_sale_day(invoices)
        .dropna(subset=["StoreID", CARD])
        .groupBy("StoreID", "sale_day")
    )
    return by_store_day.agg(distinct_sketch(CARD).alias("sketch"))


def estimate_distinct_cards(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate each store's distinct cards from daily sketches, per day and over the trailing ``window_days``."""
    trailing_sketch = F.hll_union_agg("sketch").over(_trailing_days_window(window_days))
    return sketches.select(
        "StoreID",
        "sale_day",
        F.hll_sketch_estimate("sketch").alias("cards_day"),
        F.hll_sketch_estimate(trailing_sketch).alias(f"cards_{window_days}d"),
    )


def amount_percentiles(
    invoices: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of finite totals per store, as observed values with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "TotalAmount", [percentile / 100 for percentile in percentiles], accuracy
    )
    by_store = invoices.filter(is_finite("TotalAmount")).groupBy("StoreID")
    store_stats = by_store.agg(
        F.count("*").alias("invoice_count"), estimates.alias("amounts")
    )
    return store_stats.select(
        "*", F.posexplode("amounts").alias("index", "amount")
    ).select(
        "StoreID",
        F.lit(list(percentiles))[F.col("index")].alias("percentile"),
        "invoice_count",
        "amount",
    )


def _trailing_days_window(days: int) -> WindowSpec:
    return (
        Window.partitionBy("StoreID")
        .orderBy(F.unix_date("sale_day"))
        .rangeBetween(1 - days, 0)
    )

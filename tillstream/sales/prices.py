"""Derive item price history from invoice line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite
from tillstream.invoices.lines import explode_items_with_code, with_valid_sale_day
from tillstream.operators.groups import count_by


def build_price_history(invoices: DataFrame) -> DataFrame:
    """Return the periods in which each item's daily price was constant. Days without sales don't end a period.

    The daily price is the mode across the item's lines, with ties broken by the lowest price. The window
    functions process one row per item and day, regardless of sales volume.
    """
    lines = explode_items_with_code(
        with_valid_sale_day(invoices), "ItemPrice", keep=["sale_day"]
    ).filter(is_finite("ItemPrice"))
    modal_price = F.min(F.struct(-F.col("count"), "ItemPrice"))["ItemPrice"]
    daily_prices = (
        count_by(lines, "ItemCode", "sale_day", "ItemPrice")
        .groupBy("ItemCode", "sale_day")
        .agg(modal_price.alias("ItemPrice"))
    )
    item_window = Window.partitionBy("ItemCode").orderBy("sale_day")
    price_changed = F.col("ItemPrice") != F.lag("ItemPrice").over(item_window)
    return (
        daily_prices.withColumn("period", F.count_if(price_changed).over(item_window))
        .groupBy("ItemCode", "period")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            F.min("ItemPrice").alias("ItemPrice"),
            F.count("*").alias("selling_days"),
        )
        .drop("period")
    )

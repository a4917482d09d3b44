"""Entry points for the batch and streaming sales queries over the tables in a data directory."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstream.invoices.decoding import decode_invoices
from tillstream.operators.groups import count_by
from tillstream.sales import delivery, forecast, live, prices, reports
from tillstream.schemas import INVOICE, project_schema
from tillstream.sales.refinery import MedallionPipeline
from tillstream.sinks.folders import read_folder
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table
from tillstream.storage import materialize
from tillstream.streaming.supervisor import await_queries


def invoices_per_till(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived invoices by store and till."""
    return count_by(read_table(spark, data_dir, "invoices"), "StoreID", "PosID")


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, distinct cards and revenue per store and day, with rolling 7-day revenue."""
    return reports.daily_sales(read_table(spark, data_dir, "invoices"))


def tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum CGST, SGST and CESS by month and store, with monthly subtotals and a grand total."""
    return reports.tax_return(read_table(spark, data_dir, "invoices"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer type, payment method and delivery type, with all subtotals."""
    return reports.sales_cube(read_table(spark, data_dir, "invoices"))


def delivery_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home delivery sales by state, city and postal code."""
    return reports.sales_by_delivery_area(read_table(spark, data_dir, "invoices"))


def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten items by units sold."""
    return reports.best_sellers(
        read_table(spark, data_dir, "invoices"), read_table(spark, data_dir, "products")
    )


def item_description_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in line item descriptions."""
    return reports.count_description_words(read_table(spark, data_dir, "invoices"))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's price history as periods in which its usual price was unchanged."""
    return prices.build_price_history(read_table(spark, data_dir, "invoices"))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day distinct cards per store from materialized daily sketches."""
    return reports.estimate_distinct_cards(
        materialize(
            reports.daily_card_sketches(read_table(spark, data_dir, "invoices"))
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each store's invoice totals."""
    return reports.amount_percentiles(read_table(spark, data_dir, "invoices"))


def forecast_store_traffic(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 3, 18)
) -> DataFrame:
    """Return forecast and actual invoice counts per store for the week starting on ``first_day``."""
    invoices = read_table(spark, data_dir, "invoices")
    stores = read_table(spark, data_dir, "stores")
    return forecast.forecast_week(invoices, stores, first_day)


def stream_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the final record counts by store and payment method."""
    with Replay(spark, data_dir) as replay:
        invoices = decode_invoices(replay.records(), *live.COUNT_KEYS)
        await_queries(
            live.start_invoice_counts(invoices, replay.output, replay.settings)
        )
    return live.invoice_counts_table(spark, replay.output).read()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return hourly sales per store, including all late-arriving invoices."""
    with Replay(spark, data_dir) as replay:
        invoices = decode_invoices(replay.records(), *live.HOURLY_FIELDS)
        await_queries(live.start_hourly_sales(invoices, replay.output, replay.settings))
    return live.hourly_sales_table(spark, replay.output).read()


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files one at a time, oldest first, and return the finalized hourly windows."""
    with Replay(spark, data_dir) as replay:
        files, stream_options = replay.invoice_files_one_by_one()
        invoices = replace(
            files, schema=project_schema(INVOICE, "CreatedTime", "TotalAmount")
        ).stream(spark, stream_options)
        await_queries(live.start_closed_hours(invoices, replay.output, replay.settings))
    return read_folder(spark, replay.output, live.CLOSED_HOUR)


def stream_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and units per item over 24-hour windows that slide every six hours."""
    with Replay(spark, data_dir) as replay:
        invoices = replay.stream("invoices", *live.DEMAND_FIELDS)
        await_queries(live.start_item_demand(invoices, replay.output, replay.settings))
    return live.item_demand_table(spark, replay.output).read()


def stream_till_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each till's invoices with a 30-minute inactivity gap."""
    with Replay(spark, data_dir) as replay:
        invoices = replay.stream("invoices", *live.SESSION_FIELDS)
        await_queries(
            live.start_till_sessions(invoices, replay.output, replay.settings)
        )
    return live.till_sessions_table(spark, replay.output).read()


def refine_topic_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw, clean and report stages and return daily sales by store and category."""
    with Replay(spark, data_dir) as replay:
        pipeline = MedallionPipeline(spark, replay.output)
        await_queries(
            *pipeline.start(replay.records(), replay.table("products"), replay.settings)
        )
    return pipeline.sales.read()


def stream_score_delivery(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = dt.date(2024, 3, 4)
) -> DataFrame:
    """Train on archived sales before ``cutoff_date``, then score each topic invoice's home delivery probability."""
    with Replay(spark, data_dir) as replay:
        stores = replay.table("stores")
        model_path = replay.path("model")
        delivery.train_delivery_model(
            replay.table("invoices"), stores, cutoff_date, model_path
        )
        await_queries(
            delivery.start_delivery_scoring(
                replay.records(), stores, model_path, replay.output, replay.settings
            )
        )
    return read_folder(spark, replay.output, delivery.DELIVERY_SCORE)

"""Streaming jobs that keep sales metrics up to date.

Each job takes a stream of typed invoices; the constants list the fields it needs decoded. All jobs use
map-side aggregation, so a hot key (store, till or item) doesn't overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from tillstream.invoices.lines import (
    ITEMS,
    explode_items_with_code,
    with_valid_sale_day,
)
from tillstream.operators.groups import count_by, latest_per_key
from tillstream.operators.joins import lookup_join
from tillstream.schemas import INVOICE, LONG, project_schema, build_struct
from tillstream.sinks.parts import PARTITION_COLUMN
from tillstream.sinks.tables import KeyedTable, SnapshotTable
from tillstream.storage import cached
from tillstream.streaming.launch import (
    StreamSettings,
    start_file_sink_query,
    start_foreach_batch_query,
)

COUNT_KEYS = ("StoreID", "PaymentMethod")
HOURLY_FIELDS = ("StoreID", "CreatedTime", "TotalAmount")
DEMAND_FIELDS = ("CreatedTime", f"{ITEMS}.ItemCode", f"{ITEMS}.ItemQty")
SESSION_FIELDS = ("StoreID", "PosID", "CreatedTime", "TotalAmount")

CLOSED_HOUR = "hour_start bigint, invoice_count bigint, revenue double"

_TILL = ("StoreID", "PosID")
_WEEK_MS = 7 * DAY_MS


def invoice_counts_table(
    spark: SparkSession, path: str, keys: Sequence[str] = COUNT_KEYS
) -> SnapshotTable:
    """Return the output table of :func:`start_invoice_counts`."""
    return SnapshotTable(
        spark, path, build_struct(project_schema(INVOICE, *keys), count=LONG)
    )


def start_invoice_counts(
    invoices: DataFrame,
    output: str,
    settings: StreamSettings,
    keys: Sequence[str] = COUNT_KEYS,
) -> StreamingQuery:
    """Publish running invoice counts grouped by ``keys`` after each batch."""
    table = invoice_counts_table(invoices.sparkSession, output, keys)
    return start_foreach_batch_query(
        count_by(invoices, *keys), table.add, settings, "invoice_counts", "complete"
    )


def hourly_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_hourly_sales`."""
    return KeyedTable(
        spark,
        path,
        f"StoreID string, {CLOSED_HOUR}",
        ["StoreID", "hour_start"],
        _week_partition("hour_start"),
    )


def start_hourly_sales(
    invoices: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert sales per store and event-time hour, accepting arbitrarily late invoices."""
    table = hourly_sales_table(invoices.sparkSession, output)
    by_store_hour = with_valid_sale_day(invoices).groupBy(
        "StoreID", floor_to("CreatedTime", HOUR_MS).alias("hour_start")
    )
    return start_foreach_batch_query(
        by_store_hour.agg(*_sales_aggregates()),
        table.add,
        settings,
        "hourly_sales",
        "update",
    )


def start_closed_hours(
    invoices: DataFrame,
    output: str,
    settings: StreamSettings,
    watermark_delay: str = "2 hours",
) -> StreamingQuery:
    """Append each hour's sales to a Parquet folder once, when event time passes its end by ``watermark_delay``.

    The window's state is then evicted, and invoices for that hour in later batches are dropped.
    """
    timestamped = with_valid_sale_day(invoices).withColumn(
        "sold_at", F.timestamp_millis("CreatedTime")
    )
    hourly_sales = (
        timestamped.withWatermark("sold_at", watermark_delay)
        .groupBy(F.window("sold_at", "1 hour"))
        .agg(*_sales_aggregates())
    )
    closed_hours = hourly_sales.select(
        F.unix_millis("window.start").alias("hour_start"), "invoice_count", "revenue"
    )
    # By default, Spark accepts late rows for one extra batch, which only chained stateful operators need.
    single_watermark_conf = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false"
    }
    return start_file_sink_query(
        closed_hours,
        output,
        settings,
        "closed_hours",
        required=single_watermark_conf,
        stateful=True,
    )


def item_demand_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_item_demand`."""
    schema = "ItemCode string, window_start bigint, line_count bigint, units bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["ItemCode", "window_start"],
        _week_partition("window_start"),
    )


def start_item_demand(
    invoices: DataFrame,
    output: str,
    settings: StreamSettings,
    length: str = "24 hours",
    step: str = "6 hours",
) -> StreamingQuery:
    """Upsert each item's line and unit counts in windows of ``length`` sliding by ``step``, including late rows."""
    table = item_demand_table(invoices.sparkSession, output)
    lines = explode_items_with_code(
        with_valid_sale_day(invoices),
        "ItemQty",
        keep=[F.timestamp_millis("CreatedTime").alias("sold_at")],
    )
    windowed = lines.withColumn("window", F.window("sold_at", length, step))
    demand = windowed.groupBy(
        "ItemCode", F.unix_millis("window.start").alias("window_start")
    ).agg(F.count("*").alias("line_count"), sum_or_zero("ItemQty").alias("units"))
    return start_foreach_batch_query(
        demand, table.add, settings, "item_demand", "update"
    )


def till_sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_till_sessions`."""
    schema = "StoreID string, PosID string, first_time bigint, last_time bigint, invoice_count bigint, revenue double"
    return KeyedTable(
        spark,
        path,
        schema,
        [*_TILL, "last_time"],
        _week_partition("last_time"),
        keep="invoice_count > 0",
    )


def start_till_sessions(
    invoices: DataFrame,
    output: str,
    settings: StreamSettings,
    idle_ms: int = 30 * MINUTE_MS,
) -> StreamingQuery:
    """Upsert each till's activity sessions, which end after more than ``idle_ms`` without an invoice.

    Each batch is pre-aggregated into ``idle_ms``-wide time buckets, which can't contain a session boundary.
    Buckets are merged with only the adjacent stored sessions, so a late invoice extends or merges sessions and
    the table is the only state. Spark's session windows would instead sort all of a till's invoices in one task.
    """
    table = till_sessions_table(invoices.sparkSession, output)
    merge_bounds = (F.min("first_time") - idle_ms).alias("since"), (
        F.max("last_time") + idle_ms
    ).alias("until")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        by_bucket = batch_df.groupBy(
            *_TILL, floor_to("CreatedTime", idle_ms).alias("slot")
        )
        time_bounds = F.min("CreatedTime").alias("first_time"), F.max(
            "CreatedTime"
        ).alias("last_time")
        with cached(
            by_bucket.agg(*time_bounds, *_sales_aggregates()).drop("slot")
        ) as buckets:
            since, until = buckets.agg(*merge_bounds).first()
            if since is None:
                return
            in_time_range = F.expr(
                f"{PARTITION_COLUMN} >= {since // _WEEK_MS} AND last_time >= {since} AND first_time <= {until}"
            )
            stored_sessions = lookup_join(
                table.read(where=in_time_range),
                buckets.groupBy(*_TILL).agg(*merge_bounds),
                _TILL,
                "inner",
            )
            adjacent_sessions = stored_sessions.filter(
                "last_time >= since AND first_time <= until"
            ).drop("since", "until")
            tombstones = adjacent_sessions.withColumn("invoice_count", F.lit(0))
            changes = _merge_sessions(
                adjacent_sessions.unionByName(buckets), idle_ms
            ).unionByName(tombstones)
            table.add(latest_per_key(changes, table.keys, ["invoice_count"]), batch_id)

    return start_foreach_batch_query(
        with_valid_sale_day(invoices).dropna(subset=_TILL),
        upsert_sessions,
        settings,
        "till_sessions",
    )


def _merge_sessions(intervals: DataFrame, idle_ms: int) -> DataFrame:
    """Merge each till's ``intervals`` that overlap or are at most ``idle_ms`` apart."""
    till_window = Window.partitionBy(*_TILL).orderBy("first_time")
    previous_end = F.max("last_time").over(
        till_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_session_id = intervals.withColumn(
        "session",
        F.count_if(F.col("first_time") - previous_end > idle_ms).over(till_window),
    )
    sessions = with_session_id.groupBy(*_TILL, "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("revenue").alias("revenue"),
    )
    return sessions.drop("session")


def _week_partition(epoch_ms_col: str) -> Column:
    """Return a weekly partition key, so that a batch of recent invoices doesn't touch older partitions."""
    return F.expr(f"{epoch_ms_col} div {_WEEK_MS}")


def _sales_aggregates() -> list[Column]:
    return [
        F.count("*").alias("invoice_count"),
        sum_or_zero("TotalAmount").alias("revenue"),
    ]

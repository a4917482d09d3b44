"""Compute loyalty points per invoice, and produce and consume the notification messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.payloads import parse_json_fields, to_compact_json
from tillstream.invoices.decoding import decode_invoices
from tillstream.loyalty.cards import CARD
from tillstream.schemas import DOUBLE, INVOICE, LONG, TEXT, project_schema, build_struct
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.launch import (
    StreamSettings,
    start_query,
    start_foreach_batch_query,
)

# Fraction of each invoice total awarded as points.
POINTS_RATE = 0.2
POINTS = "EarnedLoyaltyPoints"

EARNING_FIELDS = ("InvoiceNumber", CARD, "TotalAmount")
# Ordered JSON payload fields for the short and full notification formats.
SHORT_MESSAGE_FIELDS = (CARD, "TotalAmount", POINTS)
FULL_MESSAGE_FIELDS = ("InvoiceNumber", *SHORT_MESSAGE_FIELDS)
NOTIFICATION = build_struct(
    project_schema(INVOICE, *EARNING_FIELDS), EarnedLoyaltyPoints=DOUBLE
)


def points_for(amount: ColumnOrName, rate: float = POINTS_RATE) -> Column:
    """Return the unrounded points for an amount: negative for a refund, null if the amount is null."""
    return as_column(amount) * rate


def compute_earned_points(
    invoices: DataFrame, rate: float = POINTS_RATE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the number, card, total and points of every invoice, regardless of customer type or line items."""
    return invoices.select(
        *EARNING_FIELDS, points_for("TotalAmount", rate).alias(POINTS), *keep
    )


def to_notifications(
    invoices: DataFrame,
    form: Sequence[str] = SHORT_MESSAGE_FIELDS,
    rate: float = POINTS_RATE,
) -> DataFrame:
    """Build one message per invoice, keyed by invoice number, preserving ``record_time`` if present.

    Null fields are omitted from the payload, so an undecodable invoice produces a null key and ``{}``.
    """
    time_cols = ["record_time"] if "record_time" in invoices.columns else []
    key = F.col("InvoiceNumber").alias("key")
    value = to_compact_json(*form).alias("value")
    return compute_earned_points(invoices, rate, keep=time_cols).select(
        key, value, *time_cols
    )


def read_notifications(
    records: DataFrame,
    form: Sequence[str] = SHORT_MESSAGE_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse notifications into the ``keep`` columns, ``key``, ``value``, the ``form`` fields and ``record_time``."""
    return records.select(
        *keep,
        F.col("record_key").cast("string").alias("key"),
        F.col("record_value").cast("string").alias("value"),
        parse_json_fields("record_value", project_schema(NOTIFICATION, *form)),
        "record_time",
    )


def start_notifications(
    records: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    rate: float = POINTS_RATE,
    form: Sequence[str] = SHORT_MESSAGE_FIELDS,
) -> StreamingQuery:
    """Send one notification to ``topic`` for every record in the invoice stream."""
    invoices = decode_invoices(records, *EARNING_FIELDS, keep=["record_time"])
    writer = topic.writer(to_notifications(invoices, form, rate))
    return start_query(records.sparkSession, writer, settings, "loyalty_notifications")


def latest_notifications_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_notification_consumer`."""
    schema = build_struct(
        build_struct(key=TEXT, message_count=LONG),
        project_schema(NOTIFICATION, *SHORT_MESSAGE_FIELDS),
    )
    return KeyedTable(spark, path, schema, ["key"])


def start_notification_consumer(
    records: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the message count and latest message for each key on the notification topic.

    The latest message is chosen by greatest timestamp, then total, then card, so arrival order doesn't matter.
    """
    table = latest_notifications_table(records.sparkSession, output_path)
    latest_message = F.max(F.struct("record_time", "TotalAmount", CARD, POINTS))
    latest_df = (
        read_notifications(records.filter(F.col("record_key").isNotNull()))
        .groupBy("key")
        .agg(F.count("*").alias("message_count"), latest_message.alias("newest"))
        .select("key", "message_count", "newest.*")
    )
    return start_foreach_batch_query(
        latest_df, table.add, settings, "latest_notifications", "update"
    )

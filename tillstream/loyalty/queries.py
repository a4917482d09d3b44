"""Loyalty jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payloads import parse_json_fields
from tillstream.invoices.archiving import start_file_archiving
from tillstream.loyalty import alerts, balances, fanout, notifications, register
from tillstream.loyalty.cards import CARD
from tillstream.loyalty.notifications import (
    FULL_MESSAGE_FIELDS,
    SHORT_MESSAGE_FIELDS,
    read_notifications,
)
from tillstream.schemas import CARD_LINE, FLAT_LINE, RECORD_POSITION, TEXT, build_struct
from tillstream.sinks.folders import read_folder
from tillstream.sources.landing import original_file_name
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table
from tillstream.sources.topics import NOTIFICATION_TOPIC
from tillstream.streaming.supervisor import Supervisor, await_queries


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loyalty points earned by each archived invoice."""
    return notifications.compute_earned_points(read_table(spark, data_dir, "invoices"))


def notification_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notification key and three-field JSON value for each archived invoice."""
    return notifications.to_notifications(
        read_table(spark, data_dir, "invoices"), SHORT_MESSAGE_FIELDS
    )


def notification_message_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notification key and four-field JSON value for each archived invoice."""
    return notifications.to_notifications(
        read_table(spark, data_dir, "invoices"), FULL_MESSAGE_FIELDS
    )


def loyalty_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a notification for each record in the invoice topic and return the decoded messages."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(NOTIFICATION_TOPIC)
        await_queries(
            notifications.start_notifications(replay.records(), topic, replay.settings)
        )
    return read_notifications(topic.read(spark)).drop("record_time")


def share_notification_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run short- and full-format producers concurrently on one topic, restart both and return all messages."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(NOTIFICATION_TOPIC)
        for _ in range(2):
            with Supervisor() as supervisor:
                for label, fields in (
                    ("short", SHORT_MESSAGE_FIELDS),
                    ("full", FULL_MESSAGE_FIELDS),
                ):
                    settings = replay.settings.branch(label)
                    supervisor.watch(
                        notifications.start_notifications(
                            replay.records(), topic, settings, form=fields
                        )
                    )
                supervisor.wait(for_all=True)
    return read_notifications(
        topic.read(spark), FULL_MESSAGE_FIELDS, keep=RECORD_POSITION
    ).drop("value", "record_time")


def fanout_lines_and_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out invoices to line item and notification sinks, then union the outputs with a ``sink`` column."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(NOTIFICATION_TOPIC)
        await_queries(
            *fanout.start_side_by_side(
                replay.records(), replay.output, topic, replay.settings
            )
        )
    lines = read_folder(spark, replay.output, FLAT_LINE, "json").select(
        F.lit("lines").alias("sink"), "*"
    )
    messages = read_notifications(topic.read(spark), FULL_MESSAGE_FIELDS).drop(
        "record_time"
    )
    return lines.unionByName(
        messages.withColumn("sink", F.lit("notifications")), allowMissingColumns=True
    )


def consume_latest_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the notification topic and return the latest notification for each invoice."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(NOTIFICATION_TOPIC)
        await_queries(
            notifications.start_notifications(
                replay.records(), topic, replay.settings.branch("producer")
            )
        )
        consumer_settings = replay.settings.branch("consumer")
        await_queries(
            notifications.start_notification_consumer(
                topic.stream(spark), replay.output, consumer_settings
            )
        )
    return notifications.latest_notifications_table(spark, replay.output).read()


def ingest_card_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the card register's CSV exports as five string columns plus the source file name."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            start_file_archiving(
                spark, replay.card_files(), replay.output, replay.settings
            )
        )
    archived = read_folder(
        spark, replay.output, build_struct(build_struct(file_name=TEXT), CARD_LINE)
    )
    return archived.withColumn(
        "file_name", F.substring_index(original_file_name("file_name"), "/", -1)
    )


def upsert_card_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV exports into the register table and return the latest entry for each card."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            register.start_register_upsert(
                replay.card_files().stream(spark), replay.output, replay.settings
            )
        )
    return register.register_table(spark, replay.output).read()


def card_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each card's customer type history to Parquet and read it back."""
    with Replay(spark, data_dir) as replay:
        register.build_type_history(_read_card_entries(spark, data_dir)).write.parquet(
            replay.output
        )
    return read_folder(spark, replay.output, register.TYPE_PERIOD)


def check_customer_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived invoice's customer type with the registered type as of the time of sale."""
    invoices = read_table(spark, data_dir, "invoices").select(
        "InvoiceNumber", "CreatedTime", CARD, "CustomerType"
    )
    return register.with_registered_type(invoices, _read_card_entries(spark, data_dir))


def loyalty_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points earned by each archived invoice and the running balance of its card."""
    return balances.build_card_statements(read_table(spark, data_dir, "invoices"))


def stream_loyalty_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card balances from the invoice topic, deduplicating resends and applying corrections."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            balances.start_balances(replay.records(), replay.output, replay.settings)
        )
    return balances.BalanceTable(spark, replay.output).balances()


def stream_loyalty_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published when cards reach 1,000, 10,000 and 100,000 points."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic("milestones")
        await_queries(
            balances.start_milestones(replay.records(), topic, replay.settings)
        )
    return topic.read(spark).select(
        parse_json_fields("record_value", balances.MILESTONE_MESSAGE)
    )


def stream_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for cards used at two stores within ten minutes."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic("card_alerts")
        await_queries(
            alerts.start_card_alerts(replay.records(), topic, replay.settings)
        )
    return topic.read(spark).select(
        parse_json_fields("record_value", alerts.ALERT_MESSAGE)
    )


def _read_card_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid card entries from the captured CSV exports."""
    return register.parse_card_entries(
        register.parse_card_lines(read_table(spark, data_dir, "card_files"))
    )

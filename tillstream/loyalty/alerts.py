"""Alerts for cards used at two stores within minutes, which may indicate card cloning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payloads import to_compact_json
from tillstream.functions.times import MINUTE_MS, floor_to, is_plausible_time
from tillstream.invoices.decoding import decode_invoices
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.schemas import INVOICE, TEXT, project_schema, build_struct
from tillstream.sinks.history import HistoryTable
from tillstream.sources.topics import Topic
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

CARD_USE = project_schema(INVOICE, CARD, "StoreID", "CreatedTime")
ALERT_MESSAGE = build_struct(CARD_USE, other_store=TEXT)
ALERT_WINDOW_MS = 10 * MINUTE_MS

_WINDOWS_PER_SLOT = 6


def extract_card_uses(invoices: DataFrame) -> DataFrame:
    """Select the card, store and event time from member invoices with a store and a plausible timestamp."""
    valid_df = filter_member_rows(invoices).filter(
        F.col("StoreID").isNotNull() & is_plausible_time("CreatedTime")
    )
    return valid_df.select(*CARD_USE.names)


def find_suspicious_uses(
    uses: DataFrame, window_ms: int = ALERT_WINDOW_MS
) -> DataFrame:
    """Filter deduplicated ``uses`` to those whose card was used at an ``other_store`` up to ``window_ms`` earlier.

    Uses are partitioned by card and time bucket to spread hot cards across tasks. Each bucket overlaps the end
    of the previous one. No self-join is needed: the use before the last store change is the latest one at
    another store, and a simultaneous use at another store is adjacent in the sort order.
    """
    event_time = F.col("CreatedTime")
    store = F.col("StoreID")
    bucket_ms = max(_WINDOWS_PER_SLOT * window_ms, 1)
    event_bucket = floor_to(event_time, bucket_ms)
    buckets = F.array_distinct(
        F.array(event_bucket, floor_to(event_time + window_ms, bucket_ms))
    )

    window_spec = Window.partitionBy(CARD, "slot").orderBy(event_time, store)
    prev_use = F.lag(F.struct(event_time, store)).over(window_spec)
    next_use = F.lead(F.struct(event_time, store)).over(window_spec)
    other_store_use = F.last(
        F.when(prev_use["StoreID"] != store, prev_use), ignorenulls=True
    ).over(window_spec)
    other_store = F.when(
        event_time - other_store_use["CreatedTime"] <= window_ms,
        other_store_use["StoreID"],
    ).when(next_use["CreatedTime"] == event_time, next_use["StoreID"])
    bucketed_df = uses.withColumn("slot", F.explode(buckets)).withColumn(
        "other_store", other_store
    )
    return bucketed_df.filter(
        (F.col("slot") == event_bucket) & F.col("other_store").isNotNull()
    ).drop("slot")


def start_card_alerts(
    records: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    window_ms: int = ALERT_WINDOW_MS,
) -> StreamingQuery:
    """Send one alert, keyed by card, for each suspicious use, regardless of arrival order.

    All uses are stored in a history table, so late data is never dropped. Each batch reads only the history for
    its own cards and time range, and sends the alerts that the history alone would not have raised.
    """
    history = HistoryTable(
        records.sparkSession, settings.state_table("uses"), CARD_USE, CARD
    )

    def send_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as uses:
            min_time, max_time = uses.agg(
                F.min("CreatedTime"), F.max("CreatedTime")
            ).first()
            if min_time is None:
                return
            in_time_range = F.col("CreatedTime").between(
                min_time - window_ms, max_time + window_ms
            )
            with cached(
                history.read(batch_id, matching=uses, where=in_time_range)
            ) as existing_uses:
                new_uses = uses.join(existing_uses, CARD_USE.names, "left_anti")
                alerts = find_suspicious_uses(
                    existing_uses.unionByName(new_uses), window_ms
                )
                new_alerts = alerts.join(
                    find_suspicious_uses(existing_uses, window_ms),
                    CARD_USE.names,
                    "left_anti",
                )
                value = to_compact_json(*ALERT_MESSAGE.names)
                topic.send(
                    new_alerts.select(F.col(CARD).alias("key"), value.alias("value")),
                    batch_id,
                )
                history.add(new_uses, batch_id)

    stream = extract_card_uses(decode_invoices(records, *CARD_USE.names))
    return start_foreach_batch_query(stream, send_alerts, settings, "card_alerts")

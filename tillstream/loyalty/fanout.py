"""Fan out one invoice stream to a directory of flattened line items and the notification topic.

Two modes are supported. In side-by-side mode, each sink has its own query that reads the topic and recovers
independently, so a slow sink never blocks the other. In single-read mode, the topic is read and decoded once,
and both sinks advance together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import FLATTENED_PATHS, flatten, flatten_records
from tillstream.loyalty.notifications import (
    EARNING_FIELDS,
    FULL_MESSAGE_FIELDS,
    POINTS_RATE,
    to_notifications,
)
from tillstream.schemas import FLAT_LINE
from tillstream.sinks.folders import BatchFolder
from tillstream.sources.topics import Topic
from tillstream.streaming.launch import (
    StreamSettings,
    fan_out,
    start_query,
    start_file_sink_query,
    start_foreach_batch_query,
)


def start_side_by_side(
    records: DataFrame,
    lines_output: str,
    topic: Topic,
    settings: StreamSettings,
    rate: float = POINTS_RATE,
) -> list[StreamingQuery]:
    """Start one query for JSON line items and one for full notifications, each with its own checkpoint.

    Pass both to a :class:`~tillstream.streaming.supervisor.Supervisor` to wait until either terminates.
    """
    spark = records.sparkSession
    invoices = decode_invoices(records, *EARNING_FIELDS, keep=["record_time"])
    message_writer = topic.writer(to_notifications(invoices, FULL_MESSAGE_FIELDS, rate))

    lines_query = start_file_sink_query(
        flatten_records(records),
        lines_output,
        settings.branch("lines"),
        "fanout_lines",
        "json",
    )
    try:
        return [
            lines_query,
            start_query(
                spark,
                message_writer,
                settings.branch("notifications"),
                "fanout_notifications",
            ),
        ]
    except Exception:
        lines_query.stop()
        raise


def single_read_lines_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for the flattened line items written by :func:`start_single_read`."""
    return BatchFolder(spark, path, FLAT_LINE, "json")


def start_single_read(
    records: DataFrame,
    lines_output: str,
    topic: Topic,
    settings: StreamSettings,
    rate: float = POINTS_RATE,
) -> StreamingQuery:
    """Start one query that decodes each batch once and writes its line items, then its notifications.

    If it fails between the two writes, the batch is replayed on restart and written only to the sink that missed it.
    """
    lines_sink = single_read_lines_folder(records.sparkSession, lines_output)
    invoices = decode_invoices(
        records, *FLATTENED_PATHS, *EARNING_FIELDS, keep=["record_time"]
    )
    write_batch = fan_out(
        lambda batch_df, batch_id: lines_sink.add(flatten(batch_df), batch_id),
        lambda batch_df, batch_id: topic.send(
            to_notifications(batch_df, FULL_MESSAGE_FIELDS, rate), batch_id
        ),
    )
    return start_foreach_batch_query(
        invoices, write_batch, settings, "fanout_single_read"
    )

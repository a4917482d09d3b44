"""Flatten a topic at a fixed trigger interval, logging which micro-batch processed each record and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import length_or_zero
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import FLATTENED_PATHS, ITEMS, flatten
from tillstream.schemas import (
    FLAT_LINE,
    LONG,
    RECORD_POSITION,
    TOPIC_RECORD,
    project_schema,
    build_struct,
)
from tillstream.sinks.folders import BatchFolder
from tillstream.streaming.launch import (
    ONE_MINUTE_INTERVAL,
    StreamSettings,
    fan_out,
    start_foreach_batch_query,
)

LOG_ENTRY = build_struct(
    project_schema(TOPIC_RECORD, *RECORD_POSITION),
    line_count=LONG,
    batch_no=LONG,
    batch_time=LONG,
)


def batch_log(spark: SparkSession, path: str) -> BatchFolder:
    """Return the log folder written by :func:`start_traced_flattening`."""
    return BatchFolder(spark, path, LOG_ENTRY)


def start_traced_flattening(
    records: DataFrame, output_path: str, log_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append flattened lines as JSON to ``output_path`` and one log entry per record to ``log_path``.

    The default trigger interval is one minute. ``batch_time`` is the batch start time in epoch milliseconds.
    Spark stores it in the checkpoint, so a replayed batch has the same time. Writes to both folders are idempotent.
    """
    lines_sink = BatchFolder(records.sparkSession, output_path, FLAT_LINE, "json")
    log_sink = batch_log(records.sparkSession, log_path)
    invoices = decode_invoices(
        records, *FLATTENED_PATHS, keep=RECORD_POSITION
    ).withColumns(
        {
            "line_count": length_or_zero(ITEMS).cast("long"),
            "batch_time": F.unix_millis(F.current_timestamp()),
        }
    )
    write_batch = fan_out(
        lambda batch_df, batch_id: lines_sink.add(flatten(batch_df), batch_id),
        lambda batch_df, batch_id: log_sink.add(
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("long")), batch_id
        ),
    )
    return start_foreach_batch_query(
        invoices,
        write_batch,
        settings,
        "traced_flattening",
        interval=ONE_MINUTE_INTERVAL,
    )

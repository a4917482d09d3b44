"""Rate-limited processing of an invoice file backlog, with an audit record for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import length_or_zero, sum_or_zero
from tillstream.functions.text import has_content
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import FLATTENED_PATHS, ITEMS, flatten
from tillstream.operators.literals import literal_table
from tillstream.schemas import FLAT_LINE, LONG, TEXT, build_struct
from tillstream.sinks.folders import BatchFolder
from tillstream.sources.files import ONE_FILE_PER_BATCH, Dataset, Intake
from tillstream.streaming.launch import (
    ONE_MINUTE_INTERVAL,
    StreamSettings,
    start_foreach_batch_query,
)

AUDIT_RECORD = build_struct(
    file_name=TEXT, batch_no=LONG, record_count=LONG, line_count=LONG
)


def audit_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the audit sink of :func:`start_backlog_flattening`."""
    return BatchFolder(spark, path, AUDIT_RECORD, "json")


def start_backlog_flattening(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    audit_output: str,
    settings: StreamSettings,
    stream_options: Intake = ONE_FILE_PER_BATCH,
) -> StreamingQuery:
    """Flatten one JSON Lines file per micro-batch, oldest first, into the JSON directory ``output``.

    The trigger interval is one minute unless overridden in ``settings``. Each batch writes an audit record with
    the file name and the counts of non-blank input lines and output rows, both observed during the write.
    If every file is split into the same number of parts, set ``stream_options`` to read that many per batch.
    """
    line_sink = BatchFolder(spark, output, FLAT_LINE, "json")
    audit_sink = audit_folder(spark, audit_output)
    # Read as text so that a file containing only blank lines still gets an audit record.
    text_dataset = Dataset(
        "text", dataset.path, dataset.options, build_struct(value=TEXT)
    )
    invoices = decode_invoices(
        text_dataset.stream(spark, stream_options, file_name=True),
        *FLATTENED_PATHS,
        keep=["file_name", has_content("value").alias("is_record")],
        payload="value",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.max("file_name").alias("file_name"),
            F.count_if("is_record").alias("records"),
            sum_or_zero(length_or_zero(ITEMS)).alias("lines"),
        )
        line_sink.add(flatten(observed_df), batch_id)
        audit_record = (
            observation.get["file_name"],
            batch_id,
            observation.get["records"],
            observation.get["lines"],
        )
        audit_sink.add(literal_table(spark, [audit_record], AUDIT_RECORD), batch_id)

    return start_foreach_batch_query(
        invoices,
        process_batch,
        settings,
        "flatten_backlog",
        interval=ONE_MINUTE_INTERVAL,
    )

"""Repair and republish quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import length_or_zero
from tillstream.functions.payloads import to_compact_json
from tillstream.functions.repairs import repair_payload
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import ITEMS
from tillstream.schemas import (
    INVOICE,
    QUARANTINED_RECORD,
    RECORD_POSITION,
    TEXT,
    build_struct,
)
from tillstream.sinks.folders import BatchFolder
from tillstream.sources.topics import Topic
from tillstream.streaming.launch import (
    StreamSettings,
    fan_out,
    start_foreach_batch_query,
)

PASSED = "passed"


def repair_records(records: DataFrame) -> DataFrame:
    """Add each record's repaired ``invoice`` and its validation ``outcome`` after the repair.

    The outcome is the first match among ``not_json``, ``mistyped``, ``no_number``, ``no_items`` and ``passed``.
    """
    repair_result = F.inline(
        F.array(repair_payload("record_value", INVOICE, ["CreatedTime"]))
    ).alias("invoice", "mistyped")
    outcome = (
        F.when(F.col("mistyped").isNull(), "not_json")
        .when(F.col("mistyped"), "mistyped")
        .when(F.col("invoice.InvoiceNumber").isNull(), "no_number")
        .when(length_or_zero(f"invoice.{ITEMS}") == 0, "no_items")
        .otherwise(PASSED)
    )
    return (
        records.select("*", repair_result)
        .withColumn("outcome", outcome)
        .drop("mistyped")
    )


def dead_letter_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for records that :func:`start_redrive` can't repair."""
    return BatchFolder(spark, path, build_struct(QUARANTINED_RECORD, outcome=TEXT))


def start_redrive(
    quarantined: DataFrame, topic: Topic, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Publish repaired records to ``topic`` and append unrepairable records, unchanged, to ``output``.

    Each message holds a valid invoice and is keyed by its source record's partition and offset. The quarantine
    is never modified, and a rerun from the same checkpoint processes only new records.
    """
    dead_letter_sink = dead_letter_folder(quarantined.sparkSession, output)
    is_valid = F.col("outcome") == PASSED
    validated = repair_records(quarantined).withColumns(
        {
            "key": F.concat_ws(":", *RECORD_POSITION),
            "value": F.when(is_valid, to_compact_json("invoice.*")),
        }
    )
    write_batch = fan_out(
        lambda batch_df, batch_id: dead_letter_sink.add(
            batch_df.filter(~is_valid), batch_id
        ),
        lambda batch_df, batch_id: topic.send(batch_df.filter(is_valid), batch_id),
    )
    return start_foreach_batch_query(
        validated.drop("invoice"), write_batch, settings, "redrive"
    )


def read_redriven_invoices(records: DataFrame) -> DataFrame:
    """Decode invoices published by :func:`start_redrive`, with each source record's partition and offset."""
    key_parts = F.split(F.col("record_key").cast("string"), ":")
    return decode_invoices(
        records,
        keep=[
            key_parts[i].cast("long").alias(name)
            for i, name in enumerate(RECORD_POSITION)
        ],
    )

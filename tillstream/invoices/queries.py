"""Queries that run the invoice jobs against the tables in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import length_or_zero, sum_or_zero
from tillstream.invoices import (
    archiving,
    backlog,
    compaction,
    flattening,
    lateness,
    tracing,
    versions,
)
from tillstream.invoices.decoding import decode_envelopes, decode_invoices
from tillstream.invoices.lines import (
    FLATTENED_PATHS,
    HEADER_PATHS,
    ITEMS,
    flatten,
    flatten_envelopes,
)
from tillstream.operators.nested import (
    expand_struct,
    explode_array,
    flatten_all,
    select_nested_fields,
)
from tillstream.schemas import (
    FLAT_LINE,
    INVOICE,
    INVOICE_SCALARS,
    RECORD_POSITION,
    TEXT,
    project_schema,
    build_struct,
)
from tillstream.sinks.folders import read_folder
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.landing import original_file_name
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table, read_texts
from tillstream.sources.topics import INVOICE_TOPIC
from tillstream.streaming.launch import start_file_sink_query
from tillstream.streaming.supervisor import await_queries


def flatten_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive to one row per line item in a single batch job."""
    return flatten(read_table(spark, data_dir, "invoices"))


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and delivery area of each archived invoice. The area is null for takeaway invoices."""
    return select_nested_fields(read_table(spark, data_dir, "invoices"), *HEADER_PATHS)


def numbered_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line item with its invoice number and its position in the invoice."""
    invoice_items = read_table(spark, data_dir, "invoices").select(
        "InvoiceNumber", ITEMS
    )
    return expand_struct(
        explode_array(invoice_items, ITEMS, "item", place="item_no"), "item"
    )


def delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived invoice's number with its five address fields as top-level columns."""
    addresses = read_table(spark, data_dir, "invoices").select(
        "InvoiceNumber", "DeliveryAddress"
    )
    return expand_struct(addresses, "DeliveryAddress")


def decode_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the topic and return each record's scalar invoice fields, partition and offset."""
    records = read_texts(spark, data_dir, "invoice_topic")
    return decode_invoices(records, keep=RECORD_POSITION, schema=INVOICE_SCALARS)


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the topic, decode each invoice into a struct column and flatten it."""
    records = read_texts(spark, data_dir, "invoice_topic")
    return flatten_envelopes(
        decode_envelopes(records, schema=project_schema(INVOICE, *FLATTENED_PATHS))
    )


def flatten_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file flattening job on the landed invoice files and return its JSON output."""
    with Replay(spark, data_dir) as replay:
        files = replay.invoice_files()
        await_queries(
            flattening.start_file_flattening(
                spark, files, replay.output, replay.settings, Intake()
            )
        )
    return read_folder(spark, replay.output, FLAT_LINE, "json")


def flatten_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file flattening job on the archive files and return its Parquet output."""
    with Replay(spark, data_dir) as replay:
        files = replay.dataset("invoices")
        await_queries(
            flattening.start_file_flattening(
                spark, files, replay.output, replay.settings, Intake()
            )
        )
    return read_folder(spark, replay.output, FLAT_LINE)


def flatten_inferred_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed files to one row per line item, inferring a column for every key found in any file."""
    with Replay(spark, data_dir) as replay:
        files = replay.invoice_files().inferred(spark)
        schema = flatten_all(files.read(spark)).schema
        await_queries(
            flattening.start_file_flattening(
                spark, files, replay.output, replay.settings, Intake(), all_fields=True
            )
        )
    return read_folder(spark, replay.output, schema, "json")


def flatten_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic flattening job on the invoice topic and return its JSON output."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            flattening.start_topic_flattening(
                replay.records(), replay.output, replay.settings
            )
        )
    return read_folder(spark, replay.output, FLAT_LINE, "json")


def ingest_one_file_per_batch(
    spark: SparkSession, data_dir: str, interval: str = "250 milliseconds"
) -> DataFrame:
    """Ingest one landed file per ``interval``, oldest first, and return each file's batch, invoice count and line count."""
    with Replay(spark, data_dir) as replay:
        (files, stream_options), audit_path = (
            replay.invoice_files_one_by_one(),
            replay.path("receipts"),
        )
        settings = replace(replay.settings, interval=interval)
        await_queries(
            backlog.start_backlog_flattening(
                spark, files, replay.output, audit_path, settings, stream_options
            )
        )
    return (
        backlog.audit_folder(spark, audit_path)
        .read()
        .withColumn("file_name", original_file_name("file_name"))
    )


def trace_interval_batches(
    spark: SparkSession, data_dir: str, interval: str = "2 seconds"
) -> DataFrame:
    """Replay the topic in chunks with a fixed trigger interval and return each record's batch number and time."""
    with Replay(spark, data_dir) as replay:
        replay.settings, log_path = replace(
            replay.settings, interval=interval
        ), replay.path("log")
        replay.deliver_in_order(
            lambda records, settings: tracing.start_traced_flattening(
                records, replay.output, log_path, settings
            ),
            5,
        )
    return tracing.batch_log(spark, log_path).read()


def ingest_and_remove_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and delete the files in a temporary landing folder, returning row counts and removal status per file."""
    with Replay(spark, data_dir) as replay:
        landing = replay.landing_folder("invoice_files").land()
        stream_options = Intake(
            files_per_batch=max(len(landing.landed) // 3, 1), cleanup="delete"
        )
        files = Dataset("json", landing.path, schema=INVOICE)
        await_queries(
            archiving.start_file_archiving(
                spark, files, replay.output, replay.settings, stream_options
            )
        )
        landed_files = landing.inventory()
    stored_by_file = read_folder(
        spark, replay.output, build_struct(INVOICE, file_name=TEXT)
    ).groupBy("file_name")
    row_counts = stored_by_file.agg(
        F.count("*").alias("stored"), F.count("InvoiceNumber").alias("numbered")
    )
    return (
        landed_files.unionByName(row_counts, allowMissingColumns=True)
        .groupBy(original_file_name("file_name").alias("file_name"))
        .agg(
            sum_or_zero("stored").alias("stored_rows"),
            sum_or_zero("numbered").alias("numbered_rows"),
            F.bool_and("gone").alias("removed"),
        )
    )


def backfill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic twice and return the table of flattened lines by day. The backfill is idempotent."""
    with Replay(spark, data_dir) as replay:
        for _ in range(2):
            flattening.backfill_lines(
                read_texts(spark, data_dir, "invoice_topic"), replay.output
            )
    return read_folder(spark, replay.output, flattening.BACKFILLED_LINE)


def decode_topic_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into a typed, nested invoice with its partition and offset."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            archiving.start_topic_decoding(
                replay.records(), replay.output, replay.settings
            )
        )
    return read_folder(spark, replay.output, archiving.INVOICE_WITH_OFFSET)


def publish_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic and return each message with its decoded invoice."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(INVOICE_TOPIC)
        await_queries(
            archiving.start_publishing(
                replay.stream("invoices"), topic, replay.settings
            )
        )
    return decode_invoices(
        topic.read(spark), keep=[F.col("record_value").cast("string").alias("value")]
    )


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the archive and return the current version and origin of each invoice."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            versions.start_archive_merge(
                replay.table("invoices"),
                replay.records(),
                replay.output,
                replay.settings,
            )
        )
    current_invoices = versions.current_invoices_table(spark, replay.output).read()
    line_count = length_or_zero(ITEMS).alias("line_count")
    return current_invoices.select(
        "InvoiceNumber", "CreatedTime", "TotalAmount", "origin", "StoreID", line_count
    )


def upsert_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's invoices and return the numbered, flattened lines of each one's current version."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            versions.start_line_upsert(replay.records(), replay.output, replay.settings)
        )
    return versions.CurrentLinesTable(spark, replay.output).lines()


def compact_flat_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive to flattened JSON, compact it and return the line count, revenue and file count per day."""
    with Replay(spark, data_dir) as replay:
        staging_path = replay.new_folder("flat").path
        lines = flatten(replay.stream_in_batches("invoices", 3))
        await_queries(
            start_file_sink_query(
                lines, staging_path, replay.settings, "flatten_archive", "json"
            )
        )
        compaction.compact_lines(spark, staging_path, replay.output)
    return compaction.describe_days(spark, replay.output)


def stream_dedupe_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's invoices and return the key, partition and offset of each retained record."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            archiving.start_deduplication(
                replay.records(), replay.output, replay.settings
            )
        )
    deduplicated = read_folder(spark, replay.output, archiving.INVOICE_WITH_OFFSET)
    return deduplicated.select(*archiving.DEDUP_KEY, *RECORD_POSITION)


def stream_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic's line items with their store, category, list price and discount."""
    with Replay(spark, data_dir) as replay:
        stores = replay.table("stores")
        products = replay.table("products")
        await_queries(
            flattening.start_line_enrichment(
                replay.records(), stores, products, replay.output, replay.settings
            )
        )
    return read_folder(spark, replay.output, flattening.ENRICHED_LINE)


def stream_late_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that arrive more than an hour behind the event times already seen on their partition."""
    with Replay(spark, data_dir) as replay:
        late_path = replay.path("late")
        replay.deliver_in_order(
            lambda records, settings: lateness.start_late_routing(
                records, replay.output, late_path, settings
            )
        )
    late_records = lateness.late_folder(spark, late_path).read()
    return late_records.select(
        *RECORD_POSITION, "InvoiceNumber", "CreatedTime", "behind_ms"
    )

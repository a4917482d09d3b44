"""Data quality checks that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import ITEMS, flatten
from tillstream.operators import compare
from tillstream.operators.inference import type_label
from tillstream.operators.literals import literal_table
from tillstream.operators.profile import profile_columns
from tillstream.quality import (
    amounts,
    lags,
    offsets,
    payloads,
    redrive,
    routes,
    sampling,
    tills,
)
from tillstream.schemas import INVOICE, INVOICE_SCALARS, RECORD_POSITION
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_raw_table, read_table, read_texts
from tillstream.sources.topics import INVOICE_TOPIC
from tillstream.streaming.supervisor import await_queries


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored schemas of the archive (left) and the ledger (right), column by column."""
    left, right = (
        read_raw_table(spark, data_dir, name).schema
        for name in ("invoices", "invoice_ledger")
    )
    rows = [
        (
            match.name,
            *[
                field and type_label(field.dataType)
                for field in (match.left, match.right)
            ],
            match.status,
        )
        for match in compare.match_columns(left, right, check_nullability=False)
    ]
    return literal_table(
        spark,
        rows,
        "column_name string, left_type string, right_type string, status string",
    )


def sort_canonically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's invoice fields in invoice schema order, with rows sorted and numbered."""
    return compare.canonical_order(
        read_table(spark, data_dir, "invoice_ledger"), INVOICE_SCALARS.names
    )


def diff_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of scalar invoice fields whose counts differ between the archive (left) and the ledger."""
    return compare.diff_rows(*_read_archive_and_ledger(spark, data_dir))


def diff_changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each invoice that differ between the archive (left) and the ledger (right)."""
    return compare.diff_cells(
        *_read_archive_and_ledger(spark, data_dir), key="InvoiceNumber"
    )


def diff_nested_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices found only in the topic or only in the files per invoice number, comparing all fields."""
    has_non_null_field = F.greatest(
        *[F.col(name).isNotNull() for name in INVOICE.names]
    )
    topic_invoices, file_invoices = (
        feed.filter(has_non_null_field) for feed in _read_invoice_feeds(spark, data_dir)
    )
    unmatched_counts = compare.count_unmatched_rows(
        topic_invoices, file_invoices, by=["InvoiceNumber"]
    )
    return unmatched_counts.toDF("InvoiceNumber", "only_topic", "only_files")


def reconcile_lines_with_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic invoices whose line items are missing or don't sum to the notification total."""
    records = read_texts(spark, data_dir, "invoice_topic")
    invoices = decode_invoices(
        records, "InvoiceNumber", "TotalAmount", f"{ITEMS}.TotalValue"
    )
    return amounts.find_unreconciled_invoices(invoices)


def trace_invoice_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each invoice number in the archive, the ledger, the topic and the landed files."""
    sources = (
        *_read_archive_and_ledger(spark, data_dir),
        *_read_invoice_feeds(spark, data_dir, "InvoiceNumber"),
    )
    return routes.count_arrivals(
        dict(zip(("in_archive", "in_ledger", "in_topic", "in_files"), sources))
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarantine job and return each rejected record's partition, offset, reason and payload size."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            payloads.start_quarantine(
                replay.records(),
                replay.output,
                replay.path("rejected"),
                replay.settings,
            )
        )
    rejected = payloads.quarantine_folder(spark, replay.path("rejected")).read()
    payload_size = F.octet_length("record_value").cast("long")
    return rejected.select(
        *RECORD_POSITION, "reason", payload_size.alias("payload_bytes")
    )


def redrive_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive quarantined records and return the repaired invoice or the failure reason for each."""
    with Replay(spark, data_dir) as replay:
        topic = replay.new_topic(INVOICE_TOPIC)
        await_queries(
            redrive.start_redrive(
                replay.stream("invoice_quarantine"),
                topic,
                replay.output,
                replay.settings,
            )
        )
    redriven = redrive.read_redriven_invoices(topic.read(spark)).withColumn(
        "outcome", F.lit(redrive.PASSED)
    )
    dead_letters = (
        redrive.dead_letter_folder(spark, replay.output)
        .read()
        .select(*RECORD_POSITION, "outcome")
    )
    return dead_letters.unionByName(redriven, allowMissingColumns=True)


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from sale to first delivery on the topic, and from first delivery to redeliveries."""
    return lags.compute_delivery_lags(read_texts(spark, data_dir, "invoice_topic"))


def validate_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent line values, totals, item counts and taxes in the archive."""
    return amounts.find_arithmetic_violations(read_table(spark, data_dir, "invoices"))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON keys on the topic that are missing from the invoice schema, with their first and last day seen."""
    return payloads.find_unknown_keys(read_texts(spark, data_dir, "invoice_topic"))


def profile_flat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew for each column of the archive's flattened line items."""
    return profile_columns(flatten(read_table(spark, data_dir, "invoices")))


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load, offset gaps and out-of-order timestamps of each topic partition."""
    return offsets.audit_offsets(read_table(spark, data_dir, "invoice_topic"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived invoices whose total is an outlier for their store."""
    return amounts.find_amount_outliers(read_table(spark, data_dir, "invoices"))


def stream_match_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topic records to landed file lines and return the matches plus each side's unmatched rows."""
    with Replay(spark, data_dir) as replay:
        matcher = routes.RouteMatcher(spark, replay.output, replay.settings)
        await_queries(matcher.start(replay.records(), replay.stream("invoice_files")))
    return matcher.report()


def sample_invoices_for_audit(
    spark: SparkSession, data_dir: str, share: float = 0.02, seed: int = 0
) -> DataFrame:
    """Sample a reproducible random ``share`` of the archived invoices, stratified by store."""
    return sampling.draw_audit_sample(
        read_table(spark, data_dir, "invoices"), share, seed
    )


def detect_unusual_tills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all till-days in the archive by their deviation from the till's baseline."""
    return tills.rank_till_days(read_table(spark, data_dir, "invoices"))


def _read_archive_and_ledger(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = (
        read_table(spark, data_dir, name) for name in ("invoices", "invoice_ledger")
    )
    return [table.select(*INVOICE_SCALARS.names) for table in tables]


def _read_invoice_feeds(
    spark: SparkSession, data_dir: str, *fields: str
) -> list[DataFrame]:
    """Read and decode invoices from the topic and from the landed files."""
    return [
        decode_invoices(read_texts(spark, data_dir, name), *fields, payload=payload_col)
        for name, payload_col in (
            ("invoice_topic", "record_value"),
            ("invoice_files", "line_text"),
        )
    ]

"""Upsert jobs that keep only the latest version of each invoice, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from tillstream.functions.numbers import length_or_zero
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import FLATTENED_PATHS, ITEMS, flatten
from tillstream.operators.groups import latest_per_key
from tillstream.schemas import (
    FLAT_LINE,
    INT,
    INVOICE,
    RECORD_POSITION,
    TEXT,
    TOPIC_RECORD,
    project_schema,
    build_struct,
)
from tillstream.sinks.parts import hash_partition_id
from tillstream.sinks.tables import INITIAL_LOAD, KeyedTable, VersionedTable
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

# Among records with the same invoice number, the one that sorts highest by these columns is the current version.
RECORD_METADATA_COLUMNS = ("record_time", *RECORD_POSITION)
VERSION_ORDER = ("CreatedTime", *RECORD_METADATA_COLUMNS)


def decode_versioned_invoices(records: DataFrame, *fields: str) -> DataFrame:
    """Decode topic records into invoices with ``fields`` and the version columns, dropping null invoice numbers."""
    invoices = decode_invoices(
        records, "InvoiceNumber", "CreatedTime", *fields, keep=RECORD_METADATA_COLUMNS
    )
    return invoices.filter(F.col("InvoiceNumber").isNotNull())


class _InvoiceNumberPartitioning(KeyedTable):
    """Co-locates each range of 1,000 invoice numbers in one partition, since batches hold mostly consecutive numbers."""

    def part(self) -> Column:
        return hash_partition_id(
            self.root, F.expr("left(InvoiceNumber, length(InvoiceNumber) - 3)")
        )


class _InvoiceTable(_InvoiceNumberPartitioning, VersionedTable):
    """Table of complete invoices that retains the highest version of each."""


def current_invoices_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table written by :func:`start_archive_merge`."""
    version_order = ["CreatedTime", "TotalAmount", F.col("origin") == "archive"]
    return _InvoiceTable(
        spark,
        path,
        build_struct(INVOICE, origin=TEXT),
        ["InvoiceNumber"],
        version_order,
    )


def start_archive_merge(
    archive: DataFrame, records: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Load ``archive`` and upsert the topic's records, keeping one complete invoice per invoice number.

    The latest ``CreatedTime`` takes precedence, then the highest total, then the archive, so a resend is a no-op.
    ``origin`` records the source of the retained version. The archive is loaded only on the first start.
    """
    table = current_invoices_table(records.sparkSession, output_path)

    def prepare_for_merge(invoices: DataFrame, origin: str) -> DataFrame:
        return invoices.filter(F.col("InvoiceNumber").isNotNull()).withColumn(
            "origin", F.lit(origin)
        )

    if table.is_new():
        table.add(prepare_for_merge(archive, "archive"), INITIAL_LOAD)
    return start_foreach_batch_query(
        prepare_for_merge(decode_invoices(records), "topic"),
        table.add,
        settings,
        "merge_archive",
    )


def get_latest_lines(invoices: DataFrame) -> DataFrame:
    """Return the flattened lines of each invoice's latest version by ``VERSION_ORDER``, numbered by ``item_no``.

    A version without items produces a tombstone row with a null ``item_no``, which supersedes older versions' lines.
    """
    has_items = length_or_zero(ITEMS) > 0
    padded_invoices = latest_per_key(
        invoices, ["InvoiceNumber"], VERSION_ORDER
    ).withColumns(
        {
            "has_items": has_items,
            ITEMS: F.when(has_items, F.col(ITEMS)).otherwise(F.array(F.lit(None))),
        }
    )
    lines = flatten(
        padded_invoices, keep=[*RECORD_METADATA_COLUMNS, "has_items"], place="item_no"
    )
    return lines.withColumn(
        "item_no", F.when(F.col("has_items"), F.col("item_no"))
    ).drop("has_items")


class CurrentLinesTable(_InvoiceNumberPartitioning):
    """Stores :func:`get_latest_lines` output across batches, plus any ``extra`` columns. Newer versions replace older ones."""

    def __init__(self, spark: SparkSession, path: str, **extra: DataType):
        schema = build_struct(
            FLAT_LINE,
            project_schema(TOPIC_RECORD, *RECORD_METADATA_COLUMNS),
            item_no=INT,
            **extra,
        )
        super().__init__(spark, path, schema, ["InvoiceNumber"])

    def lines(self) -> DataFrame:
        """Return the current flattened lines with their ``item_no``, excluding tombstones."""
        return (
            self.read()
            .filter(F.col("item_no").isNotNull())
            .drop(*RECORD_METADATA_COLUMNS)
        )

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Each side holds at most one version of an invoice, so window partitions stay small.
        combined = existing.withColumn("_fresh", F.lit(False)).unionByName(
            updates.withColumn("_fresh", F.lit(True))
        )
        newest_first = Window.partitionBy("InvoiceNumber").orderBy(
            *map(F.desc, (*VERSION_ORDER, "_fresh"))
        )
        return combined.withColumn("_rank", F.rank().over(newest_first)).filter(
            F.col("_rank") == 1
        )


def start_line_upsert(
    records: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the flattened lines of each invoice's latest version. Corrections replace lines; resends add none."""
    table = CurrentLinesTable(records.sparkSession, output_path)

    def upsert(invoices: DataFrame, batch_id: int) -> None:
        table.add(get_latest_lines(invoices), batch_id)

    return start_foreach_batch_query(
        decode_versioned_invoices(records, *FLATTENED_PATHS),
        upsert,
        settings,
        "upsert_lines",
    )

"""Flatten nested invoices to one row per line item. Works on both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.times import is_plausible_time, utc_day
from tillstream.invoices.decoding import decode_invoices
from tillstream.operators.nested import (
    expand_struct,
    explode_array,
    select_nested_fields,
)
from tillstream.schemas import FLAT_LINE, LINE_ADDRESS, LINE_HEADER, LINE_ITEM

ITEMS = "InvoiceLineItems"
HEADER_PATHS = (*LINE_HEADER, *(f"DeliveryAddress.{name}" for name in LINE_ADDRESS))
FLATTENED_PATHS = (*HEADER_PATHS, ITEMS)


def flatten(
    invoices: DataFrame, keep: Sequence[str] = (), place: str | None = None
) -> DataFrame:
    """Return one row per line item with the 15 ``FLAT_LINE`` columns, followed by the ``keep`` columns.

    Invoices without items produce no rows. A missing address or a null item produces null fields. Rows are not
    validated or deduplicated. If set, ``place`` names a final column with the item's 1-based position in its invoice.
    """
    items = explode_array(
        select_nested_fields(invoices, *FLATTENED_PATHS, *keep), ITEMS, "item", place
    )
    return select_nested_fields(
        expand_struct(items, "item"),
        *FLAT_LINE.names,
        *keep,
        *([place] if place else []),
    )


def flatten_envelopes(envelopes: DataFrame, column: str = "value") -> DataFrame:
    """Apply :func:`flatten` to invoices stored in a single struct column."""
    return flatten(envelopes.select(f"{column}.*"))


def flatten_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`flatten` to topic records, decoding only the required fields."""
    return flatten(decode_invoices(records, *FLATTENED_PATHS, keep=keep), keep)


def nest(lines: DataFrame) -> DataFrame:
    """Reverse :func:`flatten`, returning one row per distinct header with its ``line_count`` and sorted items.

    Once flattened, a resent invoice is indistinguishable from a longer one, so duplicate items are preserved.
    """
    by_header = lines.groupBy(*LINE_HEADER, *LINE_ADDRESS)
    items = F.sort_array(F.collect_list(F.struct(*LINE_ITEM.names)))
    return by_header.agg(F.count("*").alias("line_count"), items.alias(ITEMS))


def explode_line_items(
    invoices: DataFrame, *fields: str, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return one row per line item with only the given item ``fields``, so Parquet scans can prune the rest."""
    field_arrays = [F.col(ITEMS)[name].alias(name) for name in fields]
    return invoices.select(*keep, F.inline(F.arrays_zip(*field_arrays)).alias(*fields))


def explode_items_with_code(
    invoices: DataFrame, *fields: str, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Apply :func:`explode_line_items` with ``ItemCode`` included, dropping items where it is null."""
    return explode_line_items(invoices, "ItemCode", *fields, keep=keep).filter(
        F.col("ItemCode").isNotNull()
    )


def with_valid_sale_day(invoices: DataFrame) -> DataFrame:
    """Filter to invoices with a plausible ``CreatedTime`` and add its UTC date as ``sale_day``."""
    return invoices.filter(is_plausible_time("CreatedTime")).withColumn(
        "sale_day", utc_day("CreatedTime")
    )

"""Jobs that flatten invoices from files or a topic into directories of line items.

All jobs are stateless, and the streaming queries don't shuffle. They resume after a restart without losing or
duplicating rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from tillstream.functions.times import utc_day_of
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import (
    FLATTENED_PATHS,
    ITEMS,
    flatten,
    flatten_records,
    explode_line_items,
    nest,
)
from tillstream.operators.joins import lookup_join
from tillstream.operators.nested import flatten_all
from tillstream.schemas import (
    DOUBLE,
    FLAT_LINE,
    INVOICE,
    TEXT,
    project_schema,
    build_struct,
    with_leaf_types,
)
from tillstream.sinks.folders import read_folder, overwrite_partitions
from tillstream.sources.files import ONE_FILE_PER_BATCH, Dataset, Intake
from tillstream.streaming.launch import (
    ONE_MINUTE_INTERVAL,
    StreamSettings,
    start_file_sink_query,
)

BACKFILLED_LINE = build_struct(FLAT_LINE, record_day=DateType())

_ITEM_PRICE_FIELDS = ("ItemCode", "ItemPrice", "ItemQty", "TotalValue")
ENRICHED_LINE = build_struct(
    project_schema(FLAT_LINE, "InvoiceNumber", "StoreID", *_ITEM_PRICE_FIELDS),
    store_name=TEXT,
    store_format=TEXT,
    category=TEXT,
    list_price=DOUBLE,
    discount=DOUBLE,
)


def start_file_flattening(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    settings: StreamSettings,
    stream_options: Intake = ONE_FILE_PER_BATCH,
    all_fields: bool = False,
) -> StreamingQuery:
    """Flatten incoming JSON or Parquet invoice files into files of the same format.

    By default, the job processes one file per minute. It writes the 15 ``FLAT_LINE`` columns using the dataset's
    types, including columns missing from an inferred schema because the first files had no address.
    With ``all_fields``, it writes every field of the dataset's schema instead.
    """
    if dataset.schema is None:
        dataset = dataset.inferred(spark)
    if all_fields:
        lines = flatten_all(dataset.stream(spark, stream_options))
    else:
        read_schema = with_leaf_types(
            project_schema(INVOICE, *FLATTENED_PATHS), dataset.schema
        )
        lines = flatten(
            replace(dataset, schema=read_schema).stream(spark, stream_options)
        )
    return start_file_sink_query(
        lines,
        output,
        settings,
        f"flatten_{dataset.format}_files",
        dataset.format,
        ONE_MINUTE_INTERVAL,
    )


def start_topic_flattening(
    records: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Flatten a stream of topic records and append the line items to a JSON directory, once a minute by default."""
    return start_file_sink_query(
        flatten_records(records),
        output,
        settings,
        "flatten_topic",
        "json",
        ONE_MINUTE_INTERVAL,
    )


def backfill_lines(records: DataFrame, output: str) -> None:
    """Flatten a batch read of the topic into a Parquet table partitioned by the UTC ``record_day``.

    A rerun overwrites only the partitions that it covers.
    """
    lines = flatten_records(
        records.withColumn("record_day", utc_day_of("record_time")), keep=["record_day"]
    )
    # Rebalance to avoid small files while still splitting skewed days across several tasks.
    overwrite_partitions(lines.hint("rebalance", "record_day"), output, "record_day")


def nest_folder(
    spark: SparkSession, source: str, output: str, format: str = "json"
) -> None:
    """Rebuild nested invoices from the committed line items in ``source`` into a new Parquet directory, ``output``."""
    nest(read_folder(spark, source, FLAT_LINE, format)).write.parquet(output)


def enrich_lines(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Add store and product details and the discount from the list price. Unmatched join keys produce nulls."""
    store_details = stores.select(
        "StoreID",
        F.col("storename").alias("store_name"),
        F.col("storeformat").alias("store_format"),
    )
    product_details = products.select(
        "ItemCode", "category", F.col("listprice").alias("list_price")
    )
    joined = lookup_join(
        lookup_join(lines, store_details, ["StoreID"]), product_details, ["ItemCode"]
    )
    discount = (F.col("list_price") - F.col("ItemPrice")) * F.col("ItemQty")
    return joined.withColumn("discount", discount).select(*ENRICHED_LINE.names)


def start_line_enrichment(
    records: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Enrich the line items from a stream of topic records and append them to a Parquet directory."""
    header_fields = ["InvoiceNumber", "StoreID"]
    invoices = decode_invoices(
        records, *header_fields, *[f"{ITEMS}.{name}" for name in _ITEM_PRICE_FIELDS]
    )
    enriched = enrich_lines(
        explode_line_items(invoices, *_ITEM_PRICE_FIELDS, keep=header_fields),
        stores,
        products,
    )
    return start_file_sink_query(enriched, output, settings, "enrich_lines")

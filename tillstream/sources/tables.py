"""Readers for the tables in a data directory, each a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillstream.schemas import (
    DOUBLE,
    FILE_LINE,
    INSTANT,
    INVOICE,
    INVOICE_SCALARS,
    LONG,
    QUARANTINED_RECORD,
    TEXT,
    TOPIC_RECORD,
    build_struct,
)
from tillstream.storage import Location

_MIN_BYTES_PER_TASK = 256 * 2**10
_LEDGER_SCALARS = StructType(
    [
        StructField(field.name, LONG) if field.name == "NumberOfItems" else field
        for field in INVOICE_SCALARS
    ]
)

TABLE_SCHEMAS = {
    "invoices": INVOICE,
    "invoice_ledger": build_struct(_LEDGER_SCALARS, TaxableAmount=DOUBLE),
    "invoice_topic": TOPIC_RECORD,
    "invoice_quarantine": QUARANTINED_RECORD,
    "invoice_files": FILE_LINE,
    "card_files": FILE_LINE,
    "text_lines": build_struct(line_id=LONG, sent_at=INSTANT, line_text=TEXT),
    "documents": build_struct(doc_id=LONG, text=TEXT),
    "stores": build_struct(
        StoreID=TEXT, storename=TEXT, city=TEXT, statename=TEXT, storeformat=TEXT
    ),
    "products": build_struct(
        ItemCode=TEXT, ItemDescription=TEXT, category=TEXT, listprice=DOUBLE
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, restoring the casing of column names stored in lowercase."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition if needed to parse or tokenize text in parallel."""
    return ensure_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source file at ``path`` has too few row groups to use the available cores.

    Each Parquet row group is read by one task, so a table with a single row group would be parsed on
    a single core. Tables with enough row groups, which includes all large ones, are returned unchanged.
    """
    location = Location(df.sparkSession, path)
    if location.is_file() and (num_tasks := estimate_task_count(location)) > 2 * max(
        location.row_groups(), 1
    ):
        return df.repartition(num_tasks)
    return df


def estimate_task_count(location: Location) -> int:
    """Estimate how many parallel tasks to use for a table: one per core, or fewer for very small tables."""
    return max(
        min(
            location.spark.sparkContext.defaultParallelism,
            location.size() // _MIN_BYTES_PER_TASK,
        ),
        1,
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the column names, types and order stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))

"""Example queries that run the sources against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.inference import schema_paths, type_label
from tillstream.operators.literals import literal_table
from tillstream.sources.catalog import Catalog
from tillstream.sources.replay import Replay
from tillstream.sources.stock import summarize_datasets


def catalog_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV, JSON and Parquet datasets by name and report their formats, column counts and row counts."""
    with Replay(spark, data_dir) as replay:
        catalog = Catalog(
            {
                "sample": replay.card_files(),
                "invoices_json": replay.invoice_files(),
                "invoices_parquet": replay.dataset("invoices"),
            }
        )
        return summarize_datasets(spark, catalog)


def infer_invoice_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the invoice file stream and return each field path with its data type."""
    with Replay(spark, data_dir) as replay:
        stream_df = replay.invoice_files().inferred(spark).stream(spark)
    paths = [
        (path, type_label(data_type))
        for path, data_type in schema_paths(stream_df.schema)
    ]
    return literal_table(spark, paths, "path string, data_type string")

"""A topic archive that supports additive schema evolution between runs without rewriting existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.invoices.decoding import decode_invoices
from tillstream.operators.inference import schema_paths, type_label
from tillstream.operators.literals import literal_table
from tillstream.schemas import INVOICE, RECORD_POSITION
from tillstream.sinks.folders import appearing, read_folder
from tillstream.storage import Location
from tillstream.streaming.launch import StreamSettings, start_file_sink_query


def start_evolving_archive(
    records: DataFrame,
    output: str,
    settings: StreamSettings,
    schema: StructType = INVOICE,
) -> StreamingQuery:
    """Decode records using ``schema`` and append them to Parquet with their partition, offset and ``schema_version``.

    Versions start at 1. Later runs may add fields at any nesting level. Dropping an existing field or
    changing its type raises ValueError before anything is written.
    """
    spark = records.sparkSession
    versions_dir = _get_versions_location(spark, output)
    invoices = decode_invoices(records, keep=RECORD_POSITION, schema=schema)
    version = len(versions_dir.names())
    output_schema = invoices.withColumn("schema_version", F.lit(0)).schema.toNullable()
    stored_fields = _get_typed_paths(_read_latest_schema(versions_dir))
    output_fields = _get_typed_paths(output_schema)
    if incompatible_fields := sorted(stored_fields - output_fields):
        raise ValueError(
            f"the schema drops or retypes what {output} stores: {', '.join(map(' '.join, incompatible_fields))}"
        )
    if output_fields != stored_fields:
        version += 1
        with appearing(versions_dir, str(version)) as schema_dir:
            literal_table(spark, [], output_schema).write.parquet(schema_dir.path)
    return start_file_sink_query(
        invoices.withColumn("schema_version", F.lit(version)),
        output,
        settings,
        "evolving_archive",
    )


def read_evolving_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with its latest schema. A field is null in rows written before it was added."""
    return read_folder(
        spark, path, _read_latest_schema(_get_versions_location(spark, path))
    )


def _get_versions_location(spark: SparkSession, path: str) -> Location:
    """Return the schema versions directory. Each version is an empty table, so lookups don't open data files."""
    return Location(spark, path) / "_schemas"


def _read_latest_schema(versions_dir: Location) -> StructType:
    version = len(versions_dir.names())
    return (
        versions_dir.spark.read.parquet(f"{versions_dir.path}/{version}").schema
        if version
        else StructType()
    )


def _get_typed_paths(schema: StructType) -> set[tuple[str, str]]:
    return {(path, type_label(data_type)) for path, data_type in schema_paths(schema)}

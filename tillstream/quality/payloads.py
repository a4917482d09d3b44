"""Detect issues that permissive JSON parsing hides: malformed payloads and keys missing from the schema."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tillstream.functions.numbers import length_or_zero
from tillstream.functions.payloads import is_strict_json_object, parse_json_fields
from tillstream.functions.times import utc_day_of
from tillstream.invoices.archiving import INVOICE_WITH_OFFSET
from tillstream.invoices.lines import ITEMS
from tillstream.operators.inference import schema_paths
from tillstream.schemas import INVOICE, TEXT, TOPIC_RECORD, build_struct
from tillstream.sinks.folders import BatchFolder
from tillstream.streaming.launch import (
    StreamSettings,
    fan_out,
    start_foreach_batch_query,
)


def validate_records(records: DataFrame) -> DataFrame:
    """Add the decoded invoice and the first applicable rejection ``reason`` (null if valid) to each record.

    Reasons are checked in order: ``no_payload``, ``not_json`` (not a single strict UTF-8 JSON object),
    ``mistyped`` (a type mismatch at any depth), ``no_number`` and ``no_items``. Unknown keys are allowed.
    """
    payload = F.col("record_value").cast("string")
    reason = (
        F.when(payload.isNull() | (F.trim(payload) == ""), "no_payload")
        .when(F.col("mistyped").isNull() | ~is_strict_json_object(payload), "not_json")
        .when(F.col("mistyped"), "mistyped")
        .when(F.col("InvoiceNumber").isNull(), "no_number")
        .when(length_or_zero(ITEMS) == 0, "no_items")
    )
    decoded = records.select(
        "*", parse_json_fields("record_value", INVOICE, mistyped="mistyped")
    )
    return decoded.withColumn("reason", reason).drop("mistyped")


def accepted_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for invoices accepted by :func:`start_quarantine`."""
    return BatchFolder(spark, path, INVOICE_WITH_OFFSET)


def quarantine_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for records rejected by :func:`start_quarantine`."""
    return BatchFolder(spark, path, build_struct(TOPIC_RECORD, reason=TEXT))


def start_quarantine(
    records: DataFrame, output: str, quarantine_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append decoded valid records to ``output`` and raw invalid records, with a reason, to ``quarantine_path``."""
    spark = records.sparkSession
    accepted_sink = accepted_folder(spark, output)
    quarantine_sink = quarantine_folder(spark, quarantine_path)
    is_valid = F.col("reason").isNull()
    # Keep the raw payload only for rejected records, which halves a batch's memory usage.
    validated = validate_records(records).withColumn(
        "record_value", F.when(~is_valid, F.col("record_value"))
    )
    write_batch = fan_out(
        lambda batch_df, batch_id: quarantine_sink.add(
            batch_df.filter(~is_valid), batch_id
        ),
        lambda batch_df, batch_id: accepted_sink.add(
            batch_df.filter(is_valid), batch_id
        ),
    )
    return start_foreach_batch_query(validated, write_batch, settings, "quarantine")


def find_unknown_keys(records: DataFrame, schema: StructType = INVOICE) -> DataFrame:
    """Return each key ``path`` missing from ``schema``, with its record count and first and last day seen.

    Checks top-level keys, keys in structs and keys in arrays of structs.
    ``wrong_case`` flags paths that differ from a schema path only in ASCII letter case.
    """
    map_type = MapType(TEXT, TEXT)
    nested_fields: list[StructField] = []
    unknown_paths = [
        _unknown_key_paths(
            F.json_object_keys(F.col("record_value").cast("string")), schema, ""
        )
    ]
    for field in schema:
        data_type, name = field.dataType, field.name
        if isinstance(data_type, StructType):
            nested_fields.append(StructField(name, map_type))
            unknown_paths.append(
                _unknown_key_paths(F.map_keys(name), data_type, f"{name}.")
            )
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            nested_fields.append(StructField(name, ArrayType(map_type)))
            keys = F.flatten(F.transform(F.array_compact(name), F.map_keys))
            unknown_paths.append(
                _unknown_key_paths(keys, data_type.elementType, f"{name}[].")
            )

    parsed = (
        records.select(
            "*", parse_json_fields("record_value", StructType(nested_fields))
        )
        if nested_fields
        else records
    )
    record_paths = parsed.select(
        utc_day_of("record_time").alias("day"),
        F.array_distinct(F.concat(*unknown_paths)).alias("paths"),
    )
    known_paths = [_ascii_lower(F.lit(path)) for path, _ in schema_paths(schema)]
    # Use explode_outer: with a plain explode, the optimizer would compute the paths twice.
    return (
        record_paths.select("day", F.explode_outer("paths").alias("path"))
        .filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(
            F.count("*").alias("record_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .withColumn("wrong_case", _ascii_lower(F.col("path")).isin(known_paths))
    )


def _unknown_key_paths(keys: Column, schema: StructType, prefix: str) -> Column:
    unknown_keys = F.array_except(keys, F.lit(schema.names))
    return F.coalesce(
        F.transform(unknown_keys, lambda key: F.concat(F.lit(prefix), key)), F.array()
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

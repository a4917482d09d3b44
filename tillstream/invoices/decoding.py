"""Convert between JSON payloads and typed invoices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.payloads import (
    parse_json_fields,
    parse_json_struct,
    to_compact_json,
    unquote_non_finite_numbers,
)
from tillstream.operators.nested import conform_to_schema
from tillstream.schemas import INVOICE, project_schema


def decode_invoices(
    records: DataFrame,
    *fields: str,
    keep: Sequence[ColumnOrName] = (),
    payload: str = "record_value",
    schema: StructType = INVOICE,
) -> DataFrame:
    """Decode each record into the ``keep`` columns followed by the given invoice ``fields`` (all by default).

    A record that isn't a JSON object is kept, with every field null. Selecting fewer fields speeds up decoding.
    """
    return records.select(
        *keep,
        parse_json_fields(
            payload, project_schema(schema, *fields) if fields else schema
        ),
    )


def decode_envelopes(
    records: DataFrame, payload: str = "record_value", schema: StructType = INVOICE
) -> DataFrame:
    """Decode each record into a single invoice struct column named ``value``."""
    return records.select(
        F.explode(F.array(parse_json_struct(payload, schema))).alias("value")
    )


def encode_invoices(invoices: DataFrame) -> DataFrame:
    """Encode each invoice as a message with a null key and a JSON value that decodes back to the same invoice."""
    null_key = F.lit(None).cast("string").alias("key")
    return conform_to_schema(invoices, INVOICE).select(
        null_key,
        unquote_non_finite_numbers(to_compact_json("*"), INVOICE).alias("value"),
    )

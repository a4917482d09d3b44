"""Decode JSON from legacy tills, which send quoted numbers, string timestamps and inconsistently cased keys."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tillstream.functions.columns import ColumnOrName, as_column, with_value
from tillstream.functions.numbers import is_finite
from tillstream.functions.payloads import JSON_NUMBER, is_strict_json_object

# When parsed as StringType, a JSON string could be mistaken for an object and a number would lose its formatting.
# Tag both before parsing: the string "abc" becomes "|abc", and the number 1.50 becomes "1.50|".
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_TAG_LITERALS = rf'"({_STRING_BODY})"|({JSON_NUMBER})', '"$2|$1"'
_UNTAG_LITERALS = rf'(")\|({_STRING_BODY}")|"([^"|]+)\|"', "$1$2$3"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)\z"
)


def repair_payload(
    payload: ColumnOrName, schema: StructType, time_fields: Collection[str] = ()
) -> Column:
    """Return a struct of the repaired ``value`` and whether it is still ``mistyped``, or null for non-strict JSON.

    At every nesting level, a missing key falls back to its ASCII case-insensitive match if there is exactly one,
    and strings that are valid JSON numbers are cast to numbers. In ``time_fields``, ISO 8601 timestamps with a
    zone become epoch milliseconds. Keys not in ``schema`` are dropped. Its leaf types must be string or numeric.
    """
    tagged_json = F.regexp_replace(as_column(payload).cast("string"), *_TAG_LITERALS)
    trimmed = F.ltrim(tagged_json, F.lit(" \t\r\n"))
    return F.when(
        is_strict_json_object(payload), _repair_value(trimmed, schema, time_fields)
    )


def _repair_value(
    tagged_json: Column,
    data_type: DataType,
    time_fields: Collection[str],
    is_time_field: bool = False,
) -> Column:
    def repair_object(entries: Column) -> Column:
        results = [
            _repair_value(
                _entry(entries, field.name),
                field.dataType,
                time_fields,
                field.name in time_fields,
            )
            for field in data_type
        ]
        return with_value(
            F.struct(
                *(result.alias(name) for result, name in zip(results, data_type.names))
            ),
            merge_field_results,
        )

    def merge_field_results(results: Column) -> Column:
        value = F.struct(
            *[results[name]["value"].alias(name) for name in data_type.names]
        )
        return _build_repair_result(
            value,
            functools.reduce(
                operator.or_, (results[name]["mistyped"] for name in data_type.names)
            ),
        )

    def repair_by_type(text: Column) -> Column:
        fallback = _build_repair_result(F.lit(None).cast(data_type), text.isNotNull())
        if isinstance(data_type, StructType):
            entries = F.from_json(text, MapType(StringType(), StringType()))
            return F.when(
                text.startswith("{"), with_value(entries, repair_object)
            ).otherwise(fallback)
        if isinstance(data_type, ArrayType):
            elements = F.from_json(text, ArrayType(StringType()))
            results = F.transform(
                elements,
                lambda element: _repair_value(
                    element, data_type.elementType, time_fields
                ),
            )
            array_result = with_value(
                results,
                lambda items: _build_repair_result(
                    items["value"], F.array_contains(items["mistyped"], True)
                ),
            )
            return F.when(text.startswith("["), array_result).otherwise(fallback)
        untagged = F.regexp_replace(text, r"\A([^|]*)\|", "$1")
        is_nested = text.startswith("{") | text.startswith("[")
        if isinstance(data_type, StringType):
            return _build_repair_result(
                F.when(is_nested, F.regexp_replace(text, *_UNTAG_LITERALS)).otherwise(
                    untagged
                ),
                F.lit(False),
            )
        number = F.when(~is_nested, _number(untagged, data_type, is_time_field))
        return with_value(
            number,
            lambda value: _build_repair_result(
                value, text.isNotNull() & value.isNull()
            ),
        )

    return with_value(tagged_json, repair_by_type)


def _entry(entries: Column, name: str) -> Column:
    """Look up a key, falling back to a case-insensitive match if there is exactly one."""
    matches = F.map_values(
        F.map_filter(entries, lambda key, _: key.rlike(rf"(?i)\A\|{re.escape(name)}\z"))
    )
    unique_match = with_value(
        matches, lambda values: F.when(F.size(values) == 1, values[0])
    )
    return F.when(
        F.map_contains_key(entries, f"|{name}"), entries[f"|{name}"]
    ).otherwise(unique_match)


def _number(text: Column, data_type: DataType, is_time_field: bool) -> Column:
    pattern = r"-?(0|[1-9]\d*)" if isinstance(data_type, IntegralType) else JSON_NUMBER
    number = F.when(
        text.rlike(rf"\A{pattern}\z") & is_finite(text.try_cast("double")),
        text.try_cast(data_type),
    )
    return (
        number.when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            F.unix_millis(text.try_cast("timestamp")),
        )
        if is_time_field
        else number
    )


def _build_repair_result(value: Column, has_type_mismatch: Column) -> Column:
    return F.struct(value.alias("value"), has_type_mismatch.alias("mistyped"))

"""Decode and encode JSON payloads.

Decoding never raises. Keys are case-sensitive, unknown keys are dropped, a type mismatch nulls only the
affected value, an unquoted number in a string field keeps its original formatting, and a payload that isn't
a JSON object decodes to all nulls.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillstream.functions.columns import ColumnOrName, as_column, with_value

JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_STRICT_NUMBER_OPTIONS = {"allowNonNumericNumbers": "false"}
_NON_FINITE_PATTERN = "(NaN|[+-]?Infinity|[+-]?INF)"
# Matches how Spark formats an unquoted number in a string field after parsing it as a double or as zero.
_REFORMATTED_NUMBER_PATTERN = r'\n(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"|0)\n'


def parse_json_struct(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse a string or UTF-8 binary payload into a ``schema`` struct, or null if it isn't a JSON object."""
    return _decode_payload(payload, schema)[0]


def parse_json_fields(
    payload: ColumnOrName, schema: StructType, mistyped: str | None = None
) -> Column:
    """Parse a payload into one column per field of ``schema``, for use in ``select``.

    The columns come from a generator, which blocks predicate pushdown, so the payload is parsed only once
    no matter how many downstream filters reference its fields. ``mistyped`` names an optional boolean
    column that flags whether any value was dropped because of a type mismatch.
    """
    return F.inline(_decode_payload(payload, schema, mistyped))


def to_compact_json(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` in order as a compact JSON object, omitting null fields at every nesting level."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def unquote_non_finite_numbers(json_text: Column, schema: StructType) -> Column:
    """Unquote NaN and infinity in the fractional fields of ``schema``, since Spark serializes them as strings."""

    def unquote(text: Column) -> Column:
        unquoted = F.regexp_replace(
            text,
            f'{_build_key_pattern(schema, FractionalType)}"{_NON_FINITE_PATTERN}"',
            "$1$2",
        )
        return F.when(
            text.contains("NaN") | text.contains("Infinity"), unquoted
        ).otherwise(text)

    return with_value(json_text, unquote)


def is_strict_json_object(payload: ColumnOrName) -> Column:
    """Check that a payload is exactly one standard JSON object in valid UTF-8, ignoring surrounding whitespace."""
    text = as_column(payload).cast("string")
    # Spark stops parsing after the first value. To detect trailing content, wrap the payload in an array
    # that must end with the payload's own hash as a sentinel.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    values = F.from_json(
        wrapped,
        ArrayType(StringType()),
        {"allowSingleQuotes": "false", **_STRICT_NUMBER_OPTIONS},
    )
    is_single_value = F.slice(values, 2, 2).eqNullSafe(F.array(sentinel))
    return (
        is_single_value
        & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & F.is_valid_utf8(text)
    )


def _decode_payload(
    payload: ColumnOrName, schema: StructType, mistyped: str | None = None
) -> Column:
    """Return the decoded payload as a single-element array.

    Spark's parser fills the corrupt record column for payloads it can't fully convert. Only those payloads
    are rechecked, to distinguish a type mismatch from malformed JSON that was partially parsed. Similarly,
    a payload is reparsed only if it may contain an unquoted NaN or infinity, or a number that Spark reformatted.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    # Access fields by position, because Spark can't resolve names that differ only in case.
    positional_schema = _to_positional_schema(parse_schema)

    def parse(source: Column, **options: str) -> Column:
        return F.from_json(
            source,
            parse_schema,
            {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, **options},
        ).cast(positional_schema)

    def parse_preserving_numbers(text: Column) -> Column:
        def reparse_if_needed(row: Column) -> Column:
            strings = F.concat_ws(
                "\n",
                F.lit(""),
                *_iter_string_values(row, positional_schema[:-1]),
                F.lit(""),
            )
            # Cheap substring checks let most payloads skip the regex.
            is_candidate = (
                strings.contains(".")
                | strings.contains("Infinity")
                | strings.contains("\n0\n")
            )
            needs_reparse = (
                is_candidate & strings.rlike(_REFORMATTED_NUMBER_PATTERN)
            ) | row[f"_{len(schema)}"].rlike(_NON_FINITE_PATTERN)
            quoted = F.regexp_replace(
                text,
                f"{_build_key_pattern(schema, StringType)}({JSON_NUMBER})",
                '$1"$2"',
            )
            # Allowing unquoted NaN also allows quoted NaN, so replace quoted non-finite values with a placeholder.
            sanitized = F.regexp_replace(
                quoted,
                f'{_build_key_pattern(schema, FractionalType)}"{_NON_FINITE_PATTERN}"',
                '$1"text"',
            )
            return F.when(needs_reparse, parse(sanitized)).otherwise(row)

        return with_value(parse(text, **_STRICT_NUMBER_OPTIONS), reparse_if_needed)

    def finalize_row(row: Column) -> Column:
        corrupt_record = row[f"_{len(schema)}"]
        values = [
            _recover_valid_elements(row[f"_{index}"], field, corrupt_record).alias(
                field.name
            )
            for index, field in enumerate(schema)
        ]
        if mistyped:
            values.append(corrupt_record.isNotNull().alias(mistyped))
        is_well_formed = (
            corrupt_record.isNull()
            | F.json_object_keys(
                F.regexp_replace(corrupt_record, _NON_FINITE_PATTERN, "0")
            ).isNotNull()
        )
        return F.when(row.isNotNull() & is_well_formed, F.struct(*values))

    return F.transform(
        F.transform(
            F.array(as_column(payload).cast("string")), parse_preserving_numbers
        ),
        finalize_row,
    )


def _to_positional_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f"_{index}", field.dataType) for index, field in enumerate(schema)]
    )


def _iter_string_values(
    value: Column, data_type: DataType, in_array: bool = False
) -> Iterator[Column]:
    """Yield each string field nested in ``value`` as a string or a flat array of strings."""
    if isinstance(data_type, ArrayType):
        yield from _iter_string_values(
            F.flatten(F.array_compact(value)) if in_array else value,
            data_type.elementType,
            True,
        )
    elif isinstance(data_type, StructType):
        if len({name.lower() for name in data_type.names}) < len(data_type):
            data_type = _to_positional_schema(data_type)
            value = value.cast(ArrayType(data_type) if in_array else data_type)
        for field in data_type:
            yield from _iter_string_values(value[field.name], field.dataType, in_array)
    elif isinstance(data_type, StringType):
        yield value


def _build_key_pattern(schema: StructType, type_class: type[DataType]) -> str:
    """Build a regex with one group capturing a key and its colon, for keys always of ``type_class`` in ``schema``."""
    fields = list(_iter_nested_fields(schema))
    names = {field.name for field in fields} - {
        field.name for field in fields if not isinstance(field.dataType, type_class)
    }
    return r'("(?:' + "|".join(map(re.escape, sorted(names))) + r')"\s*:\s*)'


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _iter_nested_fields(field.dataType)


def _recover_valid_elements(
    value: Column, field: StructField, corrupt_record: Column
) -> Column:
    """Recover the valid elements of an array of objects, which Spark nulls entirely if any element isn't an object."""
    data_type = field.dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, (StructType, MapType))
    ):
        return value
    string_array_schema = StructType([StructField(field.name, ArrayType(StringType()))])
    parsed_elements = F.transform(
        F.from_json(corrupt_record, string_array_schema)[field.name],
        lambda text: F.when(
            text.startswith("{"),
            F.from_json(text, data_type.elementType, _STRICT_NUMBER_OPTIONS),
        ),
    )
    return F.coalesce(value, parsed_elements)

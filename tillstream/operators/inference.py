"""Schema inference for JSON strings."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillstream.functions.payloads import is_strict_json_object
from tillstream.session import overridden

# Matches a backtick-quoted field name or an opening OBJECT< in a variant schema string.
_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|\bOBJECT<")


def infer_json_schema(df: DataFrame, column: str = "value") -> StructType:
    """Infer the merged schema of all JSON objects in ``column``, with fields sorted by name.

    All rows are scanned, so even a key that occurs once is found. Unlike Spark's JSON reader, this keeps
    keys that differ only in case, and objects that are always empty. Integers map to ``bigint``, other
    numbers to ``double``, and mixed-type or all-null fields to ``string``.
    """
    json_objects = df.filter(is_strict_json_object(column))
    with overridden(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        variant_schema = json_objects.agg(
            F.schema_of_variant_agg(F.try_parse_json(column))
        ).first()[0]
    data_type = DataType.fromDDL(
        _NAME_OR_OBJECT.sub(lambda match: match.group(1) or "STRUCT<", variant_schema)
    )
    return (
        _normalize_type(data_type)
        if isinstance(data_type, StructType)
        else StructType()
    )


def schema_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, DataType]]:
    """Yield every nested path in ``data_type`` with its type. Dots separate fields; ``[]`` marks array elements."""
    if isinstance(data_type, StructType):
        children = [
            (f.name if path is None else f"{path}.{f.name}", f.dataType)
            for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType)]
    else:
        children = []
    for child_path, child_type in children:
        yield child_path, child_type
        yield from schema_paths(child_type, child_path)


def type_label(data_type: DataType) -> str:
    """Return the SQL type name, omitting the nested types of a struct, array or map."""
    return data_type.simpleString().partition("<")[0]


def _normalize_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = sorted(data_type, key=lambda field: field.name)
        return StructType(
            [
                StructField(field.name, _normalize_type(field.dataType))
                for field in fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()

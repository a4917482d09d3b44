"""Operators for flattening structs and arrays. All are row-wise and support batch and streaming DataFrames."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillstream.functions.columns import quoted


def select_nested_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Select one column per dotted path, named after its last segment. A null parent yields null."""
    return df.selectExpr(*[".".join(map(quoted, path.split("."))) for path in paths])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, applying its types and field names at every nesting level."""
    column_types = (
        (quoted(field.name), field.dataType.simpleString()) for field in schema
    )
    return df.selectExpr(
        *[f"CAST({name} AS {data_type}) AS {name}" for name, data_type in column_types]
    )


def explode_array(
    df: DataFrame, array_col: str, element_col: str, place: str | None = None
) -> DataFrame:
    """Explode an array into one row per element, including null elements. Null and empty arrays yield no rows.

    ``place`` names an optional column holding each element's 1-based position.
    """
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    if place is None:
        return df.withColumn(element_col, F.explode(quoted(array_col))).selectExpr(
            *other_cols, quoted(element_col)
        )
    exploded_df = df.select(
        "*", F.posexplode(quoted(array_col)).alias("_index", "_element")
    )
    return exploded_df.selectExpr(
        *other_cols,
        f"_element AS {quoted(element_col)}",
        f"_index + 1 AS {quoted(place)}",
    )


def expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, preserving column order. A null struct yields null fields."""
    return df.selectExpr(
        *[quoted(name) + (".*" if name == struct_col else "") for name in df.columns]
    )


def flatten_all(df: DataFrame) -> DataFrame:
    """Flatten any schema until no structs or arrays remain.

    Sibling arrays are zipped by position to avoid a Cartesian product. A row whose outermost arrays are
    all empty is dropped, as in :func:`explode_array`.
    Columns are named after their fields, with a numeric suffix to resolve case-insensitive collisions.
    """
    used_names: set[str] = set()
    schema = _with_unique_names(df.schema, used_names)
    flat_df = df.toDF(*schema.names).select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )
    inline_fn = F.inline
    while True:
        struct_cols = [
            field.name
            for field in flat_df.schema
            if isinstance(field.dataType, StructType)
        ]
        array_cols = [
            field.name
            for field in flat_df.schema
            if isinstance(field.dataType, ArrayType)
        ]
        if struct_cols:
            flat_df = flat_df.select(
                *[
                    f"{name}.*" if name in struct_cols else name
                    for name in flat_df.columns
                ]
            )
        elif array_cols:
            zipped = F.arrays_zip(*[F.coalesce(name, F.array()) for name in array_cols])
            other_cols = [name for name in flat_df.columns if name not in array_cols]
            flat_df, inline_fn = (
                flat_df.select(*other_cols, inline_fn(zipped).alias(*array_cols)),
                F.inline_outer,
            )
        else:
            return flat_df


def _with_unique_names(data_type: DataType, used_names: set[str]) -> DataType:
    """Return ``data_type`` with sanitized field names that are unique across all levels. Outer fields take priority."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_unique_names(data_type.elementType, used_names))
    if not isinstance(data_type, StructType):
        return data_type
    names = [_reserve_unique_name(field.name, used_names) for field in data_type]
    return StructType(
        [
            StructField(name, _with_unique_names(field.dataType, used_names))
            for name, field in zip(names, data_type)
        ]
    )


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    sanitized = re.sub(r"\W", "_", name) or "_"
    candidates = itertools.chain(
        [sanitized], (f"{sanitized}_{suffix}" for suffix in itertools.count(2))
    )
    unique_name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(unique_name.lower())
    return unique_name

"""Compare large tables, ignoring row and column order.

Tables are treated as multisets, so duplicate rows count. Null equals null and NaN equals NaN; numbers and
strings must match exactly. Nested columns are supported, and rows are never collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tillstream.functions.columns import quoted
from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.ordered import with_positions

log = logging.getLogger(__name__)

_IS_LEFT = "_is_left"


@dataclass(frozen=True)
class ColumnMatch:
    """The schema comparison result for one column of either table.

    ``status`` is ``same``, ``only_left``, ``only_right``, ``type_differs`` or ``nullability_differs``.
    """

    name: str
    left: StructField | None
    right: StructField | None
    status: str


@dataclass(frozen=True)
class ComparisonResult:
    """The result of comparing two tables. The row counts are None when the schemas differ."""

    left_schema: StructType
    right_schema: StructType
    mismatches: tuple[ColumnMatch, ...]
    only_left: int | None = None
    only_right: int | None = None

    @property
    def same_schema(self) -> bool:
        return not self.mismatches

    @property
    def equivalent(self) -> bool:
        return self.only_left == 0 and self.only_right == 0

    def __str__(self) -> str:
        if self.equivalent:
            return "the tables are equivalent"
        if self.same_schema:
            return f"{self.only_left} rows are only on the left and {self.only_right} only on the right"
        columns = ", ".join(
            f"{match.name} ({match.status})" for match in self.mismatches
        )
        return (
            f"the schemas differ in {columns}\n"
            f"left:\n{self.left_schema.treeString()}right:\n{self.right_schema.treeString()}"
        )


def match_columns(
    left: StructType, right: StructType, check_nullability: bool = True
) -> list[ColumnMatch]:
    """Match the top-level columns of two schemas by exact name."""
    left_fields, right_fields = (
        {field.name: field for field in schema} for schema in (left, right)
    )

    def get_status(lhs: StructField | None, rhs: StructField | None) -> str:
        if lhs is None or rhs is None:
            return "only_left" if rhs is None else "only_right"
        if lhs.dataType.simpleString() != rhs.dataType.simpleString():
            return "type_differs"
        if check_nullability and (lhs.nullable, lhs.dataType) != (
            rhs.nullable,
            rhs.dataType,
        ):
            return "nullability_differs"
        return "same"

    pairs = (
        (name, left_fields.get(name), right_fields.get(name))
        for name in left_fields | right_fields
    )
    return [
        ColumnMatch(name, lhs, rhs, get_status(lhs, rhs)) for name, lhs, rhs in pairs
    ]


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns that have the same name and type in both tables."""
    matches = match_columns(left.schema, right.schema, check_nullability=False)
    return [match.name for match in matches if match.status == "same"]


def compare_tables(
    left: DataFrame, right: DataFrame, check_nullability: bool = True
) -> ComparisonResult:
    """Compare the schemas and, only if they match, the rows."""
    matches = match_columns(left.schema, right.schema, check_nullability)
    mismatches = tuple(match for match in matches if match.status != "same")
    if mismatches:
        result = ComparisonResult(left.schema, right.schema, mismatches)
        log.warning("%s", result)
        return result
    return ComparisonResult(
        left.schema, right.schema, (), *count_unmatched_rows(left, right).first()
    )


def assert_equivalent(
    left: DataFrame, right: DataFrame, check_nullability: bool = True
) -> None:
    """Raise an ``AssertionError`` describing the differences if the tables are not equivalent."""
    result = compare_tables(left, right, check_nullability)
    if not result.equivalent:
        raise AssertionError(str(result))


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """The distinct rows that the tables don't hold equally often, with ``left_count`` and ``right_count``.

    Both sides are counted in one aggregation, so each is read once and copies collapse before the shuffle.
    """
    return _find_count_mismatches(left, right).toDF(
        *left.columns, "left_count", "right_count"
    )


def count_unmatched_rows(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each side's unmatched rows as ``only_left`` and ``only_right``, matching equal rows one-to-one."""
    count_diff = F.col("_lefts") - F.col("_rights")
    grouped = _find_count_mismatches(left, right).groupBy(*by)
    return grouped.agg(
        sum_or_zero(F.when(count_diff > 0, count_diff)).alias("only_left"),
        sum_or_zero(F.when(count_diff < 0, -count_diff)).alias("only_right"),
    )


def diff_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row for each ``field`` that differs between the left and right rows with the same ``key``.

    Only non-null keys with exactly one distinct row on each side can be paired. Numbers are reported in
    ``left_number`` and ``right_number``, and everything else in ``left_text`` and ``right_text``.
    """
    fields = [field for field in left.schema if field.name != key]
    row = F.struct(*[quoted(field.name) for field in fields])
    left_row = F.when(F.col(_IS_LEFT), row)
    right_row = F.when(~F.col(_IS_LEFT), row)
    # A side has exactly one distinct row if and only if its minimum and maximum rows are equal.
    is_unique = (F.min(left_row) == F.max(left_row)) & (
        F.min(right_row) == F.max(right_row)
    )
    pairs = (
        _union_sides(left, right)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(left_row).alias("_left"),
            F.min(right_row).alias("_right"),
            is_unique.alias("_single"),
        )
        .filter(F.col("_single") & (F.col("_left") != F.col("_right")))
    )
    return pairs.select(
        key, F.inline(F.array_compact(F.array(*map(_cell_diff, fields))))
    )


def canonical_order(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (by default all, alphabetically) and sort by them, nulls first.

    A leading ``position`` column numbers the rows, so that two exports can be compared line by line.
    """
    names = [quoted(name) for name in columns or sorted(df.columns)]
    return with_positions(df.select(*names), names)


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of 64-bit row hashes, to verify a copy without shuffling its rows."""
    columns = [F.col(quoted(name)) for name in sorted(df.columns)]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    count, checksum = df.agg(
        F.count("*"), sum_or_zero(row_hash.cast("decimal(28,0)"))
    ).first()
    return count, int(checksum)


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.withColumn(_IS_LEFT, F.lit(True)).unionByName(
        right.withColumn(_IS_LEFT, F.lit(False))
    )


def _find_count_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    is_left = F.col(_IS_LEFT)
    return (
        _union_sides(left, right)
        .groupBy(*map(quoted, left.columns))
        .agg(F.count_if(is_left).alias("_lefts"), F.count_if(~is_left).alias("_rights"))
        .filter(F.col("_lefts") != F.col("_rights"))
    )


def _cell_diff(field: StructField) -> Column:
    values = {side: F.col(f"_{side}")[field.name] for side in ("left", "right")}
    nulls = dict.fromkeys(values, F.lit(None))
    text_values, numeric_values = (
        (nulls, values) if isinstance(field.dataType, NumericType) else (values, nulls)
    )
    cell = F.struct(
        F.lit(field.name).alias("field"),
        *[
            value.cast("string").alias(f"{side}_text")
            for side, value in text_values.items()
        ],
        *[
            value.cast("double").alias(f"{side}_number")
            for side, value in numeric_values.items()
        ],
    )
    return F.when(~values["left"].eqNullSafe(values["right"]), cell)

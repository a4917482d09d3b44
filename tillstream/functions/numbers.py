"""Arithmetic on amounts that may be null, infinite or NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName


def is_finite(column: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(column) < math.inf


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return the sum of a group, or 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


REVERSIBLE_SUM_SCHEMA = (
    "exact_sum decimal(38,12), outsize_count bigint, outsize_sum double"
)
"""State columns for a sum that supports retraction without floating-point drift.

Amounts are summed as decimals. Rare values that don't fit in a decimal, such as infinity, go into a separate sum
that is ignored once all of them have been retracted.
"""


def to_reversible_sum(amount_col: str, sign: int) -> list[Column]:
    """Return the ``REVERSIBLE_SUM_SCHEMA`` deltas for adding (1) or retracting (-1) an amount."""
    signed_amount = F.col(amount_col) * sign
    decimal_amount = signed_amount.try_cast("decimal(28,12)")
    is_overflow = signed_amount.isNotNull() & decimal_amount.isNull()
    deltas = {
        "exact_sum": decimal_amount,
        "outsize_count": F.when(is_overflow, sign),
        "outsize_sum": F.when(is_overflow, signed_amount),
    }
    return [delta.alias(name) for name, delta in deltas.items()]


def merge_reversible_sums() -> list[Column]:
    """Return aggregate expressions that merge the ``REVERSIBLE_SUM_SCHEMA`` columns of a group."""
    overflow_sum = F.when(
        (F.sum("outsize_count") != 0) | is_finite(F.sum("outsize_sum")),
        F.sum("outsize_sum"),
    )
    return [
        *(sum_or_zero(name).alias(name) for name in ("exact_sum", "outsize_count")),
        overflow_sum.alias("outsize_sum"),
    ]


def finalize_reversible_sum() -> Column:
    """Combine the ``REVERSIBLE_SUM_SCHEMA`` columns into a single double."""
    return F.col("exact_sum").cast("double") + F.when(
        F.col("outsize_count") > 0, F.col("outsize_sum")
    ).otherwise(0)


def length_or_zero(column: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(column), F.lit(0))

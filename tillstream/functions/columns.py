"""Helpers for referencing columns and quoting column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or dotted path to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"

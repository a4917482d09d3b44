"""Grouped aggregations. Each reduces on the map side first, so a hot key costs one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column


def count_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the row ``count`` for each combination of ``keys``. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count("*").alias("count"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    The remaining columns break ties, so the result doesn't depend on how rows were ordered or batched.
    """
    value_cols = [name for name in df.columns if name not in keys]
    order_cols = [
        as_column(column).alias(f"_order{i}") for i, column in enumerate(order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_winner")
    )
    return latest.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, numbered from 1 in ``place``.

    For ``n`` below 1,000, Spark keeps only that many rows per group and task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)

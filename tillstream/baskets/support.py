"""Minimum support thresholds and rare-item pruning for frequent pattern mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.storage import materialize


def compute_min_support_count(
    total_count: int, min_support: float, min_count: int
) -> int:
    """Return the smallest positive count that is at least ``min_support * total_count`` and at least ``min_count``."""
    return max(math.ceil(Fraction(str(min_support)) * total_count), min_count, 1)


def count_to_support(count: int, total_count: int) -> float:
    """Convert ``count`` to a ``minSupport`` fraction for Spark's pattern miners.

    Spark uses ``ceil(minSupport * total_count)``, so the 0.5 offset yields exactly ``count`` despite rounding error.
    """
    return (count - 0.5) / total_count


def nullify_rare_items(
    lines: DataFrame, group_col: str, min_support: float, min_count: int
) -> DataFrame:
    """Set ``ItemCode`` to null for items that can't meet both ``min_support`` and ``min_count``.

    Support is measured over distinct values of ``group_col``. Pruning keeps the collected item list small
    even for a group with many rare codes. The check is conservative to avoid shuffling the lines: it uses
    an item's line count as an upper bound on its group count, and halves the approximate total number of
    groups, which is accurate to a few percent. No rows are dropped.
    """
    num_groups_lower_bound = (
        lines.agg(F.approx_count_distinct(group_col)).first()[0] // 2
        if min_support
        else 0
    )
    threshold = compute_min_support_count(
        num_groups_lower_bound, min_support, min_count
    )
    has_single_group = F.min(F.xxhash64(group_col)) == F.max(F.xxhash64(group_col))
    support_upper_bound = F.when(has_single_group, 1).otherwise(F.count("*"))
    candidate_flags = lines.groupBy("ItemCode").agg(
        (support_upper_bound >= threshold).alias("possible")
    )
    flagged_lines = lookup_join(
        lines, materialize(candidate_flags.filter("possible")), ["ItemCode"]
    )
    return flagged_lines.withColumn(
        "ItemCode", F.when(F.col("possible"), F.col("ItemCode"))
    ).drop("possible")

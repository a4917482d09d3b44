"""Mergeable sketches of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

_REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch of at most 17 kB, with about 1% relative error."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(as_column(value).isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


@dataclass(frozen=True)
class MisraGriesSummary:
    """A Misra-Gries summary: the counts that remain positive after subtracting ``discount`` from each."""

    counts: DataFrame
    discount: int


def prune_counts(
    counts_df: DataFrame, capacity: int, count_col: str = "count"
) -> MisraGriesSummary:
    """Decrement all counts until at most ``capacity`` are positive, and drop the rest.

    Across any number of merge and prune steps, the total discount is at most the number of occurrences
    divided by ``capacity + 1`` (Agarwal et al., "Mergeable Summaries", 2012).
    """
    top_counts_df = (
        counts_df.select(count_col).orderBy(F.desc(count_col)).limit(capacity + 1)
    )
    num_rows, min_count = top_counts_df.agg(F.count("*"), F.min(count_col)).first()
    discount = min_count if num_rows > capacity else 0
    pruned_df = counts_df.filter(F.col(count_col) > discount).withColumn(
        count_col, F.col(count_col) - discount
    )
    return MisraGriesSummary(pruned_df, discount)

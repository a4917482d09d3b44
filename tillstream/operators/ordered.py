"""Skew-resistant running aggregates, ranks and row numbers.

A standard window sorts all rows of a key in a single task. These operators first range-partition hot keys
into slices of consecutive rows. Each slice is scanned independently and then combined with the aggregate
of the preceding slices. Results are exact regardless of the slice boundaries.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column, quoted
from tillstream.operators.groups import count_by
from tillstream.operators.joins import lookup_join
from tillstream.operators.slices import SLICE, RangeSlicer
from tillstream.storage import checkpointed, materialize

_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: ``combine`` merges the partial results of two row ranges."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum that ignores nulls."""
    return RunningAggregate(
        as_column(value), F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates through the current row, partitioned by ``keys`` and sorted by ``order_by``.

    Nulls sort first, and tied rows get the same result. ``df`` is read up to four times, so
    materialize it if it is expensive to compute.
    """
    return _scan(df, keys, order_by, aggs, with_own_row=True)


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: str
) -> DataFrame:
    """Add the previous row's value for each of ``columns``, like ``lag``. The sort order must have no ties."""
    values = [F.col(source).alias(f"_{name}") for name, source in columns.items()]
    scanned_df = _scan(
        df,
        keys,
        order_by,
        {"_last": running_max(F.struct(*order_by, *values))},
        with_own_row=False,
    )
    return scanned_df.withColumns(
        {name: F.col("_last")[f"_{name}"] for name in columns}
    ).drop("_last")


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Compute exact order statistics: the ``value`` at each of ``ranks`` for each group of non-null ``keys``.

    Each rank is a function that maps the group size to a 1-based position in ascending order.
    Fractional positions are rounded up.
    """
    counts_df = materialize(count_by(df, *keys, value))
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("_size"))
    ranked_df = lookup_join(
        running(counts_df, keys, [value], _through=total("count")),
        sizes_df,
        keys,
        "inner",
    )
    return ranked_df.groupBy(*keys).agg(
        *[
            F.min(
                F.when(F.col("_through") >= rank_fn(F.col("_size")), F.col(value))
            ).alias(name)
            for name, rank_fn in ranks.items()
        ]
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value`` per group, averaging the two middle values of even-sized groups."""
    middle_df = values_at_ranks(
        df, keys, value, low=lambda size: size / 2, high=lambda size: (size + 1) / 2
    )
    return middle_df.select(
        *keys, (F.col("low") / 2 + F.col("high") / 2).alias(output_col)
    )


def with_positions(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number as the first column, using a distributed sort."""
    # Break ties by source partition ID so that a large group of duplicates can span several partitions.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    # Checkpoint to fix the range boundaries, which Spark would otherwise resample for each action.
    checkpointed_df = checkpointed(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )

    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(count_by(checkpointed_df, partition_id).collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.from_json(
        F.lit(json.dumps(list(itertools.accumulate(ordered_sizes, initial=1)))),
        "array<bigint>",
    )
    position = offsets[partition_id] + F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return checkpointed_df.select(position.alias(output_col), *map(quoted, df.columns))


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, RunningAggregate],
    with_own_row: bool,
) -> DataFrame:
    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        if not with_own_row:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

    slicer = RangeSlicer(df, keys, order_by)
    if not slicer.cut_count:
        return apply_window(df, *keys)

    # Rows equal to a boundary get their entire result from the slice summary, so they needn't be co-located.
    on_boundary = slicer.on_cut()
    sliced_df = slicer.number(df).withColumn(
        "_origin", F.when(on_boundary, F.spark_partition_id())
    )
    scanned_df = apply_window(sliced_df, *keys, SLICE, "_origin")

    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = slice_window if with_own_row else preceding
    prefix_aggs = [
        F.when(on_boundary, agg.aggregate(name).over(cumulative))
        .otherwise(agg.aggregate(name).over(preceding))
        .alias(name)
        for name, agg in aggs.items()
    ]
    summaries_df = (
        slicer.number(df.filter(slicer.is_large_key()))
        .groupBy(*keys, SLICE)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
        .select(
            F.struct(*keys, SLICE).alias("_of"),
            F.struct(*prefix_aggs).alias("_carried"),
        )
    )

    # Safe to broadcast: the number of boundaries is capped, and there are at most three summaries for each.
    joined_df = scanned_df.join(
        F.broadcast(summaries_df), F.struct(*keys, SLICE) == F.col("_of"), "left"
    )

    def merge_with_prefix(name: str, agg: RunningAggregate) -> Column:
        prefix = F.col("_carried")[name]
        return (
            F.when(on_boundary, prefix)
            .otherwise(agg.combine(prefix, F.col(name)))
            .alias(name)
        )

    return joined_df.select(
        *df.columns, *itertools.starmap(merge_with_prefix, aggs.items())
    )

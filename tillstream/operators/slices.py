"""Detect hot keys that are too large for one task and range-partition them into slices of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstream.operators.groups import count_by
from tillstream.session import SLICE_ROWS, parallelism

SLICE = "_slice"

_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 50


class RangeSlicer:
    """Range-partitions the rows of each hot combination of ``keys`` on the ``order_by`` columns.

    As in Spark's range partitioning, boundaries come from a random sample of bounded size. Unlike Spark's,
    they are then fixed, so every later pass assigns a row to the same slice. Keys smaller than one slice
    aren't split.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._key = F.xxhash64(*keys)
        self._point = F.struct(self._key.alias("_key"), *order_by)
        boundaries = _choose_boundaries(df.select(self._point.alias("point")))
        self._large_keys = {row.key for row in boundaries}
        self._cuts = {row.json for row in boundaries}
        self.cut_count = len(self._cuts)

    def is_large_key(self) -> Column:
        return self._key.isin(self._large_keys)

    def number(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` ID column, which increases in sort order within each hot key and is null for other keys.

        Rows equal to a boundary get their own slice, since there may be arbitrarily many duplicates.
        """
        df = df.withColumns(
            {"_point": self._point, SLICE: F.when(self.is_large_key(), 0)}
        )
        boundaries_json = F.lit(f"[{','.join(sorted(self._cuts))}]")
        sorted_boundaries = F.sort_array(
            F.from_json(boundaries_json, ArrayType(df.schema["_point"].dataType))
        )
        # A scalar subquery sends the boundaries to each task as one binary block instead of many objects.
        boundaries = (
            df.sparkSession.range(1, numPartitions=1)
            .select(sorted_boundaries.alias("cuts"))
            .scalar()
        )
        sort_key = F.col("_point")
        num_below = F.col(SLICE)
        # Binary search for the number of boundaries below the row, unrolled so that it runs as generated code.
        for bit in reversed(range(self.cut_count.bit_length())):
            is_above_boundary = (
                F.get(boundaries, num_below.bitwiseOR(2**bit - 1)) < sort_key
            )
            df = df.withColumn(
                SLICE,
                num_below.bitwiseOR(F.when(is_above_boundary, 2**bit).otherwise(0)),
            )
        slice_id = 2 * num_below + F.get(boundaries, num_below).eqNullSafe(
            sort_key
        ).cast("int")
        # Wrap in explode() to stop the optimizer from inlining the steps into one huge expression.
        return df.withColumn(SLICE, F.explode(F.array(slice_id))).drop("_point")

    @staticmethod
    def on_cut() -> Column:
        """Return whether a row equals a slice boundary. Requires the ``SLICE`` column from :meth:`number`."""
        return F.col(SLICE).bitwiseAND(1) == 1


def find_hot_keys(df: DataFrame, key: Column) -> dict[object, float]:
    """Map each ``key`` value that spans more than one slice of ``df`` to its estimated size in slices."""
    sample_df, samples_per_slice = _sample_rows(df.select(key.alias("value")))
    if sample_df is None:
        return {}
    # Safe to collect: there are no more hot keys than slices.
    hot_key_counts = (
        count_by(sample_df, "value")
        .filter(F.col("count") > samples_per_slice)
        .collect()
    )
    return {value: count / samples_per_slice for value, count in hot_key_counts}


def _choose_boundaries(sort_keys_df: DataFrame) -> list[Row]:
    """Return the ``key`` and ``json`` encoding of sampled sort keys spaced one slice apart."""
    sample_df, samples_per_slice = _sample_rows(sort_keys_df)
    if sample_df is None:
        return []
    return (
        sample_df.groupBy(F.expr("point._key AS key"))
        .agg(F.sort_array(F.collect_list("point")).alias("probes"))
        .filter(F.size("probes") >= samples_per_slice)
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence({samples_per_slice}, size(probes), {samples_per_slice}))"
            ),
        )
        .selectExpr("key", "to_json(element_at(probes, place)) AS json")
        .collect()
    )


def _sample_rows(df: DataFrame) -> tuple[DataFrame | None, int]:
    """Return a random sample of ``df`` and the number of sampled rows that represent one slice.

    Targets about four slices per task slot. The sample is None if ``df`` is too small for two slices.
    Sampling only affects how work is partitioned, never the results.
    """
    spark, num_rows = df.sparkSession, df.count()
    num_slices = min(
        num_rows // SLICE_ROWS.of(spark), 4 * parallelism(spark), _MAX_SLICES
    )
    if num_slices < 2:
        return None, 0
    samples_per_slice = min(_SAMPLES_PER_SLICE, num_rows // num_slices)
    return (
        df.sample(fraction=num_slices * samples_per_slice / num_rows, seed=0),
        samples_per_slice,
    )

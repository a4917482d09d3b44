"""Audit topic partitions for offset gaps and out-of-order timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.session import SLICE_ROWS


def audit_offsets(records_df: DataFrame) -> DataFrame:
    """Count the records, payload bytes, offset gaps and out-of-order timestamps in each topic partition.

    A topic partition is too large to sort in one task, so adjacent records are first compared within blocks
    of consecutive offsets. The same comparison is then applied across block boundaries.
    """
    offset = F.col("record_offset")
    timestamp = F.col("record_time")
    ranges_df = records_df.select(
        "partition_no",
        F.shiftright(offset, SLICE_ROWS.of(records_df.sparkSession).bit_length()).alias(
            "block"
        ),
        F.lit(1).alias("record_count"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        timestamp.alias("first_time"),
        timestamp.alias("last_time"),
        F.lit(0).alias("gap_count"),
        F.lit(0).alias("time_reversals"),
        F.octet_length("record_value").alias("payload_bytes"),
    )
    partition_stats_df = _merge_offset_ranges(
        _merge_offset_ranges(ranges_df, "partition_no", "block"), "partition_no"
    )
    missing_offsets = (
        F.col("last_offset") - F.col("first_offset") - (F.col("record_count") - 1)
    )
    return partition_stats_df.select(
        "partition_no",
        "record_count",
        "first_offset",
        "last_offset",
        "gap_count",
        missing_offsets.alias("missing_offsets"),
        "time_reversals",
        "payload_bytes",
    )


def _merge_offset_ranges(ranges_df: DataFrame, *keys: str) -> DataFrame:
    """Merge the offset ranges in each group, also counting gaps and timestamp reversals between adjacent ranges."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_flags = {
        "after_gap": F.col("first_offset") - 1
        > F.lag("last_offset").over(offset_window),
        "reverses": F.col("first_time") < F.lag("last_time").over(offset_window),
    }
    return (
        ranges_df.withColumns(boundary_flags)
        .groupBy(*keys)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_time", "first_offset").alias("first_time"),
            F.max_by("last_time", "last_offset").alias("last_time"),
            (F.sum("gap_count") + F.count_if("after_gap")).alias("gap_count"),
            (F.sum("time_reversals") + F.count_if("reverses")).alias("time_reversals"),
            sum_or_zero("payload_bytes").alias("payload_bytes"),
        )
    )

"""Compact the small JSON files written by a flattening stream into a Parquet table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillstream.functions.times import is_plausible_time, utc_day
from tillstream.operators.compare import count_unmatched_rows, fingerprint
from tillstream.schemas import FLAT_LINE, build_struct
from tillstream.sinks.folders import read_folder, swap_subfolders
from tillstream.storage import Location, OwnedFolder, materialize, release

COMPACTED_LINE = build_struct(FLAT_LINE, sale_day=DateType())


def compact_lines(
    spark: SparkSession, source: str, output: str, lines_per_file: int = 2_000_000
) -> None:
    """Compact the committed line items in the JSON directory ``source`` into daily partitions of ``output``.

    The data is staged and validated first. Partitions that ``source`` doesn't cover, or that are already
    complete, are left unchanged. The job fails if overwriting a partition would lose a row that is missing
    from ``source``. A failed validation leaves the table untouched, and ``source`` is never modified.
    """
    # The file listing is fixed here, so a stream can keep appending to the source during compaction.
    sale_day = F.when(is_plausible_time("CreatedTime"), utc_day("CreatedTime"))
    lines = materialize(
        read_folder(spark, source, FLAT_LINE, "json").withColumn("sale_day", sale_day)
    )
    table = Location(spark, output)
    temp_dir = OwnedFolder(spark, output, "_compacting")
    staging_dir = temp_dir / "days"
    try:
        _write_days(lines, staging_dir.path, lines_per_file)
        expected = fingerprint(lines)
        actual = fingerprint(read_compacted(spark, staging_dir.path))
        if actual != expected:
            raise RuntimeError(
                f"the {actual[0]} rows of the copy are not the {expected[0]} rows of {source}"
            )
        already_compacted = _find_compacted_days(
            lines, table, set(staging_dir.names()).intersection(table.names())
        )
        swap_subfolders(
            staging_dir,
            table,
            [name for name in staging_dir.names() if name not in already_compacted],
        )
    finally:
        temp_dir.remove()
        release(lines)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`compact_lines`."""
    return read_folder(spark, path, COMPACTED_LINE)


def describe_days(spark: SparkSession, path: str) -> DataFrame:
    """Return the line count, revenue and file count for each daily partition of a compacted table."""
    grouped_by_file = read_compacted(spark, path).groupBy(
        "sale_day", "_metadata.file_name"
    )
    return (
        grouped_by_file.agg(
            F.count("*").alias("lines"), F.sum("TotalValue").alias("value")
        )
        .groupBy("sale_day")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("value").alias("revenue"),
            F.count("*").alias("file_count"),
        )
    )


def _write_days(lines: DataFrame, path: str, lines_per_file: int) -> None:
    """Write daily partitions of about ``lines_per_file`` rows per file, spreading large days across tasks."""
    file_counts = lines.groupBy(F.col("sale_day").alias("day")).agg(
        F.ceil(F.count("*") / lines_per_file).alias("files")
    )
    # Safe to broadcast: one row per day, for at most a century.
    joined = lines.join(
        F.broadcast(file_counts), F.col("sale_day").eqNullSafe(F.col("day"))
    )
    file_number = F.pmod(
        F.hash(*FLAT_LINE.names, F.spark_partition_id()), F.col("files")
    )
    repartitioned = joined.withColumn("file", file_number).repartition(
        "sale_day", "file"
    )
    repartitioned.select(*COMPACTED_LINE.names).write.parquet(
        path, partitionBy="sale_day"
    )


def _find_compacted_days(
    lines: DataFrame, table: Location, partitions: set[str]
) -> set[str]:
    """Return the ``partitions`` where ``table`` already matches ``lines``. Raise if any has rows not in ``lines``."""
    if not partitions:
        return partitions
    partition_name = F.expr(
        "'sale_day=' || coalesce(string(sale_day), '__HIVE_DEFAULT_PARTITION__')"
    )
    target_df, source_df = (
        df.filter(partition_name.isin(partitions))
        for df in (read_compacted(table.spark, table.path), lines)
    )
    mismatches = dict(
        count_unmatched_rows(target_df, source_df, ["sale_day"])
        .select(partition_name, "only_left")
        .collect()
    )
    if conflicts := sorted(
        partition
        for partition, target_only_count in mismatches.items()
        if target_only_count
    ):
        raise RuntimeError(
            f"{table.path} holds lines that the source lacks in {', '.join(conflicts)}"
        )
    return partitions - mismatches.keys()

"""Rebuild files from captured lines and write them to a landing folder."""

from __future__ import annotations

import csv
import math
from collections import deque
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.columns import ColumnOrName
from tillstream.operators.literals import literal_table
from tillstream.session import SLICE_ROWS, parallelism
from tillstream.storage import Location, OwnedFolder

_SLICES_PER_CHUNK = 4


def bulk_land_files(lines_df: DataFrame, path: str) -> None:
    """Write each captured file as a partition directory under ``path``, without preserving file names or order.

    Unlike :class:`LandingFolder`, this runs all file operations on the executors.
    """
    keyed_df = lines_df.select(F.md5("file_name").alias("file"), "line_text")
    output_df = (
        keyed_df.hint("rebalance", "file") if _needs_shuffle(lines_df) else keyed_df
    )
    output_df.write.mode("append").partitionBy("file").text(path)


class LandingFolder:
    """A scratch folder that replays captured files in their original arrival order.

    ``lines_df`` has the :data:`tillstream.schemas.FILE_LINE` schema. All files are written up front to a
    hidden staging directory, and :meth:`land` publishes them. Large files are split into chunks that are
    written in parallel. If ``header`` is set, each chunk starts with the file's first line.

    If ``even`` is set, every file has ``pieces_per_file`` chunks, which is 1 unless a file is very large.
    A stream limited to that many files per batch reads exactly one captured file per batch.
    """

    def __init__(
        self,
        folder: OwnedFolder,
        lines_df: DataFrame,
        header: bool = False,
        even: bool = False,
    ):
        self.folder, self.path = folder, folder.path
        self.landed: list[str] = []

        # Collects only one row per file. Spark's file source keeps a similar listing on the driver.
        self._waiting = deque(sorted(_describe_files(lines_df).collect()))

        lines_per_chunk = _SLICES_PER_CHUNK * SLICE_ROWS.of(folder.spark)
        if even:
            max_lines = max((file_info.lines for file_info in self._waiting), default=1)
            self.pieces_per_file = min(
                math.ceil(max_lines / lines_per_chunk), parallelism(folder.spark)
            )
            chunk_id = F.pmod(F.hash("line_no"), F.lit(self.pieces_per_file))
        else:
            self.pieces_per_file = None
            chunk_id = F.floor(F.col("line_no") / lines_per_chunk)

        chunked_df = lines_df.select(
            F.md5("file_name").alias("file"),
            chunk_id.alias("piece"),
            "line_no",
            "line_text",
        )
        if header:
            chunked_df = chunked_df.unionByName(_repeated_headers(chunked_df))
        if header or even or _needs_shuffle(lines_df):
            chunked_df = chunked_df.repartition("file", "piece")
        sorted_df = chunked_df.sortWithinPartitions("file", "piece", "line_no")
        sorted_df.drop("line_no").write.partitionBy("file", "piece").text(
            f"{self.path}/_waiting"
        )

    def land(self, until_ms: int | None = None) -> LandingFolder:
        """Publish all staged files, or only those that arrived before ``until_ms``."""
        while self._waiting and (
            until_ms is None or self._waiting[0].arrival < until_ms * 1000
        ):
            file_info = self._waiting.popleft()
            staging = self.folder / f"_waiting/file={file_info.file}"
            chunks = [
                staging / f"{chunk}/{part}"
                for chunk in staging.names()
                for part in (staging / chunk).names()
            ]
            while len(chunks) < (self.pieces_per_file or 0):
                chunks.append(staging / f"empty-{len(chunks)}")
                chunks[-1].make_file()
            for chunk in chunks:
                self._admit(chunk, file_info.file_name)
        return self

    def inventory(self) -> DataFrame:
        """Return each landed ``file_name`` with a ``gone`` flag for files no longer in the folder."""
        existing_names = set(self.folder.names())
        rows = [(name, name not in existing_names) for name in self.landed]
        return literal_table(self.folder.spark, rows, "file_name string, gone boolean")

    def _admit(self, chunk: Location, name: str) -> None:
        """Publish a staged chunk, escaping the captured name so it can't hide the file or change its directory."""
        sequence_no = len(self.landed) + 1
        self.landed.append(f"{sequence_no}-{quote(name, safe='')}.txt")
        chunk.set_modified(sequence_no * 1000)
        chunk.move_to(self.folder / self.landed[-1])


def original_file_name(landed_name: ColumnOrName) -> Column:
    """Extract the original captured name from a :class:`LandingFolder` file name."""
    return F.url_decode(F.regexp_extract(landed_name, r"^\d+-(.*)\.txt$", 1))


def reorder_schema_by_header(lines_df: DataFrame, schema: StructType) -> StructType:
    """Reorder ``schema`` to match the most common CSV header, or return it unchanged if the column names differ."""
    [(header,)] = (
        lines_df.filter(F.col("line_no") == 1)
        .agg(F.mode("line_text", deterministic=True))
        .collect()
    )
    names = next(csv.reader([(header or "").strip()]))
    return (
        StructType([schema[name] for name in names])
        if sorted(names) == sorted(schema.names)
        else schema
    )


def _needs_shuffle(lines_df: DataFrame) -> bool:
    """Return whether files are scattered across many partitions. If not, they can be written without a shuffle."""
    file_tasks_df = lines_df.select("file_name", F.spark_partition_id().alias("task"))
    n_pairs, n_files, n_tasks = map(
        F.approx_count_distinct, (F.xxhash64("file_name", "task"), "file_name", "task")
    )
    [(is_scattered,)] = file_tasks_df.agg(n_pairs > 4 * (n_files + n_tasks)).collect()
    return is_scattered


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's arrival time and name (the sort key), followed by its name hash and line count."""
    arrival = F.min(F.unix_micros("landed_at")).alias("arrival")
    file_stats_df = lines_df.groupBy("file_name").agg(
        arrival, F.count("*").alias("lines")
    )
    return file_stats_df.select(
        "arrival", "file_name", F.md5("file_name").alias("file"), "lines"
    )


def _repeated_headers(chunked_df: DataFrame) -> DataFrame:
    """Return a copy of each file's header line for every chunk that doesn't already contain it."""
    headers_df = chunked_df.groupBy("file").agg(
        F.min(F.struct("line_no", "line_text", "piece")).alias("first"),
        F.collect_set("piece").alias("pieces"),
    )
    other_chunks = F.array_remove("pieces", F.col("first.piece"))
    return headers_df.select(
        "file",
        F.explode(other_chunks).alias("piece"),
        "first.line_no",
        "first.line_text",
    )

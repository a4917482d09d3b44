"""Permanent state for streaming jobs, stored as Parquet and looked up by key in each batch."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.nested import conform_to_schema
from tillstream.schemas import INT, TEXT, as_schema, build_struct
from tillstream.session import TABLE_SUBFOLDERS
from tillstream.sinks.folders import appearing, require_ownership
from tillstream.sinks.parts import hash_partition_id, filter_by_keys, write_partitions
from tillstream.storage import Location, OwnedFolder

_PREFIX = "batches="


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.first}_{self.last}"


class HistoryTable:
    """An append-only table with one subfolder per batch range, each hash-partitioned by ``key``.

    A batch writes only its own rows and reads only the partitions for its keys. Adjacent subfolders of
    similar size are periodically compacted to limit their number. A writer deletes only superseded
    subfolders that it wrote itself; those from an earlier process are ignored and left in place.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        self.spark = spark
        self.schema = as_schema(schema)
        self.key = key
        self.root = Location(spark, path)
        self._written: dict[_BatchRange, OwnedFolder] = {}

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: replaying it after a failure is a no-op."""
        require_ownership(self.root)
        active_ranges = self._live()
        if active_ranges and active_ranges[-1].last >= batch_id:
            return
        for batch_range in set(self._written).difference(active_ranges):
            self._written.pop(batch_range).remove()
        if len(active_ranges) >= max(TABLE_SUBFOLDERS.of(self.spark), 2):
            self._merge_newest(active_ranges)
        self._write(batch_df, _BatchRange(batch_id, batch_id))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by the keys in ``matching`` and the ``where`` predicate.

        Pass the current batch ID as ``before`` so that a replayed batch sees the same rows.
        """
        batch_ranges = self._live(before)
        df = (
            self._scan(batch_ranges)
            if where is None
            else self._scan(batch_ranges).filter(where)
        )
        if batch_ranges and matching is not None:
            df = filter_by_keys(
                df, matching.select(self.key), hash_partition_id(self.root, self.key)
            )
        return df.select(*self.schema.names)

    def is_new(self, before: int | None = None) -> bool:
        """Return True if no batch has been added yet."""
        return not self._live(before)

    def _live(self, before: int | None = None) -> list[_BatchRange]:
        """Return the batch ranges not superseded by compaction, oldest first."""
        all_ranges = (
            _BatchRange(*map(int, name.removeprefix(_PREFIX).split("_")))
            for name in self.root.names()
        )
        active_ranges: list[_BatchRange] = []
        for batch_range in sorted(
            all_ranges, key=lambda batch_range: (batch_range.first, -batch_range.last)
        ):
            if (before is None or batch_range.last < before) and (
                not active_ranges or batch_range.last > active_ranges[-1].last
            ):
                active_ranges.append(batch_range)
        return active_ranges

    def _merge_newest(self, batch_ranges: list[_BatchRange]) -> None:
        """Compact the newest subfolders, stopping at one that is larger than all newer ones combined."""
        sizes = [(self.root / batch_range.name).size() for batch_range in batch_ranges]
        start = len(batch_ranges) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            self._scan(batch_ranges[start:]),
            _BatchRange(batch_ranges[start].first, batch_ranges[-1].last),
        )

    def _scan(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        paths = [f"{self.root.path}/{batch_range.name}" for batch_range in batch_ranges]
        reader = self.spark.read.schema(
            build_struct(self.schema, batches=TEXT, part=INT)
        )
        # limit(0) marks a new table as empty, so the optimizer can eliminate joins and unions with it.
        return (
            reader.option("basePath", self.root.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> None:
        with appearing(self.root, batch_range.name) as folder:
            write_partitions(
                conform_to_schema(df, self.schema),
                hash_partition_id(self.root, self.key),
                [self.key],
                folder,
            )
        self._written[batch_range] = folder

"""Parquet tables updated by a stream, with each micro-batch applied exactly once.

A table is a plain partitioned folder (``part=N``) containing only its current rows, so any Spark reader can
read it. A batch rewrites only the affected partitions, staging them first and then renaming them into place.
As with any overwritten Parquet folder, a read that overlaps a write may need to be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.columns import ColumnOrName
from tillstream.operators.groups import latest_per_key
from tillstream.operators.nested import conform_to_schema
from tillstream.schemas import INT, as_schema, build_struct
from tillstream.sinks.folders import (
    appearing,
    require_ownership,
    drain_batch,
    swap_subfolders,
)
from tillstream.sinks.parts import (
    PARTITION_COLUMN,
    hash_partition_id,
    collect_partition_ids,
    filter_by_keys,
    write_partitions,
)
from tillstream.storage import Location, OwnedFolder, cached

INITIAL_LOAD = -1
"""The batch ID used to seed a table before its stream starts."""


class SnapshotTable:
    """A table that is fully overwritten by each batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.schema = spark, as_schema(schema)
        self.root = Location(spark, path)
        self._batches = self.root / "_batches"
        self._own_parts: set[str] = set()
        self._own_batch: OwnedFolder | None = None

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently: replaying it after a failure does not apply it twice.

        A job that reads its own table should write its other outputs first, because a replay may find the
        batch already applied. DataFrames read from the table before this call are stale after it.
        """
        if batch_id != INITIAL_LOAD:
            require_ownership(self.root)
        staged_ids = sorted(map(int, self._batches.names()))
        if staged_ids and staged_ids[-1] > batch_id:
            raise RuntimeError(
                f"{self.root.path} is at batch {staged_ids[-1]}; batch {batch_id} is of another checkpoint"
            )
        if batch_id in staged_ids:
            drain_batch(batch_df)
        if staged_ids:
            self._publish(self._batches / str(staged_ids[-1]))
        if batch_id not in staged_ids:
            with appearing(self._batches, str(batch_id)) as folder:
                self._stage(conform_to_schema(batch_df, self.schema), folder)
            self._own_parts.update(self._publish(folder))
            if self._own_batch:
                self._own_batch.remove()
            self._own_batch = folder

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._scan().drop(PARTITION_COLUMN)

    def is_new(self) -> bool:
        """Return True if no batch has been added yet."""
        return not self._batches.names()

    def _scan(self) -> DataFrame:
        paths = [] if self.is_new() else [self.root.path]
        df = self.spark.read.schema(build_struct(self.schema, part=INT)).parquet(*paths)
        # The false filter marks a new table as empty, so the optimizer can eliminate joins and unions with it.
        return df if paths else df.filter(F.lit(False))

    def _stage(self, batch_df: DataFrame, folder: Location) -> None:
        batch_df.write.parquet(f"{folder.path}/{PARTITION_COLUMN}=0")

    def _publish(self, batch_folder: Location) -> list[str]:
        partitions = batch_folder.names()
        swap_subfolders(batch_folder, self.root, partitions, own=self._own_parts)
        return partitions


class KeyedTable(SnapshotTable):
    """An upsert table with one row per key. Each batch must contain at most one row per key.

    ``part`` derives a row's partition ID from its keys and defaults to a hash of all of them. Choose an
    expression that colocates a batch's keys. An incoming row that fails the ``keep`` predicate deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
        keep: str = "true",
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._part = part
        self._keep = keep

    def part(self) -> Column:
        return (
            hash_partition_id(self.root, *self.keys)
            if self._part is None
            else self._part.cast("int")
        )

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``matching`` keys and ``where``, which may reference ``part``."""
        df = self._scan() if where is None else self._scan().filter(where)
        return (
            df
            if matching is None or self.is_new()
            else filter_by_keys(df, matching, self.part())
        ).drop(PARTITION_COLUMN)

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates`` into ``existing``."""
        combined = existing.withColumn("_fresh", F.lit(False)).unionByName(
            updates.withColumn("_fresh", F.lit(True))
        )
        value_cols = [name for name in self.schema.names if name not in self.keys]
        return combined.groupBy(*self.keys).agg(
            *[F.max_by(name, "_fresh").alias(name) for name in value_cols]
        )

    def _stage(self, batch_df: DataFrame, folder: Location) -> None:
        def write(df: DataFrame) -> None:
            write_partitions(
                df.filter(self._keep).select(*self.schema.names),
                partition_expr,
                self.keys,
                folder,
            )

        partition_expr = self.part()
        if self.is_new():
            write(batch_df)
            return
        with cached(batch_df):
            affected_partitions = collect_partition_ids(batch_df, partition_expr)
            write(
                self.merge(
                    self.read(where=F.col(PARTITION_COLUMN).isin(affected_partitions)),
                    batch_df,
                )
            )
        for empty_partition in {
            f"{PARTITION_COLUMN}={partition_id}" for partition_id in affected_partitions
        }.difference(folder.names()):
            (folder / empty_partition).make_folder()


class VersionedTable(KeyedTable):
    """A table that keeps the latest row per key according to ``order``, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
    ):
        super().__init__(spark, path, schema, keys)
        self.order = list(order)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        super().add(
            latest_per_key(batch_df.select(*self.schema.names), self.keys, self.order),
            batch_id,
        )

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return latest_per_key(existing.unionByName(updates), self.keys, self.order)

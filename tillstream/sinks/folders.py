"""Single-writer folder sinks that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.functions.columns import quoted
from tillstream.schemas import as_schema
from tillstream.storage import Location, OwnedFolder

# Omit null fields from JSON output regardless of the session config. Other formats ignore the option.
_WRITE_OPTIONS = {"ignoreNullFields": "true"}


def append_to_folder(
    stream: DataFrame, path: str, format: str = "parquet"
) -> DataStreamWriter:
    """Return an append-mode writer for Spark's file sink, whose metadata log tracks committed files."""
    return (
        stream.writeStream.format(format)
        .outputMode("append")
        .options(path=path, **_WRITE_OPTIONS)
    )


def read_folder(
    spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read the committed rows from a folder written by :func:`append_to_folder` or a batch job."""
    read_schema = as_schema(schema)
    return spark.read.load(path, format, read_schema).selectExpr(
        *map(quoted, read_schema.names)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write Parquet partitioned by ``partition_col``, overwriting only the partitions present in ``df``."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_col
    )


@contextmanager
def appearing(parent: Location, name: str) -> Iterator[OwnedFolder]:
    """Yield a hidden staging folder, then rename it to ``parent / name`` so readers never see a partial write.

    Like Spark's checkpoints, this requires a file system with atomic renames.
    """
    staging = OwnedFolder(parent.spark, parent.path, "_writing")
    try:
        yield staging
        staging.move_to(parent / name)
    except Exception:
        staging.remove()
        raise


def swap_subfolders(
    source: Location, target: Location, names: Sequence[str], own: Collection[str] = ()
) -> None:
    """Move the subfolders ``names`` from ``source`` to ``target``. The remaining moves can resume after a crash.

    Replaced subfolders are deleted if listed in ``own``, meaning this process wrote them. Any others are
    archived under ``_replaced``, which Spark ignores.
    """
    existing_names = set(target.names()) if names else set()
    trash = OwnedFolder(target.spark, target.path, "_spent")
    archive = OwnedFolder(target.spark, target.path, "_replaced/old")
    for name in names:
        if name in existing_names:
            destination = trash if name in own else archive
            destination.make_folder()
            (target / name).move_to(destination / name)
        (source / name).move_to(target / name)
    trash.remove()


def get_or_set_metadata(folder: Location, key: str, value: str) -> str:
    """Return the metadata stored in ``folder`` for ``key``, setting it to ``value`` if absent. First write wins."""
    entry = folder / f"_{key}"
    if not entry.exists():
        with suppress(FileExistsError), appearing(folder, entry.name) as staging:
            (staging / value).make_folder()
    return entry.names()[0]


def try_acquire_ownership(folder: Location) -> bool:
    """Claim ``folder`` if it has no owner, and return whether the current streaming query owns it.

    A query's ID is stable for the lifetime of its checkpoint. All writes outside a query share one writer ID.
    """
    writer_id = (
        folder.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        or "no-query"
    )
    return get_or_set_metadata(folder, "writer", writer_id) == writer_id


def require_ownership(folder: Location) -> None:
    """Raise if another writer owns ``folder``, since overlapping batch IDs would be mistaken for replays."""
    if not try_acquire_ownership(folder):
        raise RuntimeError(
            f"{folder.path} belongs to another checkpoint; resume from that one or choose a new output"
        )


def drain_batch(batch_df: DataFrame) -> None:
    """Run an already stored batch through the no-op sink. Stateful queries commit state only if it is evaluated."""
    batch_df.write.format("noop").mode("append").save()


class BatchFolder:
    """A sink for multi-output jobs that writes each micro-batch to its own ``batch=N`` subfolder.

    Writes are idempotent: a batch replayed after a failure adds nothing. A batch from another checkpoint raises
    an error. Any Spark reader can read the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.format = format
        self.root = Location(spark, path)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        require_ownership(self.root)
        if (self.root / f"batch={batch_id}").exists():
            drain_batch(batch_df)
            return
        with appearing(self.root, f"batch={batch_id}") as folder:
            batch_df.selectExpr(*self.schema.names).write.format(self.format).options(
                **_WRITE_OPTIONS
            ).save(folder.path)

    def read(self) -> DataFrame:
        paths = [self.root.path] if self.root.exists() else []
        return self.spark.read.load(
            paths, self.format, self.schema, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read existing and future batches as a stream for a downstream job."""
        self.root.make_folder()
        return self.spark.readStream.load(
            self.root.path, self.format, self.schema, recursiveFileLookup=True
        )

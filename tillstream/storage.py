"""Hadoop file system helpers and scratch storage in the shared checkpoint directory."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local

_Arguments = ParamSpec("_Arguments")

_scratch_paths: list[str] = []
_scratch_tables: weakref.WeakKeyDictionary[DataFrame, OwnedFolder] = (
    weakref.WeakKeyDictionary()
)
_intermediates: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)


class Location:
    """A file or folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    def size(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        """Return the number of files at this path, including subdirectories."""
        return self._files.getContentSummary(self._path).getFileCount()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        reader = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def names(self) -> list[str]:
        """List this folder's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_file(self) -> None:
        self._files.createNewFile(self._path)

    def move_to(self, target: Location) -> None:
        """Move this path with a single rename. Raise instead of overwriting an existing ``target``."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified(self, epoch_ms: int) -> None:
        self._files.setTimes(self._path, epoch_ms, -1)


class OwnedFolder(Location):
    """A uniquely named folder owned by this process, and the only kind of path the process deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Location) -> None:
        super().move_to(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty folder in the shared directory, to be deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), f"tillstream-{label}")
    folder.remove_at_exit()
    _scratch_paths.append(folder.path)
    return folder


def is_scratch(path: str) -> bool:
    """Return whether ``path`` is in one of this process's scratch folders. Globs and ``..`` never match."""
    return any(
        re.fullmatch(rf"{re.escape(root)}(/[\w-]+)*", path)
        for root in _scratch_paths
        if root in path
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    if cleanup_stack := _intermediates.get():
        cleanup_stack.callback(folder.remove)
    frame.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def materialized(
    build: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``build`` to :func:`materialize` its result and then delete its intermediate scratch tables.

    Cleanup also runs on failure. Input tables and tables created by other threads are not affected.
    """

    @functools.wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            build_context = copy_context()
            build_context.run(_intermediates.set, cleanup_stack)
            return materialize(build_context.run(build, *args, **kwargs))

    return wrapper


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. The DataFrame must not be read afterwards."""
    _scratch_tables.pop(materialized_df).remove()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, preserving its partitioning and ordering."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

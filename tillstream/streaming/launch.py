"""Start named, checkpointed streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import SHUFFLE_PARTITIONS, overridden, parallelism
from tillstream.sinks.folders import append_to_folder
from tillstream.storage import Location, cached

NO_DELAY_INTERVAL = "0 seconds"
ONE_MINUTE_INTERVAL = "1 minute"

BatchAction = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    # Clean up source files synchronously, so no move is still in progress after the query terminates.
    "spark.sql.streaming.fileSource.cleaner.numThreads": "0",
    # Keep state on disk instead of the JVM heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# In every batch, each stateful task reports a metric for each state partition, so traffic to the
# driver grows quadratically with the partition count.
_STATE_PARTITIONS = 32
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: The job's dedicated checkpoint location. Reusing it resumes from the saved progress and state.
        interval: The trigger interval, such as ``"30 seconds"``. None uses the job's default.
        drain: Process all available data and then stop, instead of running indefinitely. Batches run
            back to back unless an ``interval`` is given.
        name: The query name. None uses the job's default.
        state_partitions: The number of state store partitions, which can't change after the first start. None
            uses the session's parallelism, capped at 32 or the number of cores, whichever is greater.
    """

    checkpoint: str
    interval: str | None = None
    drain: bool = False
    name: str | None = None
    state_partitions: int | None = None

    def branch(self, label: str) -> StreamSettings:
        """Derive settings with a separate checkpoint and name for one query of a multi-query job."""
        name = f"{self.name}_{label}" if self.name else None
        return replace(self, checkpoint=f"{self.checkpoint}/{label}", name=name)

    def state_table(self, table_name: str) -> str:
        """Return the path of a state table under the job's checkpoint location."""
        return f"{self.checkpoint}/tables/{table_name}"


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    name: str,
    interval: str = NO_DELAY_INTERVAL,
    required: Mapping[str, str] | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start ``writer``. ``name`` and ``interval`` are the job's defaults, which ``settings`` may override.

    A query copies the session configuration when it starts, so the library defaults (for keys the session
    hasn't set) and the ``required`` Spark settings apply to this query only.
    Set ``stateful`` for queries that use Spark's state store.
    """
    if settings.drain and not settings.interval:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval or interval)
    writer = writer.queryName(settings.name or name).option(
        "checkpointLocation", settings.checkpoint
    )

    is_local_fs = Location(spark, settings.checkpoint).scheme() == "file"
    defaults = _DEFAULTS | (_MOUNTED_DISK_DEFAULTS if is_local_fs else {})
    with _start_lock:
        query_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        query_conf[SHUFFLE_PARTITIONS] = str(
            _get_shuffle_partitions(spark, settings, stateful)
        )
        with overridden(spark, query_conf | dict(required or {})):
            query = writer.start()
    if settings.drain and settings.interval:
        threading.Thread(target=_stop_when_drained, args=[query], daemon=True).start()
    return query


def start_file_sink_query(
    stream_df: DataFrame,
    output: str,
    settings: StreamSettings,
    name: str,
    format: str = "parquet",
    interval: str = NO_DELAY_INTERVAL,
    required: Mapping[str, str] | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that appends ``stream_df`` to the ``output`` folder using Spark's file sink.

    The sink silently skips batch IDs it has already committed, so a new checkpoint needs a new output folder.
    """
    spark = stream_df.sparkSession
    sink_log = Location(spark, f"{output}/_spark_metadata")
    offsets = Location(spark, f"{settings.checkpoint}/offsets")
    if sink_log.names() and not offsets.names():
        raise RuntimeError(
            f"{output} belongs to another checkpoint; resume from that one or choose a new output"
        )
    return start_query(
        spark,
        append_to_folder(stream_df, output, format),
        settings,
        name,
        interval,
        required,
        stateful,
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    action: BatchAction,
    settings: StreamSettings,
    name: str,
    output_mode: str = "append",
    interval: str = NO_DELAY_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls ``action(batch_df, batch_id)`` for each micro-batch of ``stream_df``.

    After a failure, the last batch is replayed with the same rows and batch ID.
    """
    spark = stream_df.sparkSession
    stateful = output_mode != "append"
    batch_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
    if stateful:
        batch_conf[SHUFFLE_PARTITIONS] = str(
            _get_shuffle_partitions(spark, settings, stateful=False)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries use few shuffle partitions and disable AQE, so restore batch settings for the action.
        with overridden(batch_df.sparkSession, batch_conf):
            action(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_query(spark, writer, settings, name, interval, stateful=stateful)


def fan_out(*actions: BatchAction) -> BatchAction:
    """Return an action that caches each micro-batch and runs ``actions`` on it in order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for action in actions:
                action(batch_df, batch_id)

    return process_batch


def _get_shuffle_partitions(
    spark: SparkSession, settings: StreamSettings, stateful: bool
) -> int:
    num_partitions = parallelism(spark)
    if stateful:
        num_partitions = min(
            num_partitions,
            max(_STATE_PARTITIONS, spark.sparkContext.defaultParallelism),
        )
    return settings.state_partitions or num_partitions


def _stop_when_drained(query: StreamingQuery) -> None:
    # Safe to suppress: the query retains the exception and raises it to callers awaiting termination.
    with suppress(StreamingQueryException):
        query.processAllAvailable()
        query.stop()

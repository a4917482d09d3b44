"""SparkSession helpers and tuning parameters read from the Spark configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TuningParameter:
    """An integer setting that affects physical plans but never results. Override it in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = TuningParameter("spark.tillstream.broadcastBytes", 32 * 2**20)
SLICE_ROWS = TuningParameter("spark.tillstream.sliceRows", 50_000)
TABLE_SUBFOLDERS = TuningParameter("spark.tillstream.tableSubfolders", 16)
TABLE_PARTS = TuningParameter("spark.tillstream.tableParts", 0)
REPLAY_BATCH_BYTES = TuningParameter("spark.tillstream.replayBatchBytes", 256 * 2**30)


def build_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create the SparkSession for a CLI run. ``settings`` override those from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | dict(settings))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution can't choose one."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

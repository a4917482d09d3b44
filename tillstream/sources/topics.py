"""Kafka topics and file-backed topics that emulate them.

Both return rows with the :data:`tillstream.schemas.TOPIC_RECORD` schema. Both accept messages as rows with
a ``key``, a ``value`` and, optionally, the ``record_time`` that consumers should see.
"""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.schemas import TOPIC_RECORD
from tillstream.sinks.folders import BatchFolder, try_acquire_ownership
from tillstream.sources.files import Dataset
from tillstream.storage import Location

INVOICE_TOPIC = "invoices"
NOTIFICATION_TOPIC = "notifications"

_TIME_HEADER = "record_time"
_ROW_BITS = 33
_TASK_BITS = 31


class Topic(ABC):
    """A log of keyed messages."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new records, starting from the earliest offset."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""

    @abstractmethod
    def send(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of messages."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages to the topic."""
        return messages_df.writeStream.foreachBatch(self.send)


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic on ``brokers``, with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    name: str
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        # maxRecordsPerPartition splits a hot partition across several tasks.
        defaults = {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxRecordsPerPartition": "500000",
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            **defaults,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        client_options = {
            option: value
            for option, value in self.options.items()
            if option.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **client_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.readStream.load(format="kafka", **self.source_options())
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(spark.read.load(format="kafka", **self.source_options()))

    def send(self, messages_df: DataFrame, batch_id: int) -> None:
        to_kafka_rows(messages_df).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_rows(messages_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, with support for multiple producers and idempotent batch writes."""

    name: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._files().stream(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return BatchFolder(spark, self.path, TOPIC_RECORD).read()

    def send(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, with one topic partition per producer task. Offsets increase with gaps between batches.

        Each producer claims and reuses the first available subfolder, so producers never conflict.
        """
        root = Location(messages_df.sparkSession, self.path)
        producer_id = next(
            index
            for index in itertools.count()
            if try_acquire_ownership(root / f"producer={index}")
        )
        row_in_task = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        record_time = (
            F.col("record_time")
            if "record_time" in messages_df.columns
            else F.current_timestamp()
        )
        records_df = messages_df.select(
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
            F.lit(self.name).alias("topic"),
            (F.spark_partition_id().cast("long") + (producer_id << _TASK_BITS)).alias(
                "partition_no"
            ),
            (row_in_task + (batch_id << _ROW_BITS)).alias("record_offset"),
            record_time.alias("record_time"),
            F.lit(0).alias("record_time_type"),
        )
        BatchFolder(
            root.spark, f"{root.path}/producer={producer_id}", TOPIC_RECORD
        ).add(records_df, batch_id)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        Location(messages_df.sparkSession, self.path).make_folder()
        return super().writer(messages_df)

    def _files(self) -> Dataset:
        return Dataset(
            "parquet",
            self.path,
            {"recursiveFileLookup": "true", **self.options},
            TOPIC_RECORD,
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records. A ``record_time`` header overrides the Kafka timestamp."""
    header = F.get(F.filter("headers", lambda entry: entry["key"] == _TIME_HEADER), 0)[
        "value"
    ]
    header_time = F.timestamp_micros(header.cast("string").try_cast("long"))
    return kafka_df.select(
        "key",
        "value",
        "topic",
        F.col("partition").cast("long"),
        "offset",
        F.coalesce(header_time, F.col("timestamp")),
        "timestampType",
    ).toDF(*TOPIC_RECORD.names)


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows, encoding ``record_time`` as a header if present."""
    if "record_time" not in messages_df.columns:
        return messages_df.select("key", "value")
    encoded_time = F.unix_micros("record_time").cast("string").cast("binary")
    headers = F.array(
        F.struct(F.lit(_TIME_HEADER).alias("key"), encoded_time.alias("value"))
    )
    return messages_df.select("key", "value", headers.alias("headers"))

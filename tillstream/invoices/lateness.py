"""Route late-arriving invoices to a side output instead of dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import HOUR_MS, is_plausible_time
from tillstream.invoices.archiving import INVOICE_WITH_OFFSET
from tillstream.invoices.decoding import decode_invoices
from tillstream.operators.joins import choose_join_strategy
from tillstream.operators.ordered import running_max, running
from tillstream.schemas import LONG, RECORD_POSITION, build_struct
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.tables import SnapshotTable
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query


def on_time_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for on-time invoices from :func:`start_late_routing`."""
    return BatchFolder(spark, path, INVOICE_WITH_OFFSET)


def late_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Return the sink for late invoices from :func:`start_late_routing`."""
    return BatchFolder(spark, path, build_struct(INVOICE_WITH_OFFSET, behind_ms=LONG))


def start_late_routing(
    records: DataFrame,
    output: str,
    late_output: str,
    settings: StreamSettings,
    allowed_lateness_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Route invoices more than ``allowed_lateness_ms`` late to ``late_output``, and the rest to ``output``.

    ``behind_ms`` is measured against the maximum plausible event time at a lower offset in the same partition,
    so unlike a watermark it doesn't depend on batch boundaries. Invoices without a plausible event time are
    never late. The state holds one timestamp per partition, and only offsets and timestamps are sorted.
    """
    spark = records.sparkSession
    on_time_sink = on_time_folder(spark, output)
    late_sink = late_folder(spark, late_output)
    max_event_times = SnapshotTable(
        spark, settings.state_table("clocks"), "partition_no bigint, clock bigint"
    )
    event_time = F.when(is_plausible_time("CreatedTime"), F.col("CreatedTime"))

    def route_batch(invoices: DataFrame, batch_id: int) -> None:
        with cached(invoices):
            # State rows have a null offset, so they sort first within their partitions.
            event_times = invoices.select(*RECORD_POSITION, "clock").unionByName(
                max_event_times.read(), allowMissingColumns=True
            )
            with_running_max = running(
                event_times,
                ["partition_no"],
                ["record_offset"],
                newest=running_max("clock"),
            )
            lateness = with_running_max.selectExpr(
                *RECORD_POSITION, "newest - clock AS behind_ms"
            )
            with cached(
                lateness.filter(F.col("behind_ms") > allowed_lateness_ms)
            ) as late_offsets:
                join = choose_join_strategy(late_offsets)
                late_sink.add(
                    join(invoices, late_offsets, RECORD_POSITION, "inner"), batch_id
                )
                on_time_sink.add(
                    join(invoices, late_offsets, RECORD_POSITION, "left_anti"), batch_id
                )
            max_event_times.add(
                event_times.groupBy("partition_no").agg(F.max("clock").alias("clock")),
                batch_id,
            )

    stream = decode_invoices(records, keep=RECORD_POSITION).withColumn(
        "clock", event_time
    )
    return start_foreach_batch_query(
        stream, route_batch, settings, "route_late_invoices"
    )

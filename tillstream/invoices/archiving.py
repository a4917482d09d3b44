"""Jobs that move complete invoices between the landing directory, the topic and Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.invoices.decoding import decode_invoices, encode_invoices
from tillstream.schemas import (
    INVOICE,
    RECORD_POSITION,
    TOPIC_RECORD,
    project_schema,
    build_struct,
)
from tillstream.sources.files import Dataset, Intake
from tillstream.sources.topics import Topic
from tillstream.streaming.launch import (
    StreamSettings,
    start_query,
    start_file_sink_query,
)

INVOICE_WITH_OFFSET = build_struct(
    project_schema(TOPIC_RECORD, *RECORD_POSITION), INVOICE
)

# Records that match on these fields are duplicates. A correction changes the timestamp or the total.
DEDUP_KEY = ("InvoiceNumber", "CreatedTime", "TotalAmount")
_DEDUP_BUCKETS = 1024


def start_file_archiving(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    settings: StreamSettings,
    stream_options: Intake = Intake(),
) -> StreamingQuery:
    """Append every row of the incoming files, with its ``file_name``, to a Parquet directory.

    ``stream_options`` controls whether a source file is cleaned up once its rows are committed.
    """
    df = dataset.stream(spark, stream_options, file_name=True)
    return start_file_sink_query(
        df, output, settings, f"archive_{dataset.format}_files"
    )


def start_topic_decoding(
    records: DataFrame,
    output: str,
    settings: StreamSettings,
    schema: StructType = INVOICE,
) -> StreamingQuery:
    """Append every record as a typed invoice, with its partition and offset, to a Parquet directory."""
    invoices = decode_invoices(records, keep=RECORD_POSITION, schema=schema)
    return start_file_sink_query(invoices, output, settings, "decode_topic")


def start_publishing(
    invoices: DataFrame, topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Publish a stream of invoices to ``topic`` in the JSON format used by the tills."""
    writer = topic.writer(encode_invoices(invoices))
    return start_query(invoices.sparkSession, writer, settings, "publish_invoices")


def start_deduplication(
    records: DataFrame,
    output: str,
    settings: StreamSettings,
    forget_after: str | None = None,
    lane_memory: str = "1 hour",
) -> StreamingQuery:
    """Deduplicate invoices that have an invoice number and append them to a Parquet directory.

    By default, state is unbounded, so duplicates are dropped however far apart they arrive. ``forget_after``
    sets a state TTL, such as ``"7 days"``, at the cost of missing duplicates that arrive after it expires.
    The TTL uses processing time rather than event time, so late invoices are never dropped.

    Spark shuffles all duplicates of a key to one task. To limit skew, a first pass deduplicates within salt
    buckets, so an invoice that a till resends endlessly reaches that task only once per bucket. Without
    ``forget_after``, the salted state expires after ``lane_memory``, leaving one permanent entry per key.
    """
    df = decode_invoices(records, keep=RECORD_POSITION).filter(
        F.col("InvoiceNumber").isNotNull()
    )
    df = df.withColumn("lane", F.pmod(F.hash(*RECORD_POSITION), F.lit(_DEDUP_BUCKETS)))
    df = df.withColumn("seen_at", F.current_timestamp()).withWatermark(
        "seen_at", forget_after or lane_memory
    )
    df = df.dropDuplicatesWithinWatermark([*DEDUP_KEY, "lane"])
    df = (
        df.dropDuplicatesWithinWatermark([*DEDUP_KEY])
        if forget_after
        else df.dropDuplicates([*DEDUP_KEY])
    )
    # State doesn't grow without new records, so eviction can wait for the next non-empty micro-batch.
    required_conf = (
        None
        if forget_after
        else {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )
    deduplicated = df.drop("lane", "seen_at")
    return start_file_sink_query(
        deduplicated,
        output,
        settings,
        "dedupe_invoices",
        required=required_conf,
        stateful=True,
    )

"""Streaming jobs that maintain exact word counts. Counts never expire, so state grows with the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.text import split_words
from tillstream.operators.groups import top_n_per_group
from tillstream.sinks.tables import KeyedTable, SnapshotTable
from tillstream.streaming.launch import (
    StreamSettings,
    start_query,
    start_file_sink_query,
    start_foreach_batch_query,
)
from tillstream.words.counts import count_words, explode_words_with_day

COUNTED_LINE_SCHEMA = "value string, word_count bigint"

_WORD_COUNT_SCHEMA = "word string, count bigint"


def start_line_archive(
    lines: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each line's ``value`` and ``word_count`` (including empty tokens) to a Parquet directory."""
    lines_with_counts = lines.withColumn(
        "word_count", F.array_size(split_words("value")).cast("long")
    )
    return start_file_sink_query(lines_with_counts, output, settings, "line_archive")


def published_counts(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table of :func:`start_word_count`."""
    return SnapshotTable(spark, path, _WORD_COUNT_SCHEMA)


def start_word_count(
    lines: DataFrame,
    output: str | None,
    settings: StreamSettings,
    column: str = "value",
) -> StreamingQuery:
    """Publish the count of every word so far after each batch, to the console if there is no ``output``."""
    spark = lines.sparkSession
    counts = count_words(lines, column)
    if output is None:
        console_writer = counts.writeStream.outputMode("complete").format("console")
        return start_query(spark, console_writer, settings, "word_count", stateful=True)
    return start_foreach_batch_query(
        counts, published_counts(spark, output).add, settings, "word_count", "complete"
    )


def maintained_counts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`start_word_count_upsert`."""
    return KeyedTable(spark, path, _WORD_COUNT_SCHEMA, ["word"])


def start_word_count_upsert(
    lines: DataFrame, output: str, settings: StreamSettings, column: str = "value"
) -> StreamingQuery:
    """Upsert only the word counts that changed in each micro-batch. Suitable for large vocabularies."""
    output_table = maintained_counts(lines.sparkSession, output)
    return start_foreach_batch_query(
        count_words(lines, column),
        output_table.add,
        settings,
        "word_count_upsert",
        "update",
    )


def top_words_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table of :func:`start_top_words`."""
    return SnapshotTable(
        spark, path, "sent_day date, place int, word string, count bigint"
    )


def start_top_words(
    lines: DataFrame, output: str, settings: StreamSettings, size: int = 20
) -> StreamingQuery:
    """Publish each day's ``size`` most frequent non-empty words from lines with a ``sent_at`` timestamp.

    Counts increase monotonically, so a word can enter the top N only in a micro-batch that updates its count.
    Ranking just the previous top N and the updated counts therefore gives an exact result.
    """
    output_table = top_words_table(lines.sparkSession, output)
    counts = (
        explode_words_with_day(lines)
        .filter(F.col("word") != "")
        .groupBy("sent_day", "word")
        .count()
    )

    def get_top_words(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["sent_day"], [F.desc("count"), "word"], size)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = get_top_words(batch_df).unionByName(output_table.read())
        latest_counts = candidates.groupBy("sent_day", "word").agg(
            F.max("count").alias("count")
        )
        output_table.add(get_top_words(latest_counts), batch_id)

    return start_foreach_batch_query(
        counts, process_batch, settings, "top_words", "update"
    )

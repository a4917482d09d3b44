"""Entry points that run the word count jobs on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.sinks.folders import read_folder
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table, read_texts
from tillstream.streaming.supervisor import await_queries
from tillstream.words import estimates, running
from tillstream.words.counts import count_words, explode_words


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word in ``text_lines``, with its ``line_id``."""
    return explode_words(
        read_table(spark, data_dir, "text_lines"), "line_text", keep=["line_id"]
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents as a batch job."""
    return count_words(read_texts(spark, data_dir, "documents"), "text")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count on ``text_lines`` and return the final snapshot."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            running.start_word_count(
                replay.stream("text_lines"), replay.output, replay.settings, "line_text"
            )
        )
    return running.published_counts(spark, replay.output).read()


def ingest_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the documents from text files in several micro-batches and return each line with its word count."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            running.start_line_archive(
                replay.document_lines(3), replay.output, replay.settings
            )
        )
    return read_folder(spark, replay.output, running.COUNTED_LINE_SCHEMA)


def word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the documents over several micro-batches, upserting only the changed counts."""
    with Replay(spark, data_dir) as replay:
        documents = replay.stream_in_batches("documents", 3)
        await_queries(
            running.start_word_count_upsert(
                documents, replay.output, replay.settings, "text"
            )
        )
    return running.maintained_counts(spark, replay.output).read()


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per day in the ``text_lines`` stream."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            running.start_top_words(
                replay.stream("text_lines"), replay.output, replay.settings
            )
        )
    return running.top_words_table(spark, replay.output).read()


def stream_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the ``text_lines`` stream, using a fixed number of counters."""
    with Replay(spark, data_dir) as replay:
        lines = replay.stream("text_lines")
        await_queries(
            estimates.start_frequent_words(
                lines, replay.output, replay.settings, "line_text"
            )
        )
    return estimates.frequent_words_table(spark, replay.output).read()


def stream_approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth in the ``text_lines`` stream from per-day HyperLogLog sketches."""
    with Replay(spark, data_dir) as replay:
        await_queries(
            estimates.start_vocabulary_growth(
                replay.stream("text_lines"), replay.output, replay.settings
            )
        )
    return estimates.vocabulary_table(spark, replay.output).read()

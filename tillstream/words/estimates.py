"""Streaming jobs for approximate word statistics. State size is bounded regardless of vocabulary size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import sum_or_zero
from tillstream.operators.sketches import distinct_sketch, prune_counts
from tillstream.sinks.tables import SnapshotTable
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query
from tillstream.words.counts import explode_words, explode_words_with_day


def frequent_words_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table of :func:`start_frequent_words`."""
    return SnapshotTable(
        spark, path, "word string, estimated_count bigint, total_words bigint"
    )


def start_frequent_words(
    lines: DataFrame,
    output: str,
    settings: StreamSettings,
    column: str = "value",
    share: float = 0.001,
    error: float = 0.0005,
) -> StreamingQuery:
    """Publish the heavy hitters: all words with relative frequency at least ``share``, none below ``share - error``.

    Estimates never overcount, and undercount by at most ``error`` times the total word count, regardless of
    input order or batching. The state table holds about ``1 / error`` counters, plus one row with a null
    ``word`` that stores the exact running total of words and the maximum undercount of any counter.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    spark = lines.sparkSession
    output_table = frequent_words_table(spark, output)
    state_table = SnapshotTable(
        spark,
        settings.state_table("counters"),
        "word string, count bigint, seen bigint, lost bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.withColumns(
            {"count": F.lit(1), "seen": F.lit(1), "lost": F.lit(0)}
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("count", "seen", "lost")]
        with cached(
            increments.unionByName(state_table.read()).groupBy("word").agg(*sum_exprs)
        ) as merged:
            total_words, max_undercount = merged.agg(
                sum_or_zero("seen"), sum_or_zero("lost")
            ).first()
            summary = prune_counts(merged.select("word", "count"), math.ceil(1 / error))
            max_undercount += summary.discount
            frequent_words = summary.counts.filter(
                (F.col("count") + max_undercount) / max(total_words, 1) >= share
            )
            result = frequent_words.withColumns(
                {"estimated_count": F.col("count"), "total_words": F.lit(total_words)}
            )
            output_table.add(result, batch_id)

            totals = spark.range(1, numPartitions=1).select(
                F.lit(total_words).alias("seen"), F.lit(max_undercount).alias("lost")
            )
            state_table.add(
                summary.counts.unionByName(totals, allowMissingColumns=True).fillna(0),
                batch_id,
            )

    return start_foreach_batch_query(
        explode_words(lines, column), process_batch, settings, "frequent_words"
    )


def vocabulary_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table of :func:`start_vocabulary_growth`."""
    schema = (
        "sent_day date, word_count bigint, distinct_day bigint, distinct_so_far bigint"
    )
    return SnapshotTable(spark, path, schema)


def start_vocabulary_growth(
    lines: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Publish daily word totals with approximate daily and cumulative distinct word counts.

    Useful for estimating the state size of an exact word count. This job stores one HyperLogLog sketch per day.
    """
    output_table = vocabulary_table(lines.sparkSession, output)
    words_by_day = explode_words_with_day(lines).groupBy("sent_day")
    sketches = words_by_day.agg(
        F.count("*").alias("word_count"), distinct_sketch("word").alias("sketch")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # There is one row per day, so this unpartitioned window stays small regardless of input volume.
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("sent_day"))
        estimates = {
            "distinct_day": F.hll_sketch_estimate("sketch"),
            "distinct_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
        output_table.add(batch_df.withColumns(estimates), batch_id)

    return start_foreach_batch_query(
        sketches, process_batch, settings, "vocabulary_growth", "complete"
    )

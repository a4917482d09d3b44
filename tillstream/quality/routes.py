"""Reconcile invoices across ingestion routes."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import DAY_MS, floor_to
from tillstream.invoices.decoding import decode_invoices
from tillstream.operators.joins import spread_join
from tillstream.schemas import (
    FILE_LINE,
    LINE_POSITION,
    LONG,
    RECORD_POSITION,
    TEXT,
    TOPIC_RECORD,
    project_schema,
    build_struct,
)
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.history import HistoryTable
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

_POSITION_SCHEMA = build_struct(
    project_schema(TOPIC_RECORD, *RECORD_POSITION),
    project_schema(FILE_LINE, *LINE_POSITION),
)
_ARRIVAL_SCHEMA = build_struct(
    build_struct(InvoiceNumber=TEXT, micros=LONG), _POSITION_SCHEMA
)
ROUTE_MATCH = build_struct(
    build_struct(InvoiceNumber=TEXT, status=TEXT), _POSITION_SCHEMA
)


def count_arrivals(
    sources: Mapping[str, DataFrame], key: str = "InvoiceNumber"
) -> DataFrame:
    """Count rows per non-null ``key`` in each source, with one count column named after each source."""
    tagged = [
        df.select(key, F.lit(i).alias("_source"))
        for i, df in enumerate(sources.values())
    ]
    counts = [
        F.count_if(F.col("_source") == i).alias(name) for i, name in enumerate(sources)
    ]
    return (
        functools.reduce(DataFrame.union, tagged)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*counts)
    )


class RouteMatcher:
    """Match topic records by invoice number to file lines that land up to ``max_lag_days`` later.

    Late data must not be dropped, so a stream-stream join could never evict its state. Arrivals are stored
    in a Parquet table instead, and each batch reads only the invoice numbers and time range it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: StreamSettings,
        max_lag_days: int = 7,
    ):
        self.settings = settings
        self.reach = max_lag_days * DAY_MS * 1000
        self.pairs = BatchFolder(spark, output, ROUTE_MATCH)
        self._arrivals = HistoryTable(
            spark, settings.state_table("arrivals"), _ARRIVAL_SCHEMA, "InvoiceNumber"
        )

    def start(self, records: DataFrame, file_lines: DataFrame) -> StreamingQuery:
        """Start a query that appends each matched pair to the output in the batch where its second side arrives."""

        def decode_arrivals(
            df: DataFrame,
            payload_col: str,
            time_col: str,
            position_cols: tuple[str, ...],
        ) -> DataFrame:
            metadata_cols = [F.unix_micros(time_col).alias("micros"), *position_cols]
            return decode_invoices(
                df, "InvoiceNumber", keep=metadata_cols, payload=payload_col
            )

        arrivals = decode_arrivals(
            records, "record_value", "record_time", RECORD_POSITION
        ).unionByName(
            decode_arrivals(file_lines, "line_text", "landed_at", LINE_POSITION),
            allowMissingColumns=True,
        )
        keyed_arrivals = arrivals.filter(F.col("InvoiceNumber").isNotNull())
        return start_foreach_batch_query(
            keyed_arrivals, self._match, self.settings, "match_routes"
        )

    def unmatched(self) -> DataFrame:
        """Return the topic records (``topic_only``) and file lines (``file_only``) that have no match yet."""
        arrivals = self._arrivals.read()
        pairs = self.pairs.read()
        unmatched_dfs = [
            df.join(
                pairs.select(*position_cols).distinct(),
                list(position_cols),
                "left_anti",
            ).withColumn("status", F.lit(status))
            for df, position_cols, status in zip(
                _split_by_source(arrivals),
                (RECORD_POSITION, LINE_POSITION),
                ("topic_only", "file_only"),
            )
        ]
        return unmatched_dfs[0].unionByName(unmatched_dfs[1]).select(*ROUTE_MATCH.names)

    def report(self) -> DataFrame:
        """Return all matched pairs and unmatched rows."""
        return self.pairs.read().unionByName(self.unmatched())

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            min_micros, max_micros = batch_df.agg(
                F.min("micros"), F.max("micros")
            ).first()
            if min_micros is None:
                return
            in_time_range = F.col("micros").between(
                min_micros - self.reach, max_micros + self.reach
            )
            with cached(
                self._arrivals.read(batch_id, batch_df, in_time_range)
            ) as history:
                (new_records, new_lines), (old_records, old_lines) = _split_by_source(
                    batch_df
                ), _split_by_source(history)
                matches = self._pair(new_records, new_lines.unionByName(old_lines))
                if not self._arrivals.is_new(batch_id):
                    matches = matches.unionByName(self._pair(old_records, new_lines))
                self.pairs.add(matches, batch_id)
            self._arrivals.add(batch_df, batch_id)

    def _pair(self, records: DataFrame, file_lines: DataFrame) -> DataFrame:
        # Add a time bucket to the join key so that duplicates far apart in time are never compared.
        sent_micros = F.col("sent")
        bucket_width = max(self.reach, 1)
        buckets = F.array_distinct(
            F.array(
                floor_to(sent_micros, bucket_width),
                floor_to(sent_micros + self.reach, bucket_width),
            )
        )
        topic_side = records.select(
            "InvoiceNumber", F.col("micros").alias("sent"), *RECORD_POSITION
        )
        file_side = file_lines.select(
            "InvoiceNumber",
            "micros",
            floor_to("micros", bucket_width).alias("period"),
            *LINE_POSITION,
        )
        joined = spread_join(
            topic_side.withColumn("period", F.explode(buckets)),
            file_side,
            ["InvoiceNumber", "period"],
        )
        matches = joined.filter(
            F.col("micros").between(sent_micros, sent_micros + self.reach)
        )
        return matches.withColumn("status", F.lit("matched"))


def _split_by_source(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split arrivals into topic records and file lines."""
    return arrivals.filter(F.col("line_no").isNull()), arrivals.filter(
        F.col("line_no").isNotNull()
    )

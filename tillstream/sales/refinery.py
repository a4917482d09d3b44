"""Medallion pipeline from the topic to daily sales: three streams, each reading the previous stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import (
    REVERSIBLE_SUM_SCHEMA,
    to_reversible_sum,
    finalize_reversible_sum,
    merge_reversible_sums,
    sum_or_zero,
)
from tillstream.functions.times import is_plausible_time, utc_day
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import FLATTENED_PATHS
from tillstream.invoices.versions import CurrentLinesTable, get_latest_lines
from tillstream.operators.joins import lookup_join
from tillstream.operators.nested import conform_to_schema
from tillstream.schemas import (
    QUARANTINED_RECORD,
    TEXT,
    TOPIC_RECORD,
    as_schema,
    build_struct,
)
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.tables import KeyedTable
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

_KEYS = ("sale_day", "StoreID", "category")
_COUNTS = ("invoice_count", "line_count", "units")
_METRICS_SCHEMA = "sale_day date, StoreID string, category string, invoice_count bigint, line_count bigint, units bigint"


class MedallionPipeline:
    """Runs the ``raw``, ``clean`` and ``report`` stages, storing their outputs under the ``home`` directory.

    Attributes:
        raw: All topic records, unmodified.
        quarantine: Records missing an invoice number or a plausible timestamp, with the rejection ``reason``.
        lines: Flattened line items of each invoice's current version, enriched with the product category.
        changes: Sales deltas from each clean batch, net of the invoice versions it superseded.
        sales: Daily sales, aggregated from those deltas.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.raw = BatchFolder(spark, f"{home}/raw", TOPIC_RECORD)
        self.quarantine = BatchFolder(
            spark, f"{home}/quarantine", build_struct(QUARANTINED_RECORD, reason=TEXT)
        )
        self.lines = CurrentLinesTable(spark, f"{home}/lines", category=TEXT)
        self.changes = BatchFolder(
            spark,
            f"{home}/changes",
            as_schema(f"{_METRICS_SCHEMA}, {REVERSIBLE_SUM_SCHEMA}"),
        )
        schema = f"{_METRICS_SCHEMA}, revenue double"
        week = F.expr("unix_date(sale_day) div 7")
        self.sales = KeyedTable(
            spark, f"{home}/sales", schema, _KEYS, week, keep="line_count > 0"
        )

    def start(
        self, records: DataFrame, products: DataFrame, settings: StreamSettings
    ) -> list[StreamingQuery]:
        """Start all stages, each with its own checkpoint. In drain mode, the stages run sequentially."""
        stages = (
            lambda: self.start_raw(records, settings),
            lambda: self.start_clean(products, settings),
            lambda: self.start_report(settings),
        )
        queries: list[StreamingQuery] = []
        try:
            for start_stage in stages:
                if queries and settings.drain:
                    queries[-1].awaitTermination()
                queries.append(start_stage())
        except Exception:
            for query in queries:
                query.stop()
            raise
        return queries

    def start_raw(self, records: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_foreach_batch_query(
            records, self.raw.add, settings.branch("raw"), "raw"
        )

    def start_clean(
        self, products: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        has_valid_time = is_plausible_time("CreatedTime").eqNullSafe(True)
        reason = F.when(F.col("InvoiceNumber").isNull(), "no_number").when(
            ~has_valid_time, "no_time"
        )
        validated = decode_invoices(
            self.raw.stream(), *FLATTENED_PATHS, keep=QUARANTINED_RECORD.names
        ).withColumns(
            {
                "reason": reason,
                "record_value": F.when(reason.isNotNull(), F.col("record_value")),
            }
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.quarantine.add(batch_df.filter("reason IS NOT NULL"), batch_id)
                lines = get_latest_lines(batch_df.filter("reason IS NULL"))
                with cached(
                    lookup_join(
                        lines, products.select("ItemCode", "category"), ["ItemCode"]
                    )
                ) as updates:
                    with cached(
                        self.lines.read(updates.select("InvoiceNumber"))
                    ) as existing:
                        deltas = _metric_deltas(
                            self.lines.merge(existing, updates), 1
                        ).unionByName(_metric_deltas(existing, -1))
                        self.changes.add(
                            conform_to_schema(
                                _sum_metrics(deltas), self.changes.schema
                            ),
                            batch_id,
                        )
                    self.lines.add(updates, batch_id)

        return start_foreach_batch_query(
            validated, process_batch, settings.branch("clean"), "clean"
        )

    def start_report(self, settings: StreamSettings) -> StreamingQuery:
        totals = _sum_metrics(self.changes.stream()).withColumn(
            "revenue", finalize_reversible_sum()
        )
        return start_foreach_batch_query(
            totals, self.sales.add, settings.branch("report"), "report", "update"
        )


def _metric_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Compute each invoice's metric deltas by day, store and category. ``sign`` is 1 to add or -1 to retract."""
    line_items = lines.filter("item_no IS NOT NULL").withColumn(
        "sale_day", utc_day("CreatedTime")
    )
    by_invoice = line_items.select("*", *to_reversible_sum("TotalValue", sign)).groupBy(
        *_KEYS, "InvoiceNumber"
    )
    counts = (
        sign * count for count in (F.lit(1), F.count("*"), sum_or_zero("ItemQty"))
    )
    return by_invoice.agg(
        *(expr.alias(name) for expr, name in zip(counts, _COUNTS)),
        *merge_reversible_sums(),
    )


def _sum_metrics(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNTS], *merge_reversible_sums()
    )

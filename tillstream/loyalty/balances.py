"""Loyalty card statements, streaming point balances and milestone notifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import (
    REVERSIBLE_SUM_SCHEMA,
    to_reversible_sum,
    finalize_reversible_sum,
    is_finite,
    merge_reversible_sums,
)
from tillstream.functions.payloads import to_compact_json
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.versions import VERSION_ORDER, decode_versioned_invoices
from tillstream.loyalty.cards import CARD
from tillstream.loyalty.notifications import POINTS, POINTS_RATE, points_for
from tillstream.operators.groups import latest_per_key
from tillstream.operators.ordered import running, total
from tillstream.schemas import DOUBLE, INT, TEXT, project_schema, build_struct
from tillstream.sinks.history import HistoryTable
from tillstream.sinks.tables import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.storage import cached
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

MILESTONES = (1_000, 10_000, 100_000)
MILESTONE_MESSAGE = build_struct(
    CustomerCardNo=TEXT, milestone=INT, points_when_sent=DOUBLE
)


def build_card_statements(invoices: DataFrame, rate: float = POINTS_RATE) -> DataFrame:
    """Return the points and running card balance for each invoice with a card, a timestamp and a finite total.

    All cards earn points, including the walk-in card. A card's invoices with equal timestamps show the same balance.
    """
    valid_df = invoices.filter(
        F.col(CARD).isNotNull()
        & F.col("CreatedTime").isNotNull()
        & is_finite("TotalAmount")
    )
    entries = valid_df.select(CARD, "CreatedTime", "InvoiceNumber", "TotalAmount")
    return running(entries, [CARD], ["CreatedTime"], spent=total("TotalAmount")).select(
        CARD,
        "CreatedTime",
        "InvoiceNumber",
        points_for("TotalAmount", rate).alias(POINTS),
        points_for("spent", rate).alias("balance"),
    )


class BalanceTable(KeyedTable):
    """Output table of :func:`start_balances`, with one row per card that has a current invoice."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CARD} string, invoice_count bigint, points double, {REVERSIBLE_SUM_SCHEMA}"
        super().__init__(spark, path, schema, [CARD], keep="invoice_count > 0")

    def balances(self) -> DataFrame:
        """Return the invoice count and points for each card."""
        return self.read().select(CARD, "invoice_count", "points")


def start_balances(
    records: DataFrame,
    output_path: str,
    settings: StreamSettings,
    rate: float = POINTS_RATE,
) -> StreamingQuery:
    """Maintain each card's balance from the latest version of each invoice.

    Duplicate invoices are counted once. A correction retracts the previous version's points, even if they were
    credited to a different card. Each batch reads and rewrites only the partitions for its invoices and their cards.
    """
    spark = records.sparkSession
    stream = decode_versioned_invoices(records, CARD, "TotalAmount")
    balance_table = BalanceTable(spark, output_path)
    history = HistoryTable(
        spark, settings.state_table("versions"), stream.schema, "InvoiceNumber"
    )

    def upsert_balances(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_latest_invoices(batch_df)) as incoming_df, cached(
            _get_latest_invoices(history.read(batch_id, incoming_df))
        ) as previous_df:
            latest_df = _get_latest_invoices(incoming_df.unionByName(previous_df))
            with cached(
                _balance_deltas(latest_df, 1).unionByName(
                    _balance_deltas(previous_df, -1)
                )
            ) as deltas:
                by_card = deltas.unionByName(
                    balance_table.read(deltas.select(CARD)).drop("points")
                ).groupBy(CARD)
                new_balances = by_card.agg(
                    F.sum("invoice_count").alias("invoice_count"),
                    *merge_reversible_sums(),
                )
                balance_table.add(
                    new_balances.withColumn(
                        "points", points_for(finalize_reversible_sum(), rate)
                    ),
                    batch_id,
                )
            history.add(incoming_df, batch_id)

    return start_foreach_batch_query(
        stream, upsert_balances, settings, "loyalty_balances"
    )


def start_milestones(
    records: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    milestones: Sequence[int] = MILESTONES,
    rate: float = POINTS_RATE,
) -> StreamingQuery:
    """Send a message, keyed by card, in the batch where a card's points first reach a milestone.

    Only positive totals are counted, so a refund cannot cause a card to reach the same milestone twice.
    """
    spark = records.sparkSession
    history = HistoryTable(
        spark,
        settings.state_table("sent"),
        project_schema(MILESTONE_MESSAGE, CARD, "milestone"),
        CARD,
    )
    purchases = decode_invoices(records, CARD, "TotalAmount").filter(
        F.col(CARD).isNotNull() & is_finite("TotalAmount") & (F.col("TotalAmount") > 0)
    )
    reached_milestones = (
        purchases.groupBy(CARD)
        .agg(points_for(F.sum("TotalAmount"), rate).alias("points_when_sent"))
        .withColumn("milestone", F.explode(F.lit(sorted(set(milestones)))))
        .filter(F.col("points_when_sent") >= F.col("milestone"))
    )

    def send_milestones(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sent_milestones = history.read(batch_id, matching=batch_df)
            with cached(
                batch_df.join(sent_milestones, [CARD, "milestone"], "left_anti")
            ) as new_milestones:
                value = to_compact_json(*MILESTONE_MESSAGE.names)
                topic.send(
                    new_milestones.select(
                        F.col(CARD).alias("key"), value.alias("value")
                    ),
                    batch_id,
                )
                history.add(new_milestones, batch_id)

    return start_foreach_batch_query(
        reached_milestones, send_milestones, settings, "loyalty_milestones", "update"
    )


def _get_latest_invoices(invoices: DataFrame) -> DataFrame:
    return latest_per_key(invoices, ["InvoiceNumber"], VERSION_ORDER)


def _balance_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    """Return the card balance delta from crediting (``sign=1``) or retracting (``sign=-1``) each invoice."""
    card_invoices = invoices.filter(F.col(CARD).isNotNull())
    return card_invoices.select(
        CARD,
        F.lit(sign).alias("invoice_count"),
        *to_reversible_sum("TotalAmount", sign),
    )

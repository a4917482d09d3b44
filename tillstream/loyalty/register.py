"""The card register: CSV change records that each give a card's state from an effective time onward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.loyalty.cards import CARD
from tillstream.operators.ordered import running_max, running, with_lag
from tillstream.schemas import CARD_LINE, LONG, TEXT, build_struct
from tillstream.sinks.tables import VersionedTable
from tillstream.sources.landing import reorder_schema_by_header
from tillstream.storage import materialize
from tillstream.streaming.launch import StreamSettings, start_foreach_batch_query

CARD_ENTRY = build_struct(
    CustomerCardNo=TEXT, CustomerType=TEXT, ChangedTime=LONG, HolderName=TEXT, City=TEXT
)
TYPE_PERIOD = build_struct(
    CustomerCardNo=TEXT, CustomerType=TEXT, valid_from=LONG, valid_to=LONG
)


def parse_card_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV export lines into five string columns, using the header for column order."""
    schema_ddl = F.lit(reorder_schema_by_header(lines, CARD_LINE).toDDL())
    return lines.filter(F.col("line_no") != 1).select(
        F.inline(F.array(F.from_csv("line_text", schema_ddl)))
    )


def parse_card_entries(df: DataFrame) -> DataFrame:
    """Keep rows with a card number and a ``ChangedTime`` of 1 to 18 digits, and cast that time to long."""
    is_valid = F.col(CARD).isNotNull() & F.col("ChangedTime").rlike(r"\A[0-9]{1,18}\z")
    return df.filter(is_valid).withColumn(
        "ChangedTime", F.col("ChangedTime").try_cast("long")
    )


def register_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table written by :func:`start_register_upsert`."""
    return VersionedTable(
        spark,
        path,
        CARD_ENTRY,
        [CARD],
        ["ChangedTime", "CustomerType", "HolderName", "City"],
    )


def start_register_upsert(
    df: DataFrame, output_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest full row per card from a stream of export rows that may be late or duplicated."""
    table = register_table(df.sparkSession, output_path)
    return start_foreach_batch_query(
        parse_card_entries(df), table.add, settings, "card_register"
    )


def get_type_changes(entries: DataFrame) -> DataFrame:
    """Return one non-null customer type per card and change time, taking the maximum on conflict."""
    typed_entries = entries.filter(F.col("CustomerType").isNotNull())
    return typed_entries.groupBy(CARD, "ChangedTime").agg(
        F.max("CustomerType").alias("CustomerType")
    )


def build_type_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each card's customer type.

    ``valid_to`` is the next period's ``valid_from``, or null for the current period.
    """
    changes = materialize(get_type_changes(entries))
    lagged = with_lag(changes, [CARD], ["ChangedTime"], type_before="CustomerType")
    period_starts = lagged.filter(
        ~F.col("CustomerType").eqNullSafe(F.col("type_before"))
    ).select(
        CARD,
        "CustomerType",
        F.col("ChangedTime").alias("valid_from"),
        (-F.col("ChangedTime")).alias("age"),
    )
    return with_lag(period_starts, [CARD], ["age"], valid_to="valid_from").select(
        *TYPE_PERIOD.names
    )


def with_registered_type(invoices: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the card's ``registered_type`` at the time of sale and whether the invoice's type ``agrees``.

    This as-of join avoids pairing every invoice with every entry: it unions both into one timeline per
    card and forward-fills the latest entry.
    """
    changes = get_type_changes(entries).select(
        CARD,
        F.col("ChangedTime").alias("CreatedTime"),
        F.struct("ChangedTime", "CustomerType").alias("_entry"),
    )
    has_card = F.col(CARD).isNotNull()
    timeline = invoices.filter(has_card).unionByName(
        materialize(changes), allowMissingColumns=True
    )
    forward_filled = running(
        timeline, [CARD], ["CreatedTime"], _in_force=running_max("_entry")
    )
    forward_filled = forward_filled.unionByName(
        invoices.filter(~has_card), allowMissingColumns=True
    )
    registered_type = F.col("_in_force.CustomerType")
    return forward_filled.filter(F.col("_entry").isNull()).select(
        *invoices.columns,
        registered_type.alias("registered_type"),
        (F.col("CustomerType") == registered_type).alias("agrees"),
    )

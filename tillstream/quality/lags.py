"""Latency metrics for invoice delivery to the topic and for resent duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import is_plausible_time
from tillstream.invoices.archiving import DEDUP_KEY
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.versions import RECORD_METADATA_COLUMNS
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import values_at_ranks
from tillstream.storage import materialize

_QUANTILES_PER_MILLE = {
    "min_ms": 0,
    "p50_ms": 500,
    "p90_ms": 900,
    "p99_ms": 990,
    "p999_ms": 999,
    "max_ms": 1000,
}


def compute_delivery_lags(records_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and exact quantiles of delivery and resend lag, per store and overall.

    ``delivery`` is the time from a sale to its record, and indicates how long an hourly window must accept late
    data. ``resend`` is the time from an invoice's first record to each later duplicate, and indicates how long
    deduplication state must be retained.
    """
    invoices_df = decode_invoices(
        records_df,
        "StoreID",
        *DEDUP_KEY,
        keep=[F.struct(*RECORD_METADATA_COLUMNS).alias("stamp")],
    )
    valid_df = invoices_df.filter(is_plausible_time("CreatedTime"))
    deliveries_df = materialize(
        valid_df.select("StoreID", "stamp", F.struct(*DEDUP_KEY).alias("sale"))
    )
    by_sale = deliveries_df.filter("sale.InvoiceNumber IS NOT NULL").groupBy("sale")
    resent_df = materialize(
        by_sale.agg(F.min("stamp").alias("first"), F.count("*").alias("copies")).filter(
            "copies > 1"
        )
    )
    duplicates_df = lookup_join(deliveries_df, resent_df, ["sale"], "inner").filter(
        "stamp > first"
    )
    lags_df = _lags_by_scope(deliveries_df, "delivery", "sale.CreatedTime").union(
        _lags_by_scope(duplicates_df, "resend", "unix_millis(first.record_time)")
    )

    ranks = {
        name: lambda size, q=q: size * q / 1000
        for name, q in _QUANTILES_PER_MILLE.items()
    }
    counts_df = lags_df.groupBy("scope").agg(F.count("*").alias("record_count"))
    report_df = counts_df.join(
        values_at_ranks(lags_df, ["scope"], "lag", **ranks), "scope"
    )
    return report_df.select("scope.*", "record_count", *_QUANTILES_PER_MILLE)


def _lags_by_scope(df: DataFrame, measure: str, start_ms_expr: str) -> DataFrame:
    """Emit each row's ``lag`` twice: once in its store's ``scope`` and once in the all-stores scope."""
    scopes = [
        f"struct('{measure}' AS measure, '{level}' AS level, {store_expr} AS StoreID)"
        for level, store_expr in (("store", "StoreID"), ("all", "string(NULL)"))
    ]
    lag_expr = f"unix_millis(stamp.record_time) - {start_ms_expr} AS lag"
    return df.selectExpr(f"explode(array({', '.join(scopes)})) AS scope", lag_expr)

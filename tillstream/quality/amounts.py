"""Data quality checks for invoice amounts: arithmetic validation, reconciliation and per-store outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite, length_or_zero, sum_or_zero
from tillstream.invoices.lines import ITEMS
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import exact_medians
from tillstream.storage import materialize

# Tax rates as a fraction of the invoice total.
TAX_RATES = {"CGST": 0.025, "SGST": 0.025, "CESS": 0.00125}
TOLERANCE = 0.01


def find_arithmetic_violations(
    invoices_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per ``rule`` whose ``stated`` value differs from ``expected`` by more than ``tolerance``.

    The rules cover the item count, the total, each tax and each line's value (identified by ``item_no``).
    A rule is skipped if either value is null or non-finite.
    """

    def build_check(
        rule: str, stated: Column, expected: Column, item_no: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(item_no).cast("int").alias("item_no"),
            stated.cast("double").alias("stated"),
            expected.cast("double").alias("expected"),
        )

    def build_line_check(item: Column, index: Column) -> Column:
        return build_check(
            "line_value",
            item["TotalValue"],
            item["ItemPrice"] * item["ItemQty"],
            index + 1,
        )

    total = F.col("TotalAmount")
    invoice_checks = F.array(
        build_check(
            "item_count",
            F.col("NumberOfItems"),
            length_or_zero(F.col(ITEMS)["TotalValue"]),
        ),
        build_check("total", total, _sum_line_values()),
        *[
            build_check(tax.lower(), F.col(tax), total * rate)
            for tax, rate in TAX_RATES.items()
        ],
    )
    line_items = F.arrays_zip(
        *[
            F.col(ITEMS)[name].alias(name)
            for name in ("ItemPrice", "ItemQty", "TotalValue")
        ]
    )
    line_checks = F.coalesce(F.transform(line_items, build_line_check), F.array())
    checks_df = invoices_df.select(
        "InvoiceNumber", F.inline(F.concat(invoice_checks, line_checks))
    )
    abs_diff = F.abs(F.col("stated") - F.col("expected"))
    return checks_df.filter(
        is_finite("stated") & is_finite("expected") & (abs_diff > tolerance)
    )


def find_unreconciled_invoices(
    invoices_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the invoice numbers whose line items are missing or don't sum to their notification amounts.

    Each row of ``invoices_df`` produces one notification and one line per item, so both totals are computed
    directly from the invoice, with no flattening or join.
    """
    totals_df = (
        invoices_df.filter(F.col("InvoiceNumber").isNotNull())
        .select(
            "InvoiceNumber",
            "TotalAmount",
            length_or_zero(ITEMS).alias("lines"),
            _sum_line_values().alias("value"),
        )
        .groupBy("InvoiceNumber")
        .agg(
            F.count("*").alias("message_count"),
            F.sum("lines").alias("line_count"),
            sum_or_zero("TotalAmount").alias("notified_amount"),
            F.sum("value").alias("line_amount"),
        )
    )
    abs_diff = F.abs(F.col("notified_amount") - F.col("line_amount"))
    finding = F.when(F.col("line_count") == 0, "no_lines").when(
        abs_diff > tolerance, "amount_differs"
    )
    findings_df = totals_df.select(
        "InvoiceNumber", finding.alias("finding"), *totals_df.columns[1:]
    )
    return findings_df.filter(F.col("finding").isNotNull())


def find_amount_outliers(invoices_df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return invoices whose total is over ``threshold`` median absolute deviations (MAD) from their store's median.

    Both medians are exact. Stores with a MAD of 0 have no scale to compare against and are skipped.
    """
    is_valid = F.col("StoreID").isNotNull() & is_finite("TotalAmount")
    sales_df = invoices_df.filter(is_valid).select(
        "InvoiceNumber", "StoreID", "TotalAmount"
    )

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return lookup_join(
            df,
            materialize(exact_medians(df, ["StoreID"], value_col, output_col)),
            ["StoreID"],
            "inner",
        )

    abs_deviation = F.abs(F.col("TotalAmount") - F.col("median_amount"))
    deviations_df = with_median(sales_df, "TotalAmount", "median_amount").withColumn(
        "distance", abs_deviation
    )
    mad_df = with_median(deviations_df, "distance", "median_deviation")
    is_outlier = (F.col("median_deviation") > 0) & (
        F.col("distance") > threshold * F.col("median_deviation")
    )
    return mad_df.filter(is_outlier).select(
        *sales_df.columns, "median_amount", "median_deviation"
    )


def _sum_line_values() -> Column:
    """Sum an invoice's non-null line values, returning 0 if there are none."""
    values = F.col(ITEMS)["TotalValue"]
    zero = F.lit(0.0)
    return F.coalesce(
        F.aggregate(values, zero, lambda acc, value: acc + F.coalesce(value, zero)),
        zero,
    )

"""Detect anomalies in each till's daily activity for fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import DAY_MS, HOUR_MS, floor_to
from tillstream.invoices.lines import with_valid_sale_day
from tillstream.operators.groups import latest_per_key
from tillstream.operators.ordered import with_positions
from tillstream.storage import materialize

_TILL = ("StoreID", "PosID")
_TILL_DAY = (*_TILL, "sale_day")
_SHIFT_HOURS = 4


def rank_till_days(invoices: DataFrame, prior_weight: float = 50.0) -> DataFrame:
    """Rank all till-days by descending anomaly ``score``, with the most anomalous ``trait`` of each.

    Each invoice has one trait (category) in each of four aspects: refund or sale, correction or original,
    payment method, and time of day. A till's baseline share of a trait is estimated from its other days
    (leave-one-out), so an anomalous day can't bias its own baseline, and is smoothed with a chain-wide prior
    worth ``prior_weight`` invoices. The score sums the Poisson deviance of the traits that exceed their
    baseline. Scores above about 25 rarely occur by chance. Resent invoices are deduplicated.
    """
    trait_counts = materialize(_count_traits(invoices))
    observed = F.col("seen")

    def sum_over(*keys: str) -> Column:
        # A till has at most 13 rows per day, so window partition size is bounded by the number of days.
        return F.sum(observed).over(Window.partitionBy(*keys))

    # One row for each of the 13 traits.
    chain_stats = trait_counts.groupBy("aspect", "trait").agg(
        F.sum(observed).alias("seen")
    )
    chain_stats = chain_stats.select(
        "trait", (observed / sum_over("aspect")).alias("chain_share")
    )
    day_total = sum_over(*_TILL_DAY, "aspect")
    till_total = sum_over(*_TILL, "aspect")
    baseline_share = (
        sum_over(*_TILL, "trait") - observed + prior_weight * F.col("chain_share")
    ) / (till_total - day_total + prior_weight)
    expected = F.col("expected")
    deviance = F.when(
        observed > expected,
        2 * (observed * F.log(observed / expected) - observed + expected),
    ).otherwise(0.0)
    with_expected = (
        trait_counts.repartition(*_TILL)
        .join(F.broadcast(chain_stats), "trait")
        .withColumn("expected", day_total * baseline_share)
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, observed))

    top_trait = F.max(
        F.struct(
            deviance,
            "trait",
            observed.alias("trait_count"),
            expected.alias("trait_expected"),
        )
    )
    daily_scores = with_expected.groupBy(*_TILL_DAY).agg(
        count_where(F.col("aspect") == "payment").alias("invoice_count"),
        *[
            count_where(F.col("trait") == trait).alias(f"{trait}_count")
            for trait in ("refund", "correction", "cash")
        ],
        F.round(F.sum(deviance), 6).alias("score"),
        *[
            top_trait[name].alias(name)
            for name in ("trait", "trait_count", "trait_expected")
        ],
    )
    return with_positions(daily_scores, [F.desc("score"), *_TILL_DAY], "place")


def _count_traits(invoices: DataFrame) -> DataFrame:
    """Count occurrences of each trait per till and day, in the ``seen`` column."""
    columns = (
        "InvoiceNumber",
        *_TILL_DAY,
        "CreatedTime",
        "TotalAmount",
        "PaymentMethod",
    )
    versions = (
        with_valid_sale_day(invoices).dropna(subset=_TILL).select(*columns).distinct()
    )
    has_invoice_number = F.col("InvoiceNumber").isNotNull()
    originals = latest_per_key(
        versions.filter(has_invoice_number), ["InvoiceNumber"], [-F.col("CreatedTime")]
    )

    def build_trait(aspect: str, trait: Column | str, weight: int = 1) -> Column:
        return F.struct(
            F.lit(aspect).alias("aspect"),
            F.lit(trait).alias("trait"),
            F.lit(weight).alias("seen"),
        )

    payment = F.lower(F.trim("PaymentMethod"))
    shift_start = (
        floor_to(F.pmod("CreatedTime", F.lit(DAY_MS)), _SHIFT_HOURS * HOUR_MS) / HOUR_MS
    ).cast("int")
    traits = F.array(
        build_trait(
            "kind", F.when(F.col("TotalAmount") < 0, "refund").otherwise("sale")
        ),
        build_trait(
            "version", F.when(has_invoice_number, "correction").otherwise("original")
        ),
        build_trait(
            "payment",
            F.when(payment.isin("cash", "card"), payment).otherwise("other payment"),
        ),
        build_trait(
            "hours",
            F.concat(
                F.lit("hours "),
                shift_start,
                F.lit("-"),
                shift_start + _SHIFT_HOURS,
                F.lit(" UTC"),
            ),
        ),
    )
    # Every version with an invoice number was counted as a correction above; reclassify the earliest as the original.
    adjustments = F.array(
        build_trait("version", "correction", -1), build_trait("version", "original")
    )
    trait_rows = versions.select(*_TILL_DAY, F.inline(traits)).union(
        originals.select(*_TILL_DAY, F.inline(adjustments))
    )
    return (
        trait_rows.groupBy(*_TILL_DAY, "aspect", "trait")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") > 0)
    )

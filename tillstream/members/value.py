"""RFM scoring and cohort retention for loyalty members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite, sum_or_zero
from tillstream.functions.times import start_of_week
from tillstream.invoices.lines import with_valid_sale_day
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.ordered import values_at_ranks
from tillstream.storage import materialize


def compute_rfm_scores(invoices: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each member from 1 to ``num_buckets`` on last purchase date, number of visit days and spend.

    A score increases by one for each full ``1 / num_buckets`` of members with a strictly lower value, so
    ties get the same score. This is equivalent to counting the quantile thresholds that the value exceeds,
    so those few thresholds are computed first and members are then scored without a sort.
    """
    spend = sum_or_zero(F.when(is_finite("TotalAmount"), F.col("TotalAmount")))
    members = materialize(
        filter_member_rows(with_valid_sale_day(invoices))
        .groupBy(CARD)
        .agg(
            F.max("sale_day").alias("last_day"),
            F.count_distinct("sale_day").alias("visit_days"),
            F.round(spend, 2).alias("spend"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_day").cast("double"),
        "frequency_score": F.col("visit_days").cast("double"),
        "spend_score": F.col("spend"),
    }
    unpivoted = members.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    ranks = {
        f"limit{i}": lambda count, i=i: count * i / num_buckets
        for i in range(1, num_buckets)
    }
    thresholds = {
        row[0]: row[1:]
        for row in values_at_ranks(unpivoted, ["measure"], "value", **ranks).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            F.lit(1),
        )

    return members.withColumns({name: compute_score(name) for name in measures})


def compute_weekly_retention(invoices: DataFrame) -> DataFrame:
    """Compute weekly active members and retention, with cohorts defined by the week of first purchase."""
    # collect_set is bounded by the number of calendar weeks, however many invoices a member has.
    members = (
        filter_member_rows(with_valid_sale_day(invoices))
        .groupBy(CARD)
        .agg(F.collect_set(start_of_week("sale_day")).alias("weeks"))
    )
    visits = members.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    activity = visits.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_members")
    )
    cohorts = activity.withColumn(
        "cohort_size", F.max("active_members").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_members") / F.col("cohort_size")
    )

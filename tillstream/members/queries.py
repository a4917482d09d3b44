"""Member analytics jobs that run on the invoice archive in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import start_of_day_ms
from tillstream.invoices.lines import with_valid_sale_day
from tillstream.members import (
    households,
    lookalikes,
    recommendations,
    returns,
    segments,
    value,
)
from tillstream.sources.tables import read_table


def card_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.compute_rfm_scores(read_table(spark, data_dir, "invoices"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new members."""
    return value.compute_weekly_retention(read_table(spark, data_dir, "invoices"))


def link_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to a household based on shared contact numbers."""
    return households.assign_households(read_table(spark, data_dir, "invoices"))


def lookalike_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each member, where possible, to another whose item set has a Jaccard similarity of at least 0.2."""
    return lookalikes.find_lookalikes(read_table(spark, data_dir, "invoices"))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's purchase features and cluster the members into five segments."""
    return segments.assign_segments(read_table(spark, data_dir, "invoices"))


def recommend_items(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 3, 11)
) -> DataFrame:
    """Recommend ten items that each member hasn't bought, based on purchases before ``as_of``."""
    history = with_valid_sale_day(read_table(spark, data_dir, "invoices")).filter(
        F.col("CreatedTime") < start_of_day_ms(as_of)
    )
    return recommendations.recommend(history)


def predict_member_return(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 2, 26)
) -> DataFrame:
    """Return each member's probability of buying in the four weeks from ``as_of``, and the actual outcome."""
    return returns.predict_return_probabilities(
        read_table(spark, data_dir, "invoices"), as_of
    )

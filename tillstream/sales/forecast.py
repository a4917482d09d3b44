"""Forecast daily invoice counts per store."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import DAY_MS, start_of_day_ms
from tillstream.invoices.lines import with_valid_sale_day
from tillstream.operators.groups import count_by
from tillstream.storage import materialize

HALF_LIFE_WEEKS = 12


def forecast_week(
    invoices: DataFrame,
    stores: DataFrame,
    first_day: dt.date,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return each store's ``forecast`` and ``actual`` invoice counts for the 7 days starting on ``first_day``.

    Per-store counts are too noisy to estimate trend or weekly seasonality, so both are fitted chain-wide.
    The forecast is then allocated by each store's share of invoices, which is 0 without history. All days
    before ``first_day`` are used, with exponentially decaying weights that halve every ``half_life_weeks``.
    """
    invoices_in_range = with_valid_sale_day(
        invoices.filter(F.col("CreatedTime") < start_of_day_ms(first_day) + 7 * DAY_MS)
    )
    daily_counts = materialize(
        count_by(
            invoices_in_range,
            "StoreID",
            F.datediff("sale_day", F.lit(first_day)).alias("day"),
        )
    )
    day, count = F.col("day"), F.col("count")

    # Safe to collect: one row per day, spanning at most a century.
    history = dict(daily_counts.filter(day < 0).groupBy("day").sum("count").collect())
    chain_counts = np.zeros(-7 * (min(history, default=0) // 7))
    chain_counts[list(history)] = list(history.values())
    decay = 0.5 ** (1 / (7 * half_life_weeks))
    latest_day = max(history, default=0)
    weighted_total = sum(
        day_count * decay ** (latest_day - past_day)
        for past_day, day_count in history.items()
    )
    forecast_factors = predict_next_week(
        chain_counts.reshape(-1, 7), half_life_weeks
    ) / max(weighted_total, 1)

    by_store = (
        stores.select("StoreID")
        .join(daily_counts, "StoreID", "left")
        .groupBy("StoreID")
    )
    store_counts = by_store.agg(
        sum_or_zero(F.when(day < 0, count * F.pow(decay, latest_day - day))).alias(
            "past"
        ),
        F.array(
            *[sum_or_zero(F.when(day == day_offset, count)) for day_offset in range(7)]
        ).alias("actuals"),
    )
    return store_counts.select(
        "StoreID", "past", F.posexplode("actuals").alias("day", "actual")
    ).select(
        "StoreID",
        F.date_add(F.lit(first_day), "day").alias("sale_day"),
        (F.col("past") * F.lit(forecast_factors.tolist())[day]).alias("forecast"),
        "actual",
    )


def predict_next_week(
    weeks: np.ndarray, half_life_weeks: float = HALF_LIFE_WEEKS
) -> np.ndarray:
    """Predict the next 7 daily counts from ``weeks``, a matrix with one row per week, oldest first.

    The weekly total is extrapolated using the median pairwise slope (Theil-Sen), which is robust to a partial
    first week or an outlier day. It is split across weekdays by their median shares. All medians are weighted
    by recency, with a half-life of ``half_life_weeks``.
    """
    totals = weeks.sum(axis=1)
    active_weeks = np.flatnonzero(totals)
    if not active_weeks.size:
        return np.zeros(7)
    totals = totals[active_weeks]
    weights = 0.5 ** ((active_weeks[-1] - active_weeks) / half_life_weeks)
    slope = 0.0
    if active_weeks.size > 3:
        earlier, later = np.triu_indices(active_weeks.size, 1)
        slopes = (totals[later] - totals[earlier]) / (
            active_weeks[later] - active_weeks[earlier]
        )
        slope = _weighted_median(slopes, weights[earlier] * weights[later])
    level = max(
        _weighted_median(totals + slope * (len(weeks) - active_weeks), weights), 0.0
    )
    shares = _weighted_median(weeks[active_weeks] / totals[:, None], weights)
    return level * (shares / shares.sum() if shares.any() else np.full(7, 1 / 7))


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, method="inverted_cdf", weights=weights)

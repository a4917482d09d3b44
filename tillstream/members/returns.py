"""Predict which members will make a repeat purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import DAY_MS, start_of_day_ms
from tillstream.invoices.lines import with_valid_sale_day
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.operators.classifier import train_classifier, with_probability
from tillstream.storage import materialize, create_scratch_folder

_FEATURES = ("log_visits", "log_absence")
_HALF_LIFE_DAYS = 28


def predict_return_probabilities(
    invoices: DataFrame, as_of: dt.date, horizon_days: int = 28
) -> DataFrame:
    """Predict the ``probability`` that each member seen before ``as_of`` buys within the next ``horizon_days``.

    The model is trained on a snapshot from one horizon earlier, where labels are known, so no data from
    ``as_of`` onward leaks into training. ``returned`` is the outcome observed in the available invoices.
    """
    eligible_invoices = invoices.filter(
        F.col("CreatedTime") < start_of_day_ms(as_of) + horizon_days * DAY_MS
    )
    visits = materialize(
        filter_member_rows(with_valid_sale_day(eligible_invoices))
        .select(CARD, "sale_day")
        .distinct()
    )
    training_data = _build_features_as_of(
        visits, as_of - dt.timedelta(horizon_days), horizon_days
    )
    model_path = (
        create_scratch_folder(invoices.sparkSession, "returns") / "model"
    ).path
    train_classifier(training_data, _FEATURES, "returned", model_path)
    scored = with_probability(
        _build_features_as_of(visits, as_of, horizon_days), model_path
    )
    return scored.select(CARD, "probability", "returned")


def _build_features_as_of(
    visits: DataFrame, as_of: dt.date, horizon_days: int
) -> DataFrame:
    """Build each member's frequency and recency features from visits before ``as_of``.

    The ``returned`` label is true if the member bought again within the horizon.
    """
    age_days = F.datediff(F.lit(as_of), "sale_day")
    past_age_days = F.when(age_days > 0, age_days)

    def quantize(value: Column) -> Column:
        return F.rint(20 * value) / 20

    member_features = visits.groupBy(CARD).agg(
        quantize(F.log1p(F.sum(F.pow(0.5, past_age_days / _HALF_LIFE_DAYS)))).alias(
            "log_visits"
        ),
        quantize(F.log(F.min(past_age_days))).alias("log_absence"),
        F.bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
    )
    return member_features.filter(F.col("log_absence").isNotNull())

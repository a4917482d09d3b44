"""Predict whether a purchase is a home delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tillstream.functions.numbers import is_finite, length_or_zero
from tillstream.functions.times import start_of_day_ms
from tillstream.invoices.decoding import decode_invoices
from tillstream.invoices.lines import ITEMS, with_valid_sale_day
from tillstream.operators.classifier import train_classifier, with_probability
from tillstream.operators.joins import lookup_join
from tillstream.sales.reports import HOME_DELIVERY, TAKEAWAY
from tillstream.schemas import (
    DOUBLE,
    RECORD_POSITION,
    TEXT,
    TOPIC_RECORD,
    project_schema,
    build_struct,
)
from tillstream.streaming.launch import StreamSettings, start_file_sink_query

DELIVERY_SCORE = build_struct(
    project_schema(TOPIC_RECORD, *RECORD_POSITION),
    InvoiceNumber=TEXT,
    probability=DOUBLE,
    delivered=BooleanType(),
)

# Delivery type and address are excluded from the features to avoid target leakage.
_FEATURES = ("storeformat", "CustomerType", "PaymentMethod", "log_amount", "log_lines")
_FIELDS = (
    "StoreID",
    "CustomerType",
    "PaymentMethod",
    "TotalAmount",
    f"{ITEMS}.ItemQty",
    "DeliveryType",
)


def train_delivery_model(
    invoices: DataFrame, stores: DataFrame, cutoff_date: dt.date, model_path: str
) -> None:
    """Train on invoices created before ``cutoff_date`` and save the model to a new folder at ``model_path``."""
    training_invoices = with_valid_sale_day(invoices).filter(
        F.col("CreatedTime") < start_of_day_ms(cutoff_date)
    )
    train_classifier(
        _with_features(training_invoices, stores), _FEATURES, "delivered", model_path
    )


def start_delivery_scoring(
    records: DataFrame,
    stores: DataFrame,
    model_path: str,
    output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append the home delivery probability and actual label of each invoice with a number to a Parquet folder."""
    invoices = decode_invoices(records, "InvoiceNumber", *_FIELDS, keep=RECORD_POSITION)
    features = _with_features(
        invoices.filter(F.col("InvoiceNumber").isNotNull()), stores
    )
    scores = with_probability(features, model_path).select(*DELIVERY_SCORE.names)
    return start_file_sink_query(scores, output, settings, "score_delivery")


def _with_features(invoices: DataFrame, stores: DataFrame) -> DataFrame:
    delivery_type = F.col("DeliveryType")
    features = invoices.withColumns(
        {
            "delivered": F.when(
                delivery_type.isin(HOME_DELIVERY, TAKEAWAY),
                delivery_type == HOME_DELIVERY,
            ),
            "log_amount": F.when(
                is_finite("TotalAmount"), F.rint(4 * F.log1p(F.abs("TotalAmount"))) / 4
            ),
            "log_lines": F.rint(4 * F.log1p(length_or_zero(F.col(ITEMS)["ItemQty"])))
            / 4,
        }
    )
    return lookup_join(features, stores.select("StoreID", "storeformat"), ["StoreID"])

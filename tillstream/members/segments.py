"""Segment members by purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite, length_or_zero
from tillstream.invoices.lines import ITEMS
from tillstream.loyalty.cards import CARD, filter_member_rows
from tillstream.storage import materialize

_FEATURES = ("invoice_count", "mean_amount", "mean_lines")


def assign_segments(
    invoices: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each member's invoice count, mean amount, mean line count and k-means ``segment``.

    The three features are log-transformed and scaled to unit variance, so that neither large amounts nor
    a few bulk buyers dominate the clustering. Refunds are excluded.
    """
    purchases = filter_member_rows(invoices).filter(
        is_finite("TotalAmount") & (F.col("TotalAmount") > 0)
    )
    member_features = materialize(
        purchases.groupBy(CARD).agg(
            F.count("*").alias("invoice_count"),
            F.avg("TotalAmount").alias("mean_amount"),
            F.avg(length_or_zero(F.col(ITEMS)["ItemQty"])).alias("mean_lines"),
        )
    )
    stddevs = member_features.agg(
        *[F.stddev_pop(F.log1p(feature)) for feature in _FEATURES]
    ).first()
    if not any(stddevs):
        return member_features.withColumn("segment", F.lit(0))

    scaled_features = F.array(
        *[
            F.log1p(feature) / (stddev or 1.0)
            for feature, stddev in zip(_FEATURES, stddevs)
        ]
    )
    vectorized = member_features.withColumn(
        "features", array_to_vector(scaled_features)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(vectorized)
    return model.transform(vectorized).drop("features")

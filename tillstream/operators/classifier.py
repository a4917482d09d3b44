"""Logistic regression for low-cardinality features.

Models are always saved and reloaded before scoring. A loaded model holds only its weights, whereas a freshly
fitted one also references its training session, which Spark can't always serialize for the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.groups import count_by
from tillstream.operators.literals import literal_table
from tillstream.storage import materialize

_NUM_HASH_FEATURES = 4096


def train_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Train a classifier for the boolean ``label_col`` and save it to the new directory ``model_path``.

    Features may be string or numeric. Identical examples are pre-aggregated, so the solver iterates over a
    small weighted table instead of all rows. A prior of one example per class with null features keeps the
    fit well defined if the data contains only one class.
    """
    labelled = df.filter(F.col(label_col).isNotNull()).withColumn(
        "label", F.col(label_col).cast("double")
    )
    prior = literal_table(
        df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    weighted_examples = count_by(labelled, *feature_cols, "label").unionByName(
        prior, allowMissingColumns=True
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    Pipeline(stages=[hasher, regression]).fit(materialize(weighted_examples)).save(
        model_path
    )


def with_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add the positive-class ``probability`` to a table or stream. Null and unseen values have no weight."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )

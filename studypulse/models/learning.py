"""Fit an MLlib model on a DataFrame's training split and generate predictions for all rows.

The input must have one row per entity and a ``split`` column. If there is too little training data to
fit a model, the prediction falls back to a constant instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studypulse.functions.dates import timestamp_ntz_literal
from studypulse.operators.bounded import collect_aggregates
from studypulse.storage.folders import materialize

TRAIN, TEST = "train", "test"
DEFAULT_SPLIT_TIME = datetime(2024, 1, 1)


def train_test_split_column(time_col: str, split_time: datetime) -> Column:
    """Build a time-based ``split`` column. Training on earlier data and testing on later data mirrors production."""
    return (
        F.when(F.col(time_col) < timestamp_ntz_literal(split_time), TRAIN)
        .otherwise(TEST)
        .alias("split")
    )


def predict_probability(
    df: DataFrame, features: Mapping[str, Column], label_col: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label_col`` and add the predicted probability as ``output_col``."""
    features_df, train_df, base_rate = _prepare_features(df, features, label_col)
    if base_rate in (None, 0.0, 1.0):
        return features_df.withColumn(
            output_col, F.lit(0.5 if base_rate is None else base_rate)
        )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train_df)
    return model.transform(features_df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )


def predict_value(
    df: DataFrame, features: Mapping[str, Column], label_col: str, output_col: str
) -> DataFrame:
    """Fit a ridge regression on ``label_col`` and add the prediction as ``output_col`` (0 if no training rows)."""
    features_df, train_df, mean_label = _prepare_features(df, features, label_col)
    if mean_label is None:
        return features_df.withColumn(output_col, F.lit(0.0))
    return (
        LinearRegression(regParam=0.05, solver="normal", predictionCol=output_col)
        .fit(train_df)
        .transform(features_df)
    )


def _prepare_features(
    df: DataFrame, features: Mapping[str, Column], label_col: str
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the materialized DataFrame with a feature vector, its training rows, and their mean label.

    Missing features are imputed with the training mean so that they have a neutral effect on predictions.
    """
    is_train = (F.col("split") == TRAIN) & F.isnotnull("label")
    numeric_cols = {
        name: expr.cast("double")
        for name, expr in {**features, "label": F.col(label_col)}.items()
    }
    materialized_df = materialize(df.withColumns(numeric_cols), "features")
    means = collect_aggregates(
        materialized_df.filter(is_train), **{name: F.avg(name) for name in numeric_cols}
    )
    imputed_cols = [F.coalesce(name, F.lit(means[name] or 0.0)) for name in features]
    features_df = materialized_df.withColumn(
        "features", array_to_vector(F.array(*imputed_cols))
    )
    return features_df, features_df.filter(is_train), means["label"]

"""Cluster enrollments by their mix of activity types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import read_completions
from studypulse.storage.folders import materialize

ACTIVITY_TYPES = ("lesson", "assessment", "practice", "event")
SHARE_COLUMNS = tuple(f"{activity_type}_share" for activity_type in ACTIVITY_TYPES)


def compute_activity_shares(
    completions: DataFrame, min_completions: int = 10
) -> DataFrame:
    """Return the completion count and activity type shares for enrollments with at least ``min_completions``."""
    activity_type = F.col("activity_type")
    shares = [
        (F.count_if(activity_type == name) / F.count("*")).alias(f"{name}_share")
        for name in ACTIVITY_TYPES
    ]
    return (
        completions.filter(activity_type.isin(*ACTIVITY_TYPES))
        .groupBy("enrollment_id")
        .agg(F.count("*").alias("n_completions"), *shares)
        .filter(F.col("n_completions") >= min_completions)
    )


def assign_segments(
    shares: DataFrame, n_segments: int = 4, n_starts: int = 2
) -> DataFrame:
    """Add ``segment`` using the best of ``n_starts`` fits, since k-means can converge to a poor local optimum."""
    points = materialize(shares, "shares").withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    if points.isEmpty():
        return points.drop("features").withColumn("segment", F.lit(0))
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=n_segments, solver="row", tol=5e-3, predictionCol="segment")
    models = [k_means.setSeed(seed).fit(points) for seed in range(n_starts)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def study_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster enrollments into four study styles by their mix of lessons, assessments, practice and events."""
    return assign_segments(
        compute_activity_shares(read_completions(spark, data_dir, "activity_type"))
    )

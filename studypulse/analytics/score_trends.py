"""Score trends per student and rankings across students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.analytics.attempts import (
    ATTEMPT_ORDER,
    STUDENT_TEST_KEY,
    clean_scores,
    get_first_attempts,
    scored_attempts,
)
from studypulse.operators.quantiles import cumulative_counts
from studypulse.operators.ranking import top_per_group
from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.operators.timeline import (
    max_preceding,
    last_preceding,
    with_window_measures,
    sum_preceding,
)
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.storage.folders import materialize

_TESTS_PER_PAGE = 1024


def compute_score_trends(scores: DataFrame) -> DataFrame:
    """Return each score with its per-student sequence number, change, three-test moving average and running max."""
    score = F.col("score_value")
    score_history = with_window_measures(
        scores.select("student_id", *ATTEMPT_ORDER, score),
        ["student_id"],
        ATTEMPT_ORDER,
        n_earlier=sum_preceding(F.lit(1)),
        previous=last_preceding(score),
        earlier_best=max_preceding(score),
    )
    return _with_moving_average(score_history, 3).select(
        "student_id",
        (F.col("n_earlier") + 1).alias("test_no"),
        *ATTEMPT_KEY,
        "date_completed",
        score,
        (score - F.col("previous")).alias("score_change"),
        "recent_mean",
        F.greatest(score, "earlier_best").alias("best_so_far"),
        F.coalesce(score > F.col("earlier_best"), F.lit(True)).alias(
            "is_personal_best"
        ),
    )


def _with_moving_average(score_history: DataFrame, length: int) -> DataFrame:
    """Add a moving average over ``length`` rows, partitioning each student's history into fixed-size buckets.

    The last rows of each bucket are replicated into the next so that windows are complete at bucket boundaries.
    """
    row_bucket = F.floor(F.col("n_earlier") / _TESTS_PER_PAGE)
    last_bucket = F.floor((F.col("n_earlier") + length - 1) / _TESTS_PER_PAGE)
    window = (
        Window.partitionBy("student_id", "page")
        .orderBy("n_earlier")
        .rowsBetween(1 - length, 0)
    )
    bucketed = score_history.withColumn(
        "page", F.explode(F.sequence(row_bucket, last_bucket))
    )
    return bucketed.withColumn("recent_mean", F.avg("score_value").over(window)).filter(
        F.col("page") == row_bucket
    )


def rank_first_scores(scores: DataFrame) -> DataFrame:
    """Compute each first-attempt score's exact rank and percentile by joining to its test's score histogram."""
    first_scores = materialize(
        get_first_attempts(scores).select("activity_name", "student_id", "score_value")
    )
    score_ranks = cumulative_counts(
        first_scores, ["activity_name"], "score_value"
    ).selectExpr(
        "activity_name",
        "score_value",
        "n_values AS n_takers",
        "n_values - n_below - n_equal + 1 AS score_rank",
        "100 * (n_below + n_equal / 2) / n_values AS percentile",
    )
    hot_keys = find_hot_keys(first_scores, "activity_name")
    ranked = salted_join(
        first_scores, score_ranks, hot_keys, ["student_id"], also_on=["score_value"]
    )
    return ranked.select(*first_scores.columns, "n_takers", "score_rank", "percentile")


def summarise_retakes(attempts: DataFrame) -> DataFrame:
    """Count the students who retook each test and summarise the gain from first attempt to best retake."""
    score = F.col("score_value")
    is_first = F.col("attempt_no") == 1
    first_score = F.max(F.when(is_first, score))
    best_retake = F.max(F.when(~is_first, score))
    gains = attempts.groupBy(*STUDENT_TEST_KEY).agg(
        first_score.alias("first"), (best_retake - first_score).alias("gain")
    )
    return gains.groupBy("activity_name").agg(
        F.count("*").alias("n_students"),
        F.avg("first").alias("mean_first_score"),
        F.count("gain").alias("n_retakers"),
        F.count_if(F.col("gain") > 0).alias("n_improved"),
        F.avg("gain").alias("mean_gain"),
        F.max("gain").alias("max_gain"),
    )


def rank_classes(
    scores: DataFrame, enrollments: DataFrame, classes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` students in each class by best score, breaking ties by who reached it first."""
    sort_key = F.struct((-F.col("score_value")).alias("negated"), "date_completed")
    students = (
        scores.groupBy("enrollment_id", "student_id")
        .agg(F.min(sort_key).alias("best"))
        .join(enrollments.select("enrollment_id", "class_id").dropna(), "enrollment_id")
        .groupBy("class_id", "student_id")
        .agg(F.min("best").alias("best"))
    )
    students = materialize(students.withColumn("best_score", -F.col("best.negated")))
    class_stats = students.groupBy("class_id").agg(
        F.count("*").alias("n_scored"), F.avg("best_score").alias("class_mean")
    )
    return (
        top_per_group(students, ["class_id"], ["best", "student_id"], top_n)
        .join(class_stats, "class_id")
        .join(classes, "class_id")
        .select(
            "class_id",
            "place",
            "class_code",
            "student_id",
            "best_score",
            "n_scored",
            "class_mean",
        )
    )


def score_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's score history with changes, moving average and personal bests."""
    return compute_score_trends(clean_scores(Inputs.open(spark, data_dir)))


def score_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and percentile of each student's first score among everyone who took the same test."""
    return rank_first_scores(clean_scores(Inputs.open(spark, data_dir)))


def retake_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-test counts and score gains for retakes, which the report's first-attempt rule excludes."""
    return summarise_retakes(scored_attempts(spark, data_dir))


def class_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring students in each class, with the class average."""
    inputs = Inputs.open(spark, data_dir)
    return rank_classes(
        clean_scores(inputs),
        inputs.warehouse["enrollments"],
        inputs.warehouse["classes"],
    )

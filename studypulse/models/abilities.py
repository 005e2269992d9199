"""Estimate learner ability and test difficulty as separate effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import (
    clean_scores,
    get_first_attempts,
    read_completions,
)
from studypulse.functions.measures import ANSWERED, CORRECT, is_graded
from studypulse.operators.bounded import collect_aggregates
from studypulse.operators.two_way import LINEAR, LOGISTIC, fit_two_way
from studypulse.sources.inputs import Inputs
from studypulse.storage.folders import materialize


def adjust_scores(first_scores: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Estimate each student's expected score on a test of average difficulty.

    A score is modelled as the global mean plus a student effect and a test effect. The regularization
    is equivalent to adding ``penalty`` average scores to every student and test.
    """
    scores = materialize(
        first_scores.selectExpr(
            "student_id AS learner", "activity_name AS item", "score_value"
        )
    )
    global_mean = collect_aggregates(scores, mean=F.avg("score_value"))["mean"] or 0.0
    observations = scores.withColumns(
        {"trials": F.lit(1), "outcome": F.col("score_value") - global_mean}
    )
    learner_effects, _ = fit_two_way(observations, LINEAR, penalty)
    return (
        scores.groupBy("learner")
        .agg(F.count("*").alias("n_tests"), F.avg("score_value").alias("mean_score"))
        .join(learner_effects, "learner")
        .withColumn("adjusted_score", global_mean + F.col("effect"))
        .selectExpr("learner AS student_id", "n_tests", "mean_score", "adjusted_score")
    )


def calibrate_activities(completions: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate an average learner's accuracy on each activity using a Rasch model."""
    observations = materialize(
        completions.filter(F.isnotnull("activity_name") & is_graded())
        .groupBy(
            F.col("enrollment_id").alias("learner"),
            F.col("activity_name").alias("item"),
        )
        .agg(F.sum(ANSWERED).alias("trials"), F.sum(CORRECT).alias("outcome")),
        "answers",
    )
    _, item_effects = fit_two_way(observations, LOGISTIC, penalty)
    return (
        observations.groupBy("item")
        .agg(
            F.sum("trials").alias("n_answered"),
            (F.sum("outcome") / F.sum("trials")).alias("raw_accuracy"),
        )
        .join(item_effects, "item")
        .withColumn("calibrated_accuracy", LOGISTIC.mean(F.col("effect")))
        .selectExpr(
            "item AS activity_name", "n_answered", "raw_accuracy", "calibrated_accuracy"
        )
    )


def adjusted_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute difficulty-adjusted scores so that students who took different tests are comparable."""
    return adjust_scores(get_first_attempts(clean_scores(Inputs.open(spark, data_dir))))


def activity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difficulty of each quiz, drill and test, controlling for learner ability."""
    return calibrate_activities(
        read_completions(spark, data_dir, "activity_name", ANSWERED, CORRECT)
    )

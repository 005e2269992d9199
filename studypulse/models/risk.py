"""Predict which enrollments are likely to be dropped and which behave like test accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date, seconds_between
from studypulse.functions.measures import (
    ANSWERED,
    CORRECT,
    ELAPSED,
    is_completed,
    is_graded,
)
from studypulse.models.learning import (
    DEFAULT_SPLIT_TIME,
    predict_probability,
    train_test_split_column,
)
from studypulse.rules import ABANDONED
from studypulse.sources.warehouse import Warehouse

DROPPED = "Drop"
EARLY_WEEKS = 4


def _accuracy() -> Column:
    return F.when(is_graded(), F.try_divide(CORRECT, ANSWERED))


def build_early_activity_features(warehouse: Warehouse) -> DataFrame:
    """Aggregate activity loaded by the end of week four for each enrollment with a status and start date."""
    enrollments = warehouse["enrollments"].filter(
        "status IS NOT NULL AND start_date IS NOT NULL"
    )
    days_since_start = F.datediff(
        to_calendar_date("loaded_at"), to_calendar_date("start_date")
    )
    early_activity = (
        warehouse.join_enrollments(
            warehouse["activities"], enrollments.select("enrollment_id", "start_date")
        )
        .filter(f"loaded_at < start_date + INTERVAL {7 * EARLY_WEEKS} DAYS")
        .groupBy("enrollment_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_completed()).alias("n_completed"),
            F.count_if(F.col("status") == ABANDONED).alias("n_abandoned"),
            F.count_if(F.col("activity_type") == "assessment").alias("n_assessments"),
            *[
                F.count_if(days_since_start >= 7 * week).alias(f"n_after_week_{week}")
                for week in range(1, EARLY_WEEKS)
            ],
            F.max(days_since_start).alias("last_day"),
            F.avg(_accuracy()).alias("accuracy"),
        )
    )
    return enrollments.join(early_activity, "enrollment_id", "left")


def score_drop_risk(
    early_activity: DataFrame, split_time: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Train on enrollments that started before ``split_time`` and predict ``risk`` for every enrollment."""
    count_columns = [name for name in early_activity.columns if name.startswith("n_")]
    features = {
        **{
            f"log_{name}": F.log1p(F.coalesce(name, F.lit(0))) for name in count_columns
        },
        "never_seen": F.isnull("n_rows"),
        "days_lasted": F.greatest("last_day", F.lit(0)),
        "completion_rate": F.col("n_completed") / F.col("n_rows"),
        "mean_accuracy": F.col("accuracy"),
        "has_class": F.isnotnull("class_id"),
    }
    labelled = early_activity.select(
        "*",
        train_test_split_column("start_date", split_time),
        (F.col("status") == DROPPED).alias("dropped"),
    )
    scored = predict_probability(labelled, features, "dropped", "risk")
    return scored.select("enrollment_id", "split", "dropped", "risk")


def score_staff_suspicion(
    activities: DataFrame, split_time: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Predict the platform's test-user flag from behaviour alone, since testers click through fast and guess."""
    features = {
        "log_rows": F.log(F.count("*")),
        "completion_rate": F.avg(is_completed().cast("int")),
        "accuracy": F.avg(_accuracy()),
        "log_pace": F.avg(
            F.log1p(F.when(is_graded(), F.try_divide(ELAPSED, ANSWERED)))
        ),
        "log_duration": F.avg(
            F.log1p(seconds_between("date_created", "date_completed"))
        ),
        "office_hours": F.avg(F.hour("date_created").between(9, 17).cast("int")),
    }
    enrollments = (
        activities.filter("enrollment_id IS NOT NULL")
        .groupBy("enrollment_id")
        .agg(
            F.bool_or(F.col("potential_test_user").eqNullSafe(True)).alias("flagged"),
            F.min("loaded_at").alias("first_seen"),
            *[value.alias(name) for name, value in features.items()],
        )
        .select("*", train_test_split_column("first_seen", split_time))
    )
    scored = predict_probability(
        enrollments, {name: F.col(name) for name in features}, "flagged", "suspicion"
    )
    return scored.select("enrollment_id", "split", "flagged", "suspicion")


def drop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each enrollment's probability of being dropped from its first four weeks of activity."""
    return score_drop_risk(
        build_early_activity_features(Warehouse.open(spark, data_dir))
    )


def staff_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each enrollment for test-account behaviour. The address rule misses most such accounts."""
    return score_staff_suspicion(Warehouse.open(spark, data_dir)["activities"])

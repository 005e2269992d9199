"""Content analytics for course authors: activity performance and learner transitions between activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import (
    ATTEMPT_ORDER,
    get_latest_states,
    read_completions,
)
from studypulse.functions.measures import (
    ANSWERED,
    CORRECT,
    ELAPSED,
    is_completed,
    is_graded,
)
from studypulse.operators.graph import page_rank
from studypulse.operators.quantiles import exact_median
from studypulse.operators.skew import with_group_totals
from studypulse.operators.timeline import last_preceding, with_window_measures
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize


def summarise_difficulty(activities: DataFrame) -> DataFrame:
    """Compute completion rate, accuracy and median pace per activity name from each attempt's latest state."""
    is_graded_completion = is_completed() & is_graded()
    states = get_latest_states(
        activities, "activity_name", "status", ANSWERED, CORRECT, ELAPSED
    )
    attempts = materialize(
        states.filter("activity_name IS NOT NULL").select(
            "activity_name",
            is_completed().alias("completed"),
            F.when(is_graded_completion, F.col(ANSWERED)).alias("answered"),
            F.when(is_graded_completion, F.col(CORRECT)).alias("correct"),
            F.when(
                is_graded_completion & (F.col(ELAPSED) >= 0),
                F.try_divide(ELAPSED, ANSWERED),
            ).alias("pace"),
        )
    )
    totals = attempts.groupBy("activity_name").agg(
        F.count("*").alias("n_attempts"),
        (F.count_if("completed") / F.count("*")).alias("completion_rate"),
        F.count("answered").alias("n_graded"),
        (F.sum("correct") / F.sum("answered")).alias("accuracy"),
    )
    medians = exact_median(
        attempts, ["activity_name"], "pace", "median_seconds_per_item"
    )
    return totals.join(medians, "activity_name", "left")


def count_transitions(completions: DataFrame) -> DataFrame:
    """Count transitions between consecutive completions within an enrollment, ignoring unnamed activities."""
    named = completions.filter("activity_name IS NOT NULL").withColumnRenamed(
        "activity_name", "to_name"
    )
    transitions = with_window_measures(
        named,
        ["enrollment_id"],
        ATTEMPT_ORDER,
        from_name=last_preceding(F.col("to_name")),
    )
    counts = (
        transitions.filter("from_name IS NOT NULL")
        .groupBy("from_name", "to_name")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("enrollment_id").alias("n_enrollments"),
        )
    )
    with_totals = with_group_totals(
        materialize(counts),
        ["from_name"],
        ["to_name"],
        leaving=(F.sum, "n_transitions"),
    )
    return with_totals.withColumn(
        "share", F.col("n_transitions") / F.col("leaving")
    ).drop("leaving")


def activity_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion rate, accuracy and median pace of each activity."""
    return summarise_difficulty(Warehouse.open(spark, data_dir)["activities"])


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed transitions between activities and their frequencies."""
    return count_transitions(read_completions(spark, data_dir, "activity_name"))


def activity_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's PageRank centrality in the transition graph."""
    edges = activity_transitions(spark, data_dir).selectExpr(
        "from_name AS node", "to_name AS peer", "share"
    )
    return page_rank(edges).toDF("activity_name", "flow_rank")

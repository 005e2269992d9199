"""Trace the causes of duplicate rows in the published detail and in the source loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date
from studypulse.functions.measures import is_completed
from studypulse.plans.cohort import Cohort
from studypulse.rules import ABANDONED, COMPLETED, MAX_LOAD_DELAY_HOURS, STARTED
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse


def explain_duplicate_detail_rows(cohort: Cohort) -> DataFrame:
    """Count extra rows by cause for each cohort enrollment with more detail rows than completed attempts.

    Fan-out compounds in this order: reloaded attempts, duplicate lookup names, multiple access grants
    and products in both families. An enrollment with no completions has one placeholder row instead,
    and is included if that row is duplicated. The counts are derived without building the detail.
    """
    lookup_counts = (
        cohort.inputs.sheet.lookup()
        .groupBy(F.col("assignment_name").alias("activity_name"))
        .count()
    )
    activity_counts = (
        cohort.warehouse["activities"]
        .filter(is_completed())
        .join(cohort.inputs.sheet.for_join(lookup_counts), "activity_name", "left")
        .groupBy("enrollment_id")
        .agg(
            F.count_distinct(*ATTEMPT_KEY).alias("n_attempts"),
            F.count("*").alias("loaded"),
            F.sum(F.coalesce("count", F.lit(1))).alias("listed"),
        )
    )
    grant_counts = (
        cohort.warehouse["course_access"]
        .groupBy("enrollment_id")
        .agg(F.count("*").alias("grants"))
    )
    return (
        cohort.enrollments.withColumn(
            "families", F.expr("int(is_tutoring) + int(is_class_based)")
        )
        .join(grant_counts, "enrollment_id")
        .join(activity_counts, "enrollment_id", "left")
        .fillna(0, ["n_attempts", "loaded", "listed"])
        .withColumn("shown", F.greatest("listed", F.lit(1)))
        .selectExpr(
            "enrollment_id",
            "student_id",
            "n_attempts",
            "shown - listed AS n_placeholders",
            "loaded - n_attempts AS from_reloads",
            "listed - loaded AS from_lookup",
            "shown * (grants - 1) AS from_access",
            "shown * grants * (families - 1) AS from_families",
            "shown * grants * families AS n_detail_rows",
        )
        .filter("n_detail_rows > n_attempts + n_placeholders")
    )


def summarise_loads(activities: DataFrame) -> DataFrame:
    """Count rows by change type, plus late arrivals, for each load date.

    Each row is classified against its attempt's previous state as a new attempt, an exact duplicate (within
    or across loads), a status change of an unfinished attempt, a voided completion, or otherwise a correction.
    Only an attempt's first completed row can be late. An attempt has one state per load, so window
    partition size is bounded by the number of loads.
    """
    hash_columns = [name for name in activities.columns if name != "loaded_at"]
    is_late = F.expr(
        f"loaded_at > date_completed + INTERVAL {MAX_LOAD_DELAY_HOURS} HOURS"
    )
    states = activities.groupBy(*ATTEMPT_KEY, "loaded_at", "status").agg(
        F.count("*").alias("rows"),
        F.max(F.xxhash64(*hash_columns, *map(F.isnull, hash_columns))).alias("content"),
        F.bool_or(is_late).alias("late"),
    )
    attempt_window = Window.partitionBy(*ATTEMPT_KEY).orderBy("loaded_at")
    status = F.col("status")
    previous_status = F.lag("status").over(attempt_window)
    is_valid_transition = previous_status.isin(STARTED, ABANDONED) & status.isin(
        STARTED, ABANDONED, COMPLETED
    )
    change_type = (
        F.when(F.row_number().over(attempt_window) == 1, "new_attempts")
        .when(F.lag("content").over(attempt_window) == F.col("content"), "copies")
        .when(is_valid_transition & (status != previous_status), "progressed")
        .when((previous_status == COMPLETED) & ~status.eqNullSafe(COMPLETED), "voided")
        .otherwise("corrections")
    )
    is_first_completion = is_completed() & (
        F.count_if(is_completed()).over(attempt_window) == 1
    )
    change_types = ("new_attempts", "progressed", "corrections", "voided")
    return (
        states.withColumns(
            {"kind": change_type, "late": F.col("late") & is_first_completion}
        )
        .groupBy(to_calendar_date("loaded_at").alias("load_day"))
        .agg(
            F.count_distinct("loaded_at").alias("n_loads"),
            F.sum("rows").alias("n_rows"),
            *[
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in change_types
            ],
            F.expr("sum(rows - int(kind <> 'copies')) AS n_copies"),
            F.count_if("late").alias("n_late"),
        )
    )


def detail_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain inflated detail row counts by breaking down each affected enrollment's extra rows by cause."""
    return explain_duplicate_detail_rows(Cohort.open(spark, data_dir))


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, progressed, corrected, voided, duplicate and late rows in the activity feed."""
    return summarise_loads(Warehouse.open(spark, data_dir)["activities"])

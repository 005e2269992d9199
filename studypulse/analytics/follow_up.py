"""Follow-up lists for tutors: inactive students and outstanding required lessons."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.functions.dates import timestamp_ntz_literal
from studypulse.plans.cohort import Cohort
from studypulse.plans.extracts import completed_activities
from studypulse.plans.lessons import cohort_sequences

DEFAULT_CALL_TIME = datetime(2025, 5, 1)


def find_inactive(cohort: Cohort, now: datetime, min_idle_days: int = 14) -> DataFrame:
    """Return students with access at ``now`` who have been inactive for at least ``min_idle_days``.

    Inactivity is measured from the last completion, falling back to the purchase date.
    """
    last_completions = (
        completed_activities(cohort.warehouse)
        .filter(F.col("date_completed") < timestamp_ntz_literal(now))
        .groupBy("enrollment_id")
        .agg(F.max("date_completed").alias("last_completed"))
        .join(cohort.enrollments, "enrollment_id")
        .groupBy("student_id")
        .agg(F.max("last_completed").alias("last_completed"))
    )
    with_access = cohort.profiles().filter(
        F.isnull("enroll_exp_date")
        | (F.col("enroll_exp_date") >= timestamp_ntz_literal(now))
    )
    last_active_date = F.coalesce("last_completed", "enroll_start_date").cast("date")
    idle_days = F.datediff(
        timestamp_ntz_literal(now).cast("date"), last_active_date
    ).alias("idle_days")
    return (
        with_access.join(last_completions, "student_id", "left")
        .select("student_id", "email", "enroll_exp_date", "last_completed", idle_days)
        .filter(F.col("idle_days") >= min_idle_days)
    )


def find_missing_lessons(cohort: Cohort) -> DataFrame:
    """Return one row per student and outstanding required lesson, numbered in course order within its list.

    Each student's set of completed required lessons is bounded by the size of the lesson lists, so the
    missing lessons can be computed as the difference of two small arrays.
    """
    required_lessons = cohort.inputs.sheet.core_lessons()
    ordered_lessons = F.sort_array(F.collect_list(F.struct("row_no", "lesson_name")))[
        "lesson_name"
    ]
    lesson_lists = required_lessons.groupBy("list_name").agg(
        ordered_lessons.alias("lessons")
    )
    completed = (
        _required_sequences(cohort)
        .groupBy("student_id")
        .agg(F.collect_set("sequence_name").alias("finished"))
    )
    missing_lessons = F.coalesce(F.array_except("lessons", "finished"), "lessons")
    return (
        cohort.students.join(completed, "student_id", "left")
        .withColumn(
            "lists",
            lesson_lists.agg(F.collect_list(F.struct("list_name", "lessons"))).scalar(),
        )
        .select("student_id", "finished", F.inline("lists"))
        .select(
            "student_id",
            "list_name",
            F.posexplode(missing_lessons).alias("position", "lesson_name"),
        )
        .selectExpr("student_id", "list_name", "lesson_name", "position + 1 AS todo_no")
    )


def count_lesson_completion(cohort: Cohort) -> DataFrame:
    """Return each required lesson's position in its list and the number of cohort students who completed it."""
    required_lessons = cohort.inputs.sheet.core_lessons()
    completion_counts = (
        _required_sequences(cohort)
        .groupBy(F.col("sequence_name").alias("lesson_name"))
        .agg(F.count_distinct("student_id").alias("n_completed"))
    )
    list_window = Window.partitionBy("list_name").orderBy("row_no")
    return (
        required_lessons.join(completion_counts, "lesson_name", "left")
        .fillna({"n_completed": 0})
        .withColumn("n_students", cohort.students.agg(F.count("*")).scalar())
        .select(
            "list_name",
            F.row_number().over(list_window).alias("lesson_no"),
            "lesson_name",
            "n_completed",
            F.try_divide("n_completed", "n_students").alias("completion_rate"),
            (F.lag("n_completed").over(list_window) - F.col("n_completed")).alias(
                "drop_from_previous"
            ),
        )
    )


def _required_sequences(cohort: Cohort) -> DataFrame:
    required_lessons = cohort.inputs.sheet.for_join(cohort.inputs.sheet.core_lessons())
    return cohort_sequences(cohort).join(
        required_lessons, F.col("sequence_name") == F.col("lesson_name"), "left_semi"
    )


def inactive_students(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_CALL_TIME
) -> DataFrame:
    """Return the tutors' call list: students with unexpired access who have been inactive for at least two weeks."""
    return find_inactive(Cohort.open(spark, data_dir), now)


def missing_core_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required videos and quizzes each student has not yet completed, in course order."""
    return find_missing_lessons(Cohort.open(spark, data_dir))


def core_lesson_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's completion rate and drop-off for each required lesson, in course order."""
    return count_lesson_completion(Cohort.open(spark, data_dir))

"""Per-student completion metrics by dashboard category, required lesson list and class-based product."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import count_or_null
from studypulse.operators.ranking import first_per_group
from studypulse.plans.cohort import Cohort
from studypulse.plans.extracts import join_sequences
from studypulse.rules import CORE_LISTS
from studypulse.sources.control_sheet import ControlSheet

CORE_COUNT_COLUMNS = tuple(core_list.count_column for core_list in CORE_LISTS)


def cohort_sequences(cohort: Cohort) -> DataFrame:
    """Join the cohort's enrollments to completed activities, with no fan-out by access grant or product family."""
    return join_sequences(cohort.enrollments, cohort.warehouse)


def is_completed_since_enrollment() -> Column:
    """Return whether the activity was completed at or after its enrollment's purchase time."""
    return F.col("date_completed") >= F.col("enroll_start_date")


def with_category(df: DataFrame, sheet: ControlSheet) -> DataFrame:
    """Add the single category mapped to each row's ``sequence_name``, or null if it is unmapped."""
    categories = sheet.category_by_name().withColumnRenamed(
        "activity_name", "sequence_name"
    )
    return df.join(sheet.for_join(categories), "sequence_name", "left")


def get_first_completions(cohort: Cohort) -> DataFrame:
    """Return each student's earliest completion of each activity since enrolling, with its category."""
    keys = ("student_id", "sequence_name")
    order_by = ("date_completed", "sequence_id", "enrollment_id")
    completions = (
        cohort_sequences(cohort)
        .filter(is_completed_since_enrollment())
        .select(*keys, *order_by)
        .dropna(subset=keys)
    )
    first_completions = first_per_group(completions, keys, F.struct(*order_by))
    return with_category(first_completions, cohort.inputs.sheet).select(
        *keys, *order_by, "category"
    )


def summarise_lesson_progress(
    cohort: Cohort, count_columns: Mapping[str, str]
) -> DataFrame:
    """Compute all of the report's activity metrics in one pass, for students with at least one completion.

    ``count_columns`` maps each category to its output column. Rows are first aggregated to one per
    student and activity name, which makes every count a count of distinct activities and lets the
    control sheet lookups be joined after the large shuffle. Only the category counts filter by date.
    """
    sheet = cohort.inputs.sheet
    by_name = cohort_sequences(cohort).groupBy("student_id", "sequence_name")
    distinct_activities = by_name.agg(
        F.bool_or(is_completed_since_enrollment()).alias("counts"),
        *_class_date_aggregates(),
    )
    required_lessons = sheet.core_lessons().groupBy(
        F.col("lesson_name").alias("sequence_name")
    )
    enriched = with_category(distinct_activities, sheet).join(
        sheet.for_join(
            required_lessons.agg(F.collect_list("list_name").alias("required_in"))
        ),
        "sequence_name",
        "left",
    )
    return enriched.groupBy("student_id").agg(
        *[
            count_or_null(F.col("counts") & (F.col("category") == category)).alias(
                column
            )
            for category, column in count_columns.items()
        ],
        *[
            count_or_null(
                F.array_contains("required_in", core_list.sheet_column)
            ).alias(core_list.count_column)
            for core_list in CORE_LISTS
        ],
        F.min("lol_class_date").alias("lol_class_date"),
        F.max("lol_latest_date").alias("lol_latest_date"),
    )


def _class_date_aggregates() -> list[Column]:
    class_completed_at = F.when(F.col("is_class_based"), F.col("date_completed"))
    return [
        F.min(class_completed_at).alias("lol_class_date"),
        F.max(class_completed_at).alias("lol_latest_date"),
    ]


def first_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's earliest completion of each activity since enrolling, with its category."""
    return get_first_completions(Cohort.open(spark, data_dir))


def core_lesson_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required videos, perform quizzes and review quizzes each student has completed."""
    cohort = Cohort.open(spark, data_dir)
    counts = summarise_lesson_progress(cohort, {}).select(
        "student_id", *CORE_COUNT_COLUMNS
    )
    return cohort.students.join(counts, "student_id", "left")


def lol_class_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tutoring student's first and last completion dates in a class-based product."""
    sequences = cohort_sequences(Cohort.open(spark, data_dir))
    class_completions = sequences.filter(
        "is_class_based AND date_completed IS NOT NULL"
    )
    return class_completions.groupBy("student_id").agg(*_class_date_aggregates())

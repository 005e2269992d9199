"""Conversion of class students to tutoring, at which point they are included in the report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date, truncate_to_period
from studypulse.plans.enrollments import select_eligible
from studypulse.sources.inputs import Inputs


def summarise_conversion(
    enrollments: DataFrame, horizons: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Summarise tutoring conversion by quarter of first class purchase, for students with no tutoring by then.

    Recent quarters have had less time to convert, so compare quarters on ``n_within_<days>d``, not the total.
    Students whose tutoring purchases are all undated appear in the report, but may have purchased before or
    after the class. They are counted only in ``n_undated_tutoring``.
    """
    purchase_date = F.col("enroll_start_date")
    students = (
        enrollments.filter("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(
            F.min(F.when(F.col("is_class_based"), purchase_date)).alias("first_class"),
            F.min(F.when(F.col("is_tutoring"), purchase_date)).alias("first_tutoring"),
            F.bool_or("is_tutoring").alias("has_tutoring"),
        )
        .filter(
            "first_class IS NOT NULL AND (first_tutoring IS NULL OR first_tutoring > first_class)"
        )
    )
    days_to_convert = F.datediff(
        to_calendar_date("first_tutoring"), to_calendar_date("first_class")
    )
    is_undated = F.col("has_tutoring") & F.isnull("first_tutoring")
    return students.groupBy(
        truncate_to_period("quarter", "first_class").alias("class_quarter")
    ).agg(
        F.count_if(~is_undated).alias("n_students"),
        *[
            F.count_if(days_to_convert <= horizon).alias(f"n_within_{horizon}d")
            for horizon in horizons
        ],
        F.count(days_to_convert).alias("n_converted"),
        F.avg(days_to_convert).alias("mean_days_to_tutoring"),
        F.count_if(is_undated).alias("n_undated_tutoring"),
    )


def class_to_tutoring_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tutoring conversion counts and time to conversion for each quarter's class-only students."""
    return summarise_conversion(
        select_eligible(Inputs.open(spark, data_dir), repeats=False)
    )

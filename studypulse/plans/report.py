"""Build the progress report: one wide row per tutoring student."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.plans.cohort import PROFILE_COLUMNS, Cohort
from studypulse.plans.layout import ReportLayout
from studypulse.plans.lessons import summarise_lesson_progress
from studypulse.plans.scores import build_score_summary
from studypulse.rules import DASHBOARD_CATEGORIES
from studypulse.storage.folders import resolve_output_path
from studypulse.storage.slices import overwrite_table


def build_report(cohort: Cohort, layout: ReportLayout | None = None) -> DataFrame:
    """Build the flat, unsorted report, using the standard dashboard categories by default.

    All three inputs are aggregated to one row per student before joining, so the joins need no
    extra shuffle and cannot be skewed. Metrics are null for students with nothing to count.
    """
    layout = layout or ReportLayout.of(cohort.inputs, DASHBOARD_CATEGORIES)
    metrics = (
        cohort.profiles()
        .join(
            summarise_lesson_progress(cohort, layout.count_columns),
            "student_id",
            "left",
        )
        .join(build_score_summary(cohort), "student_id", "left")
    )
    if cohort.inputs.rules.report_latest_class_date:
        metrics = metrics.withColumn("lol_class_date", F.col("lol_latest_date"))
    return layout.arrange(metrics)


def activity_report(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = DASHBOARD_CATEGORIES,
) -> DataFrame:
    """Return each student's profile with the count of distinct completed activities per category.

    With ``categories=None``, every category in the lookup gets a count column, in sheet order.
    """
    cohort = Cohort.open(spark, data_dir)
    count_columns = ReportLayout.of(cohort.inputs, categories).count_columns
    report = cohort.profiles().join(
        summarise_lesson_progress(cohort, count_columns), "student_id", "left"
    )
    return report.select(*PROFILE_COLUMNS, *count_columns.values())


def flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat report for tutors, with a count per lookup category, sorted by student id descending."""
    cohort = Cohort.open(spark, data_dir)
    return build_report(cohort, ReportLayout.of(cohort.inputs)).orderBy(
        F.desc("student_id")
    )


def student_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] | None = DASHBOARD_CATEGORIES,
) -> DataFrame:
    """Build the report, overwrite the flat table ``<output_dir>/report`` and return the written rows.

    The result nests the counts and score blocks in structs and is sorted by student id descending.
    """
    cohort = Cohort.open(spark, data_dir)
    layout = ReportLayout.of(cohort.inputs, categories)
    written = overwrite_table(
        build_report(cohort, layout), resolve_output_path(spark, output_dir, "report")
    )
    return layout.grouped(written).orderBy(F.desc("student_id"))

"""Report changes in student progress metrics since a previous run, for tutors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.plans.cohort import Cohort
from studypulse.plans.lessons import CORE_COUNT_COLUMNS
from studypulse.plans.report import build_report
from studypulse.rules import MILESTONES, Milestone

DEFAULT_EARLIER_RUN = datetime(2025, 1, 1)


def get_progress_metrics(milestones: Sequence[Milestone] = MILESTONES) -> list[str]:
    """Return the names of the flat report's progress metric columns."""
    prefixes = [*[milestone.prefix for milestone in milestones], "first", "max"]
    return [
        *CORE_COUNT_COLUMNS,
        "three_digit_pt_count",
        *[f"{prefix}_score_value" for prefix in prefixes],
    ]


def compare_reports(
    old_df: DataFrame, new_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return one row per student and numeric metric that differs between two flat reports.

    If a student is missing from one report, their metrics in that report are treated as null.
    """
    metric_structs = [
        f"struct('{name}' AS metric, double(old.{name}) AS old_value, double(new.{name}) AS new_value)"
        for name in metrics
    ]
    joined_df = old_df.alias("old").join(new_df.alias("new"), "student_id", "full")
    unpivoted_df = joined_df.select(
        "student_id", F.inline(F.array(*map(F.expr, metric_structs)))
    )
    return unpivoted_df.filter("old_value IS DISTINCT FROM new_value")


def report_changes(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_EARLIER_RUN
) -> DataFrame:
    """Return the old and new values of each student's progress metrics changed by loads at or after ``since``."""
    cohort = Cohort.open(spark, data_dir)
    previous_df = build_report(cohort.reading(cohort.warehouse.before(since)))
    return compare_reports(
        previous_df,
        build_report(cohort),
        get_progress_metrics(cohort.inputs.rules.milestones),
    )

"""Management views of the report: gains by product, totals by destination and the milestone funnel."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date, truncate_to_period
from studypulse.functions.measures import is_valid_score
from studypulse.operators.quantiles import exact_median
from studypulse.plans.cohort import Cohort
from studypulse.plans.report import build_report
from studypulse.plans.routing import route
from studypulse.plans.scores import first_attempts
from studypulse.rules import Milestone
from studypulse.sources.control_sheet import ControlSheet
from studypulse.storage.folders import materialize

_SUMMARY_LEVELS = ("destination", "product_code", "start_year")


def _with_opening_and_closing_scores(
    report: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Add ``opening_score`` and ``closing_score`` from the first and last milestones, or nulls if there are none."""
    scores = [F.col(f"{milestone.prefix}_score_value") for milestone in milestones] or [
        F.lit(None).cast("double")
    ]
    return report.withColumns({"opening_score": scores[0], "closing_score": scores[-1]})


def summarise_gains(report: DataFrame, milestones: Sequence[Milestone]) -> DataFrame:
    """Summarise first-to-last milestone score gains per primary product of a flat report.

    Includes the correlation between score gain and video count.
    """
    both_valid = is_valid_score("opening_score") & is_valid_score("closing_score")
    student_gains = materialize(
        _with_opening_and_closing_scores(
            report.filter("tut_product_codes IS NOT NULL"), milestones
        ).select(
            F.col("tut_product_codes")[0].alias("product_code"),
            F.when(both_valid, F.col("closing_score") - F.col("opening_score")).alias(
                "gain"
            ),
            F.when(both_valid, F.coalesce("n_videos", F.lit(0))).alias("videos"),
        )
    )
    has_variance = (F.min("gain") < F.max("gain")) & (F.min("videos") < F.max("videos"))
    correlation = F.try_divide(
        F.covar_samp("gain", "videos"), F.stddev("gain") * F.stddev("videos")
    )
    product_stats = student_gains.groupBy("product_code").agg(
        F.count("*").alias("n_students"),
        F.count("gain").alias("n_gains"),
        F.avg("gain").alias("mean_gain"),
        F.stddev("gain").alias("stddev_gain"),
        F.when(has_variance, correlation).alias("video_correlation"),
    )
    medians = exact_median(student_gains, ["product_code"], "gain", "median_gain")
    return product_stats.join(medians, "product_code", "left").select(
        "product_code",
        "n_students",
        "n_gains",
        "mean_gain",
        "median_gain",
        "stddev_gain",
        "video_correlation",
    )


def summarise_destinations(
    report: DataFrame, sheet: ControlSheet, milestones: Sequence[Milestone]
) -> DataFrame:
    """Roll up a flat report by destination, product and start year; ``level`` is the number of grouping columns.

    Students are pre-aggregated by product and year before routing. A plain rollup would double-count a
    product with two destinations in the grand total, so the aggregates are first deduplicated at each level.
    """
    valid_max_score = F.when(
        is_valid_score("max_score_value"), F.col("max_score_value")
    )
    report = _with_opening_and_closing_scores(report, milestones)
    product_year_totals = report.groupBy(
        "tut_product_codes", F.year("enroll_start_date").alias("start_year")
    ).agg(
        F.count("*").alias("students"),
        F.count("closing_score").alias("finals"),
        F.sum(F.coalesce("n_videos", F.lit(0))).alias("videos"),
        F.sum(valid_max_score).alias("best_total"),
        F.count(valid_max_score).alias("best_count"),
    )
    level = F.col("level")
    by_level = (
        route(product_year_totals, sheet)
        .withColumns(
            {
                "product_code": F.col("tut_product_codes")[0],
                "cell_year": F.col("start_year"),
            }
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(len(_SUMMARY_LEVELS))))
        )
        .withColumns(
            {
                name: F.when(level > depth, F.col(name))
                for depth, name in enumerate(_SUMMARY_LEVELS)
            }
        )
        .distinct()
    )
    return by_level.groupBy("level", *_SUMMARY_LEVELS).agg(
        F.sum("students").alias("n_students"),
        F.sum("finals").alias("n_with_final"),
        (F.sum("videos") / F.sum("students")).alias("mean_videos"),
        F.try_divide(F.sum("best_total"), F.sum("best_count")).alias("mean_max_score"),
    )


def build_funnel(
    profiles: DataFrame, attempts: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Count the students who reached each milestone in order, by quarter of first purchase."""
    activity_name = F.col("activity_name")
    completed_at = F.col("date_completed")
    milestone_times = (
        attempts.filter(
            activity_name.isin([milestone.activity_name for milestone in milestones])
        )
        .groupBy("student_id")
        .agg(
            *[
                F.min(F.when(activity_name == m.activity_name, completed_at)).alias(
                    m.prefix
                )
                for m in milestones
            ]
        )
    )
    steps = [milestone.prefix for milestone in milestones]
    reached = {steps[0]: F.isnotnull(steps[0])}
    for prev_step, next_step in itertools.pairwise(steps):
        reached[next_step] = reached[prev_step] & (F.col(next_step) > F.col(prev_step))
    days_to_complete = F.when(
        reached[steps[-1]],
        F.datediff(to_calendar_date(steps[-1]), to_calendar_date(steps[0])),
    )
    return (
        profiles.join(milestone_times, "student_id", "left")
        .groupBy(
            truncate_to_period("quarter", "enroll_start_date").alias("start_quarter")
        )
        .agg(
            F.count("*").alias("n_students"),
            *[
                F.count_if(condition).alias(f"n_{step}")
                for step, condition in reached.items()
            ],
            F.avg(days_to_complete).alias(f"mean_days_to_{steps[-1]}"),
        )
    )


def score_gain_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score gains from the diagnostic to the final test for each tutoring product."""
    cohort = Cohort.open(spark, data_dir)
    return summarise_gains(build_report(cohort), cohort.inputs.rules.milestones)


def destination_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of the published report by destination, product and start year, with subtotals."""
    cohort = Cohort.open(spark, data_dir)
    return summarise_destinations(
        build_report(cohort), cohort.inputs.sheet, cohort.inputs.rules.milestones
    )


def milestone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel of milestone tests taken in the intended order, by start quarter."""
    cohort = Cohort.open(spark, data_dir)
    return build_funnel(
        cohort.profiles(), first_attempts(cohort), cohort.inputs.rules.milestones
    )

"""Approximate aggregations using compact, mergeable sketches.

Distinct counts use theta sketches, which retain the smallest hashes of the ids. They are exact for
small groups, and estimates are unaffected by duplicate rows or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import read_completions
from studypulse.functions.dates import to_calendar_date, truncate_to_period
from studypulse.functions.measures import ELAPSED, is_completed
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import resolve_output_path
from studypulse.storage.slices import overwrite_table

# 2**13 hashes, or 64 KiB, give a standard error of 1.1%.
_THETA_SIZE = 13
# A KLL sketch of this size has a rank error below 0.1% and is exact for up to this many values.
_QUANTILE_SIZE = 4096
# A frequent-items sketch tracking this many items has an error below 0.2% of the row count.
_TRACKED_ITEMS = 1000


def count_active_persons(
    activities: DataFrame, enrollments: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct active persons per product code and month. Total rows union the sketches and have null keys."""
    month = truncate_to_period("month", "date_completed").alias("month")
    active_months = (
        activities.filter(is_completed())
        .select("enrollment_id", month)
        .dropna()
        .distinct()
    )
    enrollment_lookup = enrollments.join(products, "product_id").select(
        "enrollment_id", "person_id", "product_code"
    )
    return (
        active_months.join(enrollment_lookup.dropna(), "enrollment_id")
        .groupBy("product_code", "month")
        .agg(F.theta_sketch_agg("person_id", _THETA_SIZE).alias("persons"))
        .cube("product_code", "month")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("persons", _THETA_SIZE)).alias(
                "approx_persons"
            )
        )
    )


def build_daily_sketches(activities: DataFrame) -> DataFrame:
    """Build one theta sketch of active enrollments per completion date."""
    active = activities.filter(is_completed()).select(
        to_calendar_date("date_completed").alias("day"), "enrollment_id"
    )
    return (
        active.dropna()
        .groupBy("day")
        .agg(F.theta_sketch_agg("enrollment_id", _THETA_SIZE).alias("active"))
    )


def count_trailing_active(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate each day's active enrollments over the trailing ``window_days`` calendar days, using only sketches.

    A day may have multiple sketches, so incremental loads can simply be appended.
    """
    age = F.col("age")
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    merged = {
        days: F.theta_union_agg(F.when(age < days, F.col("active")), _THETA_SIZE)
        for days in window_days
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(f"active_{days}d")
        for days, sketch in merged.items()
    ]
    by_window_end = exploded.groupBy(F.date_add("day", age).alias("day"))
    return (
        by_window_end.agg(*estimates, F.min(age).alias("age"))
        .filter(age == 0)
        .drop("age")
    )


def estimate_time_quantiles(
    completions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of elapsed seconds per activity name. Results are observed values, not interpolated."""
    timed_completions = completions.filter(
        F.isnotnull("activity_name") & (F.col(ELAPSED) >= 0)
    )
    sketches = timed_completions.groupBy("activity_name").agg(
        F.count("*").alias("n_completions"),
        F.kll_sketch_agg_bigint(ELAPSED, _QUANTILE_SIZE).alias("seconds"),
    )
    quantiles = {
        f"p{p}_seconds": F.kll_sketch_get_quantile_bigint("seconds", F.lit(p / 100))
        for p in percentiles
    }
    return sketches.withColumns(quantiles).drop("seconds")


def find_heavy_hitter_enrollments(
    activities: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find enrollments with an estimated ``min_share`` or more of a load year's rows. Only sketches are shuffled."""
    most_frequent = F.expr(
        f"approx_top_k(enrollment_id, {_TRACKED_ITEMS}, {_TRACKED_ITEMS})"
    )
    return (
        activities.filter("enrollment_id IS NOT NULL")
        .groupBy(F.year("loaded_at").alias("load_year"))
        .agg(most_frequent.alias("frequent"), F.count("*").alias("year_rows"))
        .select(
            "load_year",
            F.inline("frequent").alias("enrollment_id", "approx_rows"),
            "year_rows",
        )
        .filter(F.col("approx_rows") >= min_share * F.col("year_rows"))
    )


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active learners per product and month, with totals that avoid double counting."""
    warehouse = Warehouse.open(spark, data_dir)
    return count_active_persons(
        warehouse["activities"], warehouse["enrollments"], warehouse["products"]
    )


def approx_trailing_active(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate active enrollments over the trailing 1, 7 and 28 days."""
    sketches = build_daily_sketches(Warehouse.open(spark, data_dir)["activities"])
    return count_trailing_active(
        overwrite_table(
            sketches, resolve_output_path(spark, output_dir, "daily-summaries")
        )
    )


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time spent on each activity, as pacing benchmarks."""
    return estimate_time_quantiles(
        read_completions(spark, data_dir, "activity_name", ELAPSED)
    )


def approx_heavy_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter enrollments, such as shared logins and abnormally active accounts.

    Includes every enrollment with at least 2% of a year's rows, and none with less than 1%.
    """
    return find_heavy_hitter_enrollments(Warehouse.open(spark, data_dir)["activities"])

"""Engagement metrics: weekly activity, retention and daily study streaks.

Each job first aggregates activities to one row per enrollment and day or week. Downstream group sizes
are therefore bounded by the date range, regardless of an enrollment's activity volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.analytics.attempts import read_completions
from studypulse.functions.dates import to_calendar_date, truncate_to_period
from studypulse.functions.measures import is_completed
from studypulse.sources.warehouse import Warehouse


def get_study_days(activities: DataFrame) -> DataFrame:
    """Return the distinct ``enrollment_id`` and ``day`` pairs that have a completed activity row."""
    completed = activities.filter(is_completed())
    return (
        completed.select(
            "enrollment_id", to_calendar_date("date_completed").alias("day")
        )
        .dropna()
        .distinct()
    )


def build_weekly_series(
    completions: DataFrame, enrollments: DataFrame, products: DataFrame
) -> DataFrame:
    """Count completions and active enrollments per product code and week, filling gaps with zeros."""
    product_lookup = (
        enrollments.join(products, "product_id")
        .select("enrollment_id", "product_code")
        .dropna()
    )
    active_weeks = (
        completions.groupBy(
            "enrollment_id", truncate_to_period("week", "date_completed").alias("week")
        )
        .count()
        .join(product_lookup, "enrollment_id")
        .groupBy("product_code", "week")
        .agg(F.sum("count").alias("n_completions"), F.count("*").alias("n_enrollments"))
    )
    product_window = Window.partitionBy("product_code")
    gap_end = F.coalesce(
        F.date_sub(F.lead("week").over(product_window.orderBy("week")), 7), "week"
    )
    is_active_week = F.col("week_start") == F.col("week")
    count_columns = ("n_completions", "n_enrollments")
    weekly_window = product_window.orderBy("week_start")
    return (
        active_weeks.withColumn("gap_end", gap_end)
        .withColumn(
            "week_start",
            F.explode(F.sequence("week", "gap_end", F.expr("INTERVAL 7 DAYS"))),
        )
        .withColumns(
            {
                name: F.when(is_active_week, F.col(name)).otherwise(0)
                for name in count_columns
            }
        )
        .select(
            "product_code",
            "week_start",
            *count_columns,
            (F.col("n_completions") - F.lag("n_completions").over(weekly_window)).alias(
                "weekly_change"
            ),
            F.sum("n_completions").over(weekly_window).alias("running_completions"),
        )
    )


def compute_retention_curves(
    study_days: DataFrame, enrollments: DataFrame, n_weeks: int = 26
) -> DataFrame:
    """Compute the share of enrollments active in each week since their course start, by start month."""
    started = enrollments.select(
        "enrollment_id",
        "start_date",
        truncate_to_period("month", "start_date").alias("start_month"),
    )
    started = started.filter("start_date IS NOT NULL")
    week_no = F.floor(F.datediff("day", to_calendar_date("start_date")) / 7).cast("int")
    active_counts = (
        study_days.join(started, "enrollment_id")
        .filter(week_no.between(0, n_weeks - 1))
        .groupBy("start_month", week_no.alias("week_no"))
        .agg(F.count_distinct("enrollment_id").alias("n_active"))
    )
    cohort_sizes = started.groupBy("start_month").agg(
        F.count("*").alias("n_enrollments")
    )
    return (
        cohort_sizes.withColumn(
            "week_no", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1)))
        )
        .join(active_counts, ["start_month", "week_no"], "left")
        .fillna({"n_active": 0})
        .withColumn("retention", F.col("n_active") / F.col("n_enrollments"))
    )


def summarise_streaks(study_days: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Summarise each person's streaks of consecutive study days across all their enrollments."""
    person_lookup = enrollments.select("enrollment_id", "person_id").dropna()
    person_days = (
        study_days.join(person_lookup, "enrollment_id")
        .select("person_id", "day")
        .distinct()
    )
    person_window = Window.partitionBy("person_id").orderBy("day")
    streaks = (
        person_days.withColumns(
            {
                "streak": F.unix_date("day") - F.row_number().over(person_window),
                "days_off": F.datediff("day", F.lag("day").over(person_window)) - 1,
            }
        )
        .groupBy("person_id", "streak")
        .agg(
            F.count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("days_off").alias("days_off"),
        )
    )
    return streaks.groupBy("person_id").agg(
        F.sum("length").alias("n_days"),
        F.count("*").alias("n_streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), "start")).alias("longest_start"),
        F.coalesce(F.max("days_off"), F.lit(0)).cast("bigint").alias("longest_break"),
    )


def weekly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series of completions and active enrollments for each product."""
    warehouse = Warehouse.open(spark, data_dir)
    return build_weekly_series(
        read_completions(spark, data_dir),
        warehouse["enrollments"],
        warehouse["products"],
    )


def intake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention over the first 26 weeks for each monthly enrollment cohort."""
    warehouse = Warehouse.open(spark, data_dir)
    return compute_retention_curves(
        get_study_days(warehouse["activities"]), warehouse["enrollments"]
    )


def study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's active day count, longest study streak and longest break."""
    warehouse = Warehouse.open(spark, data_dir)
    return summarise_streaks(
        get_study_days(warehouse["activities"]), warehouse["enrollments"]
    )

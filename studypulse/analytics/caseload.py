"""Daily tutoring caseload per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date
from studypulse.plans.enrollments import select_eligible
from studypulse.plans.routing import route
from studypulse.sources.inputs import Inputs


def count_daily_caseload(periods: DataFrame) -> DataFrame:
    """Compute daily caseload counts from enrollment periods.

    Expects one row per ``destination`` and enrollment, with ``student_id``, ``first_day`` and ``last_day``.
    Instead of being exploded into days, each period emits +1 on its first day and -1 the day after its last.
    Running sums per student identify arrivals and departures, and running sums per destination give the
    caseload. In both windows, each partition holds at most one row per calendar day.
    """
    deltas_expr = "inline(array(struct(first_day AS day, 1 AS step), struct(last_day + 1 AS day, -1 AS step)))"
    student_deltas = (
        periods.filter("first_day <= last_day")
        .selectExpr("destination", "student_id", deltas_expr)
        .groupBy("destination", "student_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    open_count = F.sum("step").over(
        Window.partitionBy("destination", "student_id").orderBy("day")
    )
    destination_deltas = (
        student_deltas.withColumn("open", open_count)
        .groupBy("destination", "day")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(F.expr("step > 0 AND open = step")).alias("arrived"),
            F.count_if(F.expr("step < 0 AND open = 0")).alias("left"),
        )
    )
    destination_window = Window.partitionBy("destination").orderBy("day")
    intervals = destination_deltas.select(
        "destination",
        "arrived",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(destination_window), 1).alias("last_day"),
        F.sum("step").over(destination_window).alias("n_enrollments"),
        F.sum(F.col("arrived") - F.col("left"))
        .over(destination_window)
        .alias("n_students"),
    )
    days = intervals.filter("n_enrollments > 0").withColumn(
        "day", F.explode(F.sequence("first_day", "last_day"))
    )
    n_new = F.when(F.col("day") == F.col("first_day"), F.col("arrived")).otherwise(0)
    return days.select(
        "destination", "day", "n_enrollments", "n_students", n_new.alias("n_new")
    )


def daily_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of enrollments, students and new students per destination, for staffing."""
    inputs = Inputs.open(spark, data_dir)
    periods = select_eligible(inputs, repeats=False).select(
        "student_id",
        F.array("product_code").alias("tut_product_codes"),
        to_calendar_date("enroll_start_date").alias("first_day"),
        to_calendar_date("enroll_exp_date").alias("last_day"),
    )
    return count_daily_caseload(
        route(periods.filter("student_id IS NOT NULL"), inputs.sheet)
    )

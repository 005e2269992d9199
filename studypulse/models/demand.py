"""Forecast weekly completions by activity type, for planning tutor and class capacity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import read_completions
from studypulse.functions.dates import to_calendar_date
from studypulse.storage.folders import materialize

DEFAULT_FIRST_WEEK = date(2025, 1, 6)
_LEVEL_WEEKS = 26
_YEAR_WEEKS = 52
_PAST_YEARS = 2
_SMOOTHING_WEEKS = 2


def compute_seasonal_factors(
    weekly_totals: Mapping[int, int], horizon: int
) -> list[float]:
    """Compute a factor for each forecast week that captures both seasonality and growth.

    ``weekly_totals`` maps week offsets (-1 is the latest week) to completion counts. Each factor is the
    week's smoothed count in prior years divided by the mean of the 26 weeks before those years' forecast
    origins. Years without a full baseline window are skipped; if none remain, all factors are 1.
    """

    def window_mean(start: int, end: int) -> float:
        return fmean(weekly_totals.get(week, 0) for week in range(start, end + 1))

    origins = [-_YEAR_WEEKS * year for year in range(1, _PAST_YEARS + 1)]
    origins = [t for t in origins if t - _LEVEL_WEEKS >= min(weekly_totals, default=0)]
    baseline = sum(window_mean(t - _LEVEL_WEEKS, t - 1) for t in origins)
    if baseline == 0:
        return [1.0] * horizon
    return [
        sum(
            window_mean(t + week - _SMOOTHING_WEEKS, t + week + _SMOOTHING_WEEKS)
            for t in origins
        )
        / baseline
        for week in range(horizon)
    ]


def forecast_demand(
    completions: DataFrame, first_week: date, horizon: int = 12
) -> DataFrame:
    """Forecast each activity type as its recent weekly mean times the seasonal factor, alongside the actuals."""
    week = F.col("week")
    week_offset = F.floor(
        F.datediff(to_calendar_date("date_completed"), F.lit(first_week)) / 7
    ).cast("int")
    weekly_counts = materialize(
        completions.filter("activity_type IS NOT NULL")
        .groupBy("activity_type", week_offset.alias("week"))
        .count()
    )
    history = weekly_counts.filter(week < 0)
    weekly_totals = (
        history.filter(week >= -_YEAR_WEEKS * (_PAST_YEARS + 1))
        .groupBy("week")
        .sum("count")
    )
    factors = compute_seasonal_factors(dict(weekly_totals.collect()), horizon)

    n_recent = F.sum(F.when(week >= -_LEVEL_WEEKS, F.col("count")).otherwise(0))
    means = history.groupBy("activity_type").agg(
        (n_recent / F.least(-F.min(week), F.lit(_LEVEL_WEEKS))).alias("level")
    )
    return (
        means.select("*", F.posexplode(F.lit(factors)).alias("week", "factor"))
        .join(weekly_counts, ["activity_type", "week"], "left")
        .select(
            "activity_type",
            F.date_add(F.lit(first_week), week * 7).alias("week_start"),
            F.coalesce("count", F.lit(0)).alias("actual"),
            (F.col("level") * F.col("factor")).alias("forecast"),
        )
    )


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = DEFAULT_FIRST_WEEK
) -> DataFrame:
    """Forecast twelve weeks of completions per activity type, using only data from before ``first_week``."""
    return forecast_demand(
        read_completions(spark, data_dir, "activity_type"), first_week
    )

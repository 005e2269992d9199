"""Streaming daily completion counts by activity type, with a side output for late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import to_calendar_date, to_event_time
from studypulse.functions.measures import is_completed
from studypulse.rules import MAX_LOAD_DELAY_HOURS
from studypulse.session import run_concurrently
from studypulse.sources.schemas import SCHEMAS
from studypulse.storage.folders import new_scratch_path
from studypulse.storage.keyed_table import KeyedTable
from studypulse.streaming.job import BatchLog, StatefulStreamJob, StreamJob


def _filter_dated_completions(activities_df: DataFrame) -> DataFrame:
    return activities_df.filter(is_completed() & F.isnotnull("date_completed"))


def _is_loaded_on_time() -> Column:
    return F.expr(
        f"loaded_at BETWEEN date_completed AND date_completed + INTERVAL {MAX_LOAD_DELAY_HOURS} HOURS"
    )


class DailyCompletions(StatefulStreamJob):
    """Maintain exact distinct attempt and enrollment counts per day and type, from activities in load order.

    Structured Streaming does not support distinct aggregations, so each row is unpivoted into an attempt
    key and an enrollment key. The state tracks the batch in which each key was first seen, and each batch
    adds its new keys to the stored counts. Using an aggregation rather than ``dropDuplicates`` lets Spark
    partially aggregate the rows of a skewed enrollment before the shuffle.

    No on-time row can belong to a day that began more than the allowed delay plus one day before the
    latest, so older state is evicted.
    """

    output_mode = "update"
    _KEY = ("day", "activity_type")
    _SCHEMA = "day date, activity_type string, n_attempts bigint, n_enrollments bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(spark, f"{folder}/counts", self._SCHEMA, self._KEY)

    def transform(self, activities_df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, true, activity_id, history_db_id, false, enrollment_id, 0) AS (is_attempt, id, db)"
        # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
        batch_time_expr = "current_timestamp() AS seen"
        return (
            _filter_dated_completions(activities_df)
            .filter(_is_loaded_on_time())
            .withColumn("day", to_calendar_date("date_completed"))
            .withColumn("day_start", to_event_time(F.col("day").cast("timestamp_ntz")))
            .withWatermark("day_start", f"{MAX_LOAD_DELAY_HOURS + 24} hours")
            .selectExpr("day_start", *self._KEY, unpivot_expr, batch_time_expr)
            .filter("id IS NOT NULL")
            .groupBy("day_start", *self._KEY, "is_attempt", "id", "db")
            .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        grouped_new_keys = batch_df.filter("is_new").groupBy(*self._KEY)
        return grouped_new_keys.agg(
            F.count_if("is_attempt").alias("n_attempts"),
            F.count_if(~F.col("is_attempt")).alias("n_enrollments"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.counts.lookup(batch_df, before=batch_id)
        sums = [F.sum(name).alias(name) for name in ("n_attempts", "n_enrollments")]
        self.counts.upsert(
            batch_df.unionByName(existing_df).groupBy(*self._KEY).agg(*sums), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class UntimelyCompletions(StreamJob):
    """The side output of ``DailyCompletions``: completions that were loaded too late, or before their time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.set_aside = BatchLog(spark, f"{folder}/rows", SCHEMAS["activities"])

    def transform(self, activities_df: DataFrame) -> DataFrame:
        return _filter_dated_completions(activities_df).filter(~_is_loaded_on_time())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.set_aside.read()


def stream_daily_completions(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Update the daily counts and their side output from the available activities, and return the counts."""
    folder = job_dir or new_scratch_path(spark, "daily-completions")
    daily = DailyCompletions(spark, f"{folder}/daily")
    untimely = UntimelyCompletions(spark, f"{folder}/untimely")
    counts_df, _ = run_concurrently(
        spark, lambda: daily.catch_up(data_dir), lambda: untimely.catch_up(data_dir)
    )
    return counts_df

"""Incrementally update parts of the report as activities and scores arrive.

The cohort and the control sheet are snapshotted when a job starts and are not refreshed while it runs.
Late data is never dropped, so state is kept in tables rather than in a watermarked state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.operators.bounded import create_empty_df
from studypulse.plans.cohort import Cohort
from studypulse.plans.detail import DETAIL_COLUMNS, detail_enrollments, with_lookup_rows
from studypulse.plans.extracts import join_sequences
from studypulse.plans.lessons import get_first_completions
from studypulse.plans.routing import route
from studypulse.plans.scores import (
    FIRST_ATTEMPT_KEY,
    first_attempts,
    keep_first_attempts,
)
from studypulse.sources.schemas import SCHEMAS
from studypulse.storage.folders import materialize, new_scratch_path
from studypulse.storage.keyed_table import KeyedTable
from studypulse.streaming.job import BatchLog, StreamJob, batch_range_filter


class CategoryCounts(StreamJob):
    """Count distinct activities per student and category from a stream of activities.

    Each stored row also lists the first completion of every counted activity, at most one per lookup
    entry. Batches are merged into that list, so a single upsert updates both the counts and the state.
    """

    _KEY = ("student_id", "category")
    _SCHEMA = (
        "student_id bigint, category string, n_activities bigint, latest_first_completion timestamp_ntz, "
        "firsts array<struct<sequence_name: string, date_completed: timestamp_ntz>>"
    )

    def __init__(self, cohort: Cohort, folder: str):
        super().__init__(cohort.spark, folder)
        self._cohort = cohort
        self.counts = KeyedTable(
            self.spark, f"{folder}/counts", self._SCHEMA, self._KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = get_first_completions(
            self._cohort.reading(self._cohort.warehouse.replacing(activities=batch_df))
        )
        incoming_df = incoming_df.filter("category IS NOT NULL").select(
            *self._KEY, "sequence_name", "date_completed"
        )
        incoming_df = self._latest_batch.store(incoming_df)
        existing_df = self.counts.lookup(incoming_df, before=batch_id)
        merged_df = (
            incoming_df.unionByName(existing_df.select(*self._KEY, F.inline("firsts")))
            .groupBy(*self._KEY, "sequence_name")
            .agg(F.min("date_completed").alias("date_completed"))
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("n_activities"),
                F.max("date_completed").alias("latest_first_completion"),
                F.collect_list(F.struct("sequence_name", "date_completed")).alias(
                    "firsts"
                ),
            )
        )
        self.counts.upsert(merged_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("firsts")


class FirstAttempts(StreamJob):
    """Maintain each student's first attempts from a stream of current scores.

    Version 0 of the table is seeded from legacy scores only, and batch ``n`` writes version ``n + 1``.
    """

    tables = ("current_scores",)

    def __init__(self, cohort: Cohort, folder: str):
        super().__init__(cohort.spark, folder)
        self._cohort = cohort
        self.attempts = KeyedTable(
            self.spark, f"{folder}/first-attempts", None, FIRST_ATTEMPT_KEY
        )

    def prepare(self) -> None:
        if self.attempts.version() is None:
            empty_scores_df = create_empty_df(self.spark, SCHEMAS["current_scores"])
            legacy_warehouse = self._cohort.warehouse.replacing(
                current_scores=empty_scores_df
            )
            self.attempts.upsert(
                first_attempts(self._cohort.reading(legacy_warehouse)), version=0
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pruned_warehouse = self._cohort.warehouse.with_activities(
            batch_range_filter(batch_df, "activity_id")
        )
        batch_warehouse = pruned_warehouse.replacing(
            current_scores=batch_df,
            legacy_scores=create_empty_df(self.spark, SCHEMAS["legacy_scores"]),
        )
        incoming_df = self._latest_batch.store(
            first_attempts(self._cohort.reading(batch_warehouse))
        )
        existing_df = self.attempts.lookup(incoming_df, before=batch_id + 1)
        self.attempts.upsert(
            keep_first_attempts(incoming_df.unionByName(existing_df)), batch_id + 1
        )

    def result(self) -> DataFrame:
        return self.attempts.read()


class DetailFeed(StreamJob):
    """Append each destination's detail rows from a stream of activities. Enrollments with no activity emit no rows."""

    def __init__(self, cohort: Cohort, folder: str):
        super().__init__(cohort.spark, folder)
        self._cohort = cohort
        self._enrollments = materialize(
            route(detail_enrollments(cohort), cohort.inputs.sheet), "enrollments"
        )
        schema = self._detail(create_empty_df(self.spark, SCHEMAS["activities"])).schema
        self.delivered = BatchLog(
            self.spark, f"{folder}/detail", schema, ["destination"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.delivered.append(self._detail(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.delivered.read()

    def _detail(self, activities_df: DataFrame) -> DataFrame:
        sequences_df = join_sequences(
            self._enrollments,
            self._cohort.warehouse.replacing(activities=activities_df),
        )
        return with_lookup_rows(sequences_df, self._cohort.inputs.sheet).select(
            "destination", *DETAIL_COLUMNS
        )


def stream_category_counts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process the available activities and return the updated category counts."""
    job = CategoryCounts(
        Cohort.open(spark, data_dir),
        job_dir or new_scratch_path(spark, "category-counts"),
    )
    return job.catch_up(data_dir)


def stream_first_attempts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process the available current scores and return the updated first-attempt scores."""
    job = FirstAttempts(
        Cohort.open(spark, data_dir),
        job_dir or new_scratch_path(spark, "first-attempts"),
    )
    return job.catch_up(data_dir)


def stream_routed_detail(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Route the available completed activities to their destinations and return all rows delivered so far."""
    job = DetailFeed(
        Cohort.open(spark, data_dir), job_dir or new_scratch_path(spark, "detail-feed")
    )
    return job.catch_up(data_dir)

"""Sessionize streaming completion events into study sessions per enrollment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.functions.dates import to_event_time
from studypulse.functions.measures import is_completed
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.storage.folders import new_scratch_path
from studypulse.storage.keyed_table import KeyedTable
from studypulse.streaming.job import StreamJob, key_index

MAX_GAP_MINUTES = 60
EVENT_COLUMNS = ("date_completed", "enrollment_id", *ATTEMPT_KEY)


def build_slot_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one span per enrollment and tumbling window (slot) of ``MAX_GAP_MINUTES``.

    Events in the same slot always belong to the same session. The output has at most one row per
    enrollment and slot, regardless of the number of events.
    """
    slot = F.floor(
        F.unix_seconds(to_event_time(F.col("date_completed"))) / (60 * MAX_GAP_MINUTES)
    )
    spans = events.groupBy("enrollment_id", slot.alias("slot")).agg(
        F.min("date_completed").alias("session_start"),
        F.max("date_completed").alias("session_end"),
        F.count("*").alias("n_events"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans of the same enrollment that overlap or are at most ``MAX_GAP_MINUTES`` apart."""
    window = Window.partitionBy("enrollment_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.expr(
        f"INTERVAL {MAX_GAP_MINUTES} MINUTES"
    )
    return (
        spans.withColumn("after_gap", is_new_session)
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy("enrollment_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("session_no")
    )


class StudySessions(StreamJob):
    """Sessionize an out-of-order activity stream. A late event may extend a session or merge two sessions.

    Spark's session window needs a watermark to emit results, which would drop late events. Instead,
    each batch is deduplicated and its new events are merged into the stored sessions of their enrollments.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._events = key_index(spark, f"{job_dir}/events", EVENT_COLUMNS)
        schema = "enrollment_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"
        self.sessions = KeyedTable(
            spark, f"{job_dir}/sessions", schema, ["enrollment_id"]
        )

    def transform(self, activities: DataFrame) -> DataFrame:
        return activities.filter(is_completed()).select(*EVENT_COLUMNS).dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_spans = build_slot_spans(
            self.first_sightings(batch.distinct(), self._events, batch_id)
        )
        existing_sessions = self.sessions.lookup(new_spans, before=batch_id)
        self.sessions.upsert(
            merge_spans(new_spans.unionByName(existing_sessions)), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_study_sessions(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process all available activities and return the study sessions. A gap of over an hour starts a new session."""
    job = StudySessions(spark, job_dir or new_scratch_path(spark, "study-sessions"))
    return job.catch_up(data_dir)

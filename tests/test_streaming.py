"""Each streaming job's final output matches its SQL definition regardless of batching, restarts and failures."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from studypulse import Cohort
from studypulse.catalog import find_queries
from studypulse.sources.schemas import SchemaMismatch
from studypulse.streaming.alerts import ScoreMatch, StalledAttempts
from studypulse.streaming.daily_counts import (
    DailyCompletions,
    UntimelyCompletions,
    stream_daily_completions,
)
from studypulse.streaming.ingest import ActivityIngest
from studypulse.streaming.job import StreamJob
from studypulse.streaming.live_report import CategoryCounts, DetailFeed, FirstAttempts
from studypulse.streaming.sessions import StudySessions
from tests.compare import assert_same_rows, run_sql_definition, to_records, run_sql
from tests.school import parse_timestamp, make_edge_case_school, write_table

# Maps each query name to its job class and SQL definition name.
JOBS = {
    "stream_activity_ingest": (ActivityIngest, "landed_activities"),
    "stream_category_counts": (CategoryCounts, "category_counts"),
    "stream_first_attempts": (FirstAttempts, "first_attempt"),
    "stream_routed_detail": (DetailFeed, "delivered_detail"),
    "stream_study_sessions": (StudySessions, "study_sessions"),
    "stream_daily_completions": (DailyCompletions, "daily_completions"),
    "stream_score_match": (ScoreMatch, "score_matches"),
    "stream_stalled_attempts": (StalledAttempts, "stalled_attempts"),
}
COHORT_DEPENDENT_JOBS = (CategoryCounts, FirstAttempts, DetailFeed)


def write_inbox_file(inbox: Path, table: str, rows: list[dict]) -> None:
    """Add a file to a table's inbox directory with a later modification time than the existing files."""
    table_dir = inbox / f"{table}.parquet"
    file_index = len(list(table_dir.glob("*")))
    write_table(table_dir / f"{file_index}.parquet", table, rows)
    os.utime(table_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def inject_failure_after_write(job: StreamJob) -> StreamJob:
    """Make a job fail after writing a micro-batch but before committing it to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_then_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_streaming_full_table_matches_sql_definition(spark, sample_dir, name):
    assert_same_rows(
        find_queries()[name](spark, sample_dir),
        run_sql_definition(sample_dir, JOBS[name][1]),
    )


@pytest.mark.parametrize(("kind", "definition"), JOBS.values(), ids=JOBS)
def test_job_matches_sql_definition_after_restart_and_failure(
    spark, awkward_dir, tmp_path, kind, definition
):
    school = make_edge_case_school()
    inbox = tmp_path / "inbox"
    context = (
        Cohort.open(spark, awkward_dir) if kind in COHORT_DEPENDENT_JOBS else spark
    )
    for table in kind.tables:
        random.Random(0).shuffle(school.tables[table])
        if kind.needs_load_order:
            school.tables[table].sort(key=lambda row: row["loaded_at"])

    def write_batch_and_create_job(batch_index: int) -> StreamJob:
        for table in kind.tables:
            rows = school.tables[table]
            write_inbox_file(
                inbox,
                table,
                rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3],
            )
        return kind(context, str(tmp_path / "job"))

    write_batch_and_create_job(0).catch_up(str(inbox))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_failure_after_write(write_batch_and_create_job(1)).catch_up(str(inbox))
    result_df = write_batch_and_create_job(2).catch_up(str(inbox), files_per_batch=1)
    assert_same_rows(result_df, run_sql_definition(awkward_dir, definition))


def test_ingest_rejects_rows_with_null_enrollment_id(spark, awkward_dir, tmp_path):
    job = ActivityIngest(spark, str(tmp_path))
    job.catch_up(awkward_dir)
    assert_same_rows(
        job.rejected.read(),
        run_sql(awkward_dir, "FROM activities WHERE enrollment_id IS NULL"),
    )
    assert (tmp_path / "landed" / "load_month=2024-03-01").is_dir()


def test_early_and_late_rows_are_quarantined(spark, school, tmp_path):
    for name, load_time in {
        "early": "01 11:59:59",
        "last moment": "04 12:00",
        "late": "04 12:00:01",
    }.items():
        school.complete(
            1,
            name,
            "2024-02-01 12:00",
            loaded_at=parse_timestamp(f"2024-02-{load_time}"),
        )
    (counts,) = to_records(
        stream_daily_completions(spark, school.write(tmp_path), str(tmp_path / "job"))
    )
    quarantined_df = UntimelyCompletions(
        spark, str(tmp_path / "job" / "untimely")
    ).result()
    assert counts["n_attempts"] == 1
    assert sorted(row["activity_name"] for row in to_records(quarantined_df)) == [
        "early",
        "late",
    ]


def test_late_event_merges_two_sessions(spark, school, tmp_path):
    job = StudySessions(spark, str(tmp_path / "job"))
    write_inbox_file(
        tmp_path,
        "activities",
        [school.complete(1, "a", f"2024-03-10 {hour}:30") for hour in ("01", "03")],
    )
    assert job.catch_up(str(tmp_path)).count() == 2
    write_inbox_file(
        tmp_path, "activities", [school.complete(1, "a", "2024-03-10 02:30")]
    )
    (session,) = to_records(job.catch_up(str(tmp_path)))
    assert list(session.values()) == [
        1,
        parse_timestamp("2024-03-10 01:30"),
        parse_timestamp("2024-03-10 03:30"),
        3,
    ]


def test_stalled_attempt_alert_fires_once_after_deadline(spark, school, tmp_path):
    def write_batch(day: int, **statuses: str) -> None:
        event_date = f"2024-02-{day:02}"
        rows = [
            school.complete(1, name, event_date, activity_id=len(name), status=s)
            for name, s in statuses.items()
        ]
        write_inbox_file(tmp_path, "activities", rows)

    job = StalledAttempts(spark, str(tmp_path / "job"))
    write_batch(1, slow="started", quick="started")
    write_batch(3, quick="completed")
    assert job.catch_up(str(tmp_path), files_per_batch=1).count() == 0
    write_batch(4, slow="started", quick="started")
    write_batch(9, slow="completed")
    (alert,) = to_records(job.catch_up(str(tmp_path), files_per_batch=1))
    assert (alert["activity_name"], alert["deadline"]) == (
        "slow",
        parse_timestamp("2024-02-03"),
    )


def test_score_matches_activity_from_later_batch(spark, school, tmp_path):
    job = ScoreMatch(spark, str(tmp_path / "job"))
    write_inbox_file(
        tmp_path, "current_scores", [school.score(1, "test", 150.0, "2024-03-09 12:00")]
    )
    write_inbox_file(tmp_path, "activities", [])
    assert [
        row["activity_name"] for row in to_records(job.catch_up(str(tmp_path)))
    ] == [None]
    write_inbox_file(
        tmp_path,
        "activities",
        [
            school.tables["activities"][0]
            | {"loaded_at": parse_timestamp("2024-03-10 12:00")}
        ],
    )
    assert [
        row["activity_name"] for row in to_records(job.catch_up(str(tmp_path)))
    ] == ["test"]


@pytest.mark.parametrize("kind", [DailyCompletions, ScoreMatch])
def test_backlog_is_rate_limited_and_expired_state_is_evicted(
    spark, school, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("studypulse.streaming.job._BATCH_BYTES_PER_PARTITION", 1)
    for month in (1, 2, 3):
        write_inbox_file(
            tmp_path,
            "current_scores",
            [school.score(1, "test", 150.0, f"2024-{month:02}-01")],
        )
        write_inbox_file(tmp_path, "activities", school.tables["activities"][-1:] * 50)
    job = kind(spark, str(tmp_path / "job"))
    query = job.start(*job.arrivals(str(tmp_path)))
    query.awaitTermination()
    evicted_counts = sorted(
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    )
    # Evicted for January: two member rows, or the score and attempt from their deduplication states and the join.
    assert evicted_counts == {DailyCompletions: [2], ScoreMatch: [1, 1, 2]}[kind]
    assert job.result().count() == 3


def test_out_of_order_loads_are_logged(spark, school, tmp_path, caplog):
    for day in ("2024-06-01", "2024-06-02", "2024-01-01"):
        write_inbox_file(tmp_path, "activities", [school.complete(1, "a", day)])
    DailyCompletions(spark, str(tmp_path / "job")).catch_up(
        str(tmp_path), files_per_batch=1
    )
    assert "out of load order" in caplog.text


@pytest.mark.parametrize("name", ["stream_daily_completions", "stream_score_match"])
def test_rows_before_unix_epoch_are_included(spark, school, tmp_path, name):
    for event_time in (
        "0001-01-01 00:10",
        "1969-06-01",
        "1970-01-01",
        "1970-01-01 10:00",
        "9999-12-01",
    ):
        school.score(1, "test", 150.0, event_time)
    expected = run_sql_definition(school.write(tmp_path), JOBS[name][1])
    assert expected.num_rows >= 4
    assert_same_rows(find_queries()[name](spark, str(tmp_path)), expected)


def test_missing_column_raises_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("activity_id").write.parquet(
        str(tmp_path / "activities.parquet")
    )
    with pytest.raises(SchemaMismatch, match="status is missing"):
        StudySessions(spark, str(tmp_path / "job")).catch_up(str(tmp_path))


def test_job_removes_obsolete_versions_when_enabled(spark, school, tmp_path):
    for day in range(1, 5):
        write_inbox_file(
            tmp_path, "activities", [school.complete(1, "a", f"2024-03-0{day}")]
        )
    job = StudySessions(spark, str(tmp_path / "job"))
    job.sessions, job.removes_obsolete = replace(job.sessions, max_runs=2), True
    assert job.catch_up(str(tmp_path), files_per_batch=1).count() == 4
    assert len(list((tmp_path / "job" / "sessions").iterdir())) == 2

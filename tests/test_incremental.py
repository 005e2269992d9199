"""Tests that stored tables stay correct after replays, late-arriving loads and interrupted writes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studypulse import Cohort, ReportLayout, Warehouse
from studypulse.analytics.attempts import read_completions
from studypulse.incremental.changes import get_progress_metrics, report_changes
from studypulse.incremental.report_refresh import (
    StoredReport,
    report_incremental_refresh,
)
from studypulse.incremental.upsert import get_attempt_table, merge_load
from studypulse.operators.bounded import create_local_df
from studypulse.storage.keyed_table import KeyedTable
from tests.compare import assert_same_rows, run_sql_definition, to_records
from tests.school import DIAGNOSTIC, parse_timestamp

SCHEMA = "key string, value int"


def contents(table: KeyedTable, before: int | None = None) -> list[tuple]:
    return sorted(map(tuple, table.read(before).collect()), key=str)


def parse_version_ranges(paths) -> list[tuple[int, ...]]:
    return sorted(tuple(map(int, Path(path).name.split("-"))) for path in paths)


def read_last_written_student_ids(table_dir: Path) -> set[int]:
    return set(pq.read_table(max(table_dir.iterdir()))["student_id"].to_pylist())


def expected_report_by_student(
    data_dir: str, load_filter: str = "true"
) -> dict[int, dict]:
    return {
        row["student_id"]: row
        for row in to_records(
            run_sql_definition(data_dir, "student_report", load_filter)
        )
    }


def test_upsert_replaces_all_rows_for_key_and_triggers_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_runs=2)
    assert (table.version(), contents(table)) == (None, [])
    expected = []
    for batch in [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6), ("a", 7)],
        [("c", 8)],
        [],
    ]:
        previous = expected
        expected = sorted(
            [row for row in expected if row[0] not in dict(batch)] + batch, key=str
        )
        table.upsert(create_local_df(spark, batch, SCHEMA))
        assert (contents(table), contents(table, before=table.version())) == (
            expected,
            previous,
        )
    assert parse_version_ranges(table.obsolete_folders()) == [(0, 0), (1, 1), (2, 2)]


def test_small_upserts_do_not_rewrite_base_data_and_lookup_prunes_files(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    KeyedTable(spark, str(tmp_path), None, ["id"]).upsert(
        spark.range(1000).selectExpr("id", "-1 AS value")
    )
    table = KeyedTable(spark, str(tmp_path), None, ["id"])
    expected = dict.fromkeys(range(1000), -1)
    for step in range(40):
        table.upsert(
            create_local_df(spark, [(step, step)], "id long, value int"),
            clear=spark.range(step + 1, step + 2),
        )
        table.remove_obsolete()
        expected[step] = step
        del expected[step + 1]
    assert dict(table.read().collect()) == expected
    assert [
        last for first, last in parse_version_ranges(tmp_path.iterdir()) if first == 0
    ] == [0]
    assert (
        table.obsolete_folders() == []
        and len(parse_version_ranges(tmp_path.iterdir())) <= 10
    )
    assert table.read(before=40).filter("id IN (39, 40)").collect() == [(40, -1)]

    lookup_df = table.lookup(spark.range(998, 1002))
    assert (
        sorted(lookup_df.collect()) == [(998, -1), (999, -1)]
        and len(lookup_df.inputFiles()) == 1
    )
    assert table.lookup(spark.range(39, 41)).collect() == [(39, 39)]


def test_retention_keeps_versions_written_by_another_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        create_local_df(spark, [(None, 0)], SCHEMA)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_runs=2)
    for value in (1, 2):
        table.upsert(create_local_df(spark, [(None, value)], SCHEMA))
    table.remove_obsolete()
    assert parse_version_ranges(tmp_path.iterdir()) == [(0, 0), (0, 1), (2, 2)]
    assert table.lookup(create_local_df(spark, [(None,)], "key string")).collect() == [
        (None, 2)
    ]


def test_uncommitted_upsert_is_ignored_and_replay_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_local_df(spark, [("a", 1)], SCHEMA), version=3)
    table.upsert(create_local_df(spark, [("a", 2), ("b", 2)], SCHEMA), version=4)
    next(tmp_path.glob("*4/_commit.json")).unlink()
    assert (table.version(), contents(table)) == (3, [("a", 1)])

    table.upsert(create_local_df(spark, [("a", 3)], SCHEMA), version=4)
    table.upsert(create_local_df(spark, [("a", 4)], SCHEMA), version=4)
    assert contents(table) == [("a", 3)]


def test_out_of_order_loads_produce_current_attempts(spark, awkward_dir, tmp_path):
    activities_df = Warehouse.open(spark, awkward_dir)["activities"]
    table = get_attempt_table(spark, f"{tmp_path}/attempts")
    for batch_id in (2, 0, 1, 0):
        merge_load(
            table, activities_df.filter(f"dayofyear(loaded_at) % 3 = {batch_id}")
        )
    assert_same_rows(table.read(), run_sql_definition(awkward_dir, "current_attempts"))
    assert_same_rows(
        *[
            read_completions(spark, data_dir, "activity_name")
            for data_dir in (str(tmp_path), awkward_dir)
        ]
    )


def test_stale_or_replayed_load_writes_no_rows(spark, school, tmp_path):
    school.complete(1, "quiz_a", "2024-02-01", activity_id=5)
    school.complete(None, "quiz_a", "2024-03-01", activity_id=5, status=None)
    activities_df = Warehouse.open(spark, school.write(tmp_path))["activities"]
    table = get_attempt_table(spark, str(tmp_path / "attempts"))
    for load_filter in ("status IS NULL", "status IS NOT NULL", "status IS NULL"):
        merge_load(table, activities_df.filter(load_filter))
    assert [(row.enrollment_id, row.status) for row in table.read().collect()] == [
        (None, None)
    ]
    assert [
        pq.read_table(path).num_rows
        for path in sorted((tmp_path / "attempts").iterdir())
    ] == [1, 0, 0]


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    old = expected_report_by_student(awkward_dir, "loaded_at < '2025-04-01'")
    new = expected_report_by_student(awkward_dir)
    expected = [
        row | {"changed": row != old[student_id]} for student_id, row in new.items()
    ]
    assert {row["changed"] for row in expected} == {True, False}
    assert_same_rows(
        report_incremental_refresh(spark, awkward_dir, str(tmp_path)), expected
    )
    rerun_df = report_incremental_refresh(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df, [row | {"changed": False} for row in expected])


def test_refresh_rewrites_only_affected_students(spark, school, tmp_path):
    unaffected, superseded, late_arriving = (
        school.enroll(student_id) for student_id in (1, 2, 3)
    )
    school.score(unaffected, DIAGNOSTIC, 141.0, "2024-01-31")
    school.score(superseded, DIAGNOSTIC, 170.0)
    school.score(
        superseded,
        DIAGNOSTIC,
        142.0,
        "2024-01-20",
        loaded_at=parse_timestamp("2024-03-05"),
    )
    school.score(late_arriving, DIAGNOSTIC, 143.0)["loaded_at"] = parse_timestamp(
        "2024-03-01"
    )
    cohort = Cohort.open(spark, school.write(tmp_path))

    for cutoff, scores in (
        ("2024-03-01", [141, 170, None]),
        ("2024-04-01", [141, 142, 143]),
    ):
        report = StoredReport(
            cohort, ReportLayout.of(cohort.inputs), str(tmp_path / "report")
        )
        report.refresh(parse_timestamp(cutoff))
        assert report.read_until == parse_timestamp(cutoff)
        assert [
            row.diagnostics_score_value
            for row in report.read().orderBy("student_id").collect()
        ] == scores
    assert read_last_written_student_ids(tmp_path / "report") == {2, 3}


def test_refresh_applies_enrollment_and_lookup_changes(spark, school, tmp_path):
    def run_refresh(month: int) -> dict[int, tuple]:
        cohort = Cohort.open(spark, school.write(tmp_path / f"month-{month}"))
        report = StoredReport(
            cohort, ReportLayout.of(cohort.inputs), str(tmp_path / "report")
        )
        report.refresh()
        return {
            row.student_id: (row.n_enrollments, row.quiz_count)
            for row in report.read().collect()
        }

    for student_id in (1, 2, 3):
        school.complete(school.enroll(student_id), "quiz_b")
    school.complete(None, "the newest load", "2024-02-02")
    assert run_refresh(3) == {1: (1, None), 2: (1, None), 3: (1, None)}

    school.tables["enrollments"][0]["status"] = "Drop"
    school.enroll(2, "LOL-1")
    school.enroll(4)
    assert run_refresh(4) == {2: (2, None), 3: (1, None), 4: (1, None)}
    assert read_last_written_student_ids(tmp_path / "report") == {1, 2, 4}

    school.add_sheet_row("lesson_lists", assignment_name="quiz_b", category="Quiz")
    assert run_refresh(5) == {2: (2, 1), 3: (1, 1), 4: (1, None)}
    school.add_sheet_row("lesson_lists", assignment_name="essay_a", category="Essay")
    with pytest.raises(ValueError, match="other columns"):
        run_refresh(6)


def test_refresh_query_runs_without_new_load_and_reprocesses_latest_load(
    spark, school, tmp_path
):
    def run_refresh(step: str) -> set[tuple]:
        report_df = report_incremental_refresh(
            spark, school.write(tmp_path / step), str(tmp_path / "report")
        )
        return set(report_df.select("student_id", "n_videos", "changed").collect())

    _ = school.enroll(1)
    second_enrollment = school.enroll(2)
    school.complete(None, "video_a", "2025-04-20")
    assert run_refresh("first") == {(1, None, False), (2, None, False)}
    school.tables["enrollments"][0]["status"] = "Drop"
    school.enroll(3)
    assert run_refresh("second") == {(2, None, False), (3, None, True)}
    school.complete(second_enrollment, "video_a", "2025-04-20")
    assert run_refresh("third") == {(2, 1, True), (3, None, False)}


def test_report_changes(spark, awkward_dir):
    def get_metric(row: dict, metric: str) -> float | None:
        value = (
            row[metric]
            if metric in row
            else (row[metric.replace("score_value", "block")] or {}).get("score_value")
        )
        return None if value is None else float(value)

    old = expected_report_by_student(awkward_dir, "loaded_at < '2025-01-01'")
    new = expected_report_by_student(awkward_dir)
    expected = [
        {
            "student_id": student_id,
            "metric": name,
            "old_value": get_metric(old[student_id], name),
            "new_value": get_metric(row, name),
        }
        for student_id, row in new.items()
        for name in get_progress_metrics()
    ]
    changed = [row for row in expected if row["old_value"] != row["new_value"]]
    assert_same_rows(report_changes(spark, awkward_dir), changed)

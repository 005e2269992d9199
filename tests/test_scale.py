"""Large-table code paths return the same rows and produce the expected physical plans."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest

from studypulse import Cohort, Inputs, build_report
from studypulse.analytics import score_trends
from studypulse.analytics.attempts import completions
from studypulse.catalog import find_queries
from studypulse.operators import bounded, timeline
from studypulse.plans.enrollments import select_eligible
from studypulse.plans.extracts import extract_scores
from studypulse.sources.staging import stage_bucketed_warehouse
from tests.compare import assert_same_rows, run_sql_definition
from tests.school import write_table


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Simulate large tables by disabling automatic broadcast joins and splitting even small files and groups."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.files.maxPartitionBytes", "256k")
    monkeypatch.setattr(timeline, "MIN_CHUNK_ROWS", 1)
    monkeypatch.setattr(score_trends, "_TESTS_PER_PAGE", 4)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    return [section for section in plan.split("\n\n") if f"/{table}.parquet" in section]


def make_bucketed_inputs(spark, input_dir: str, namespace: str) -> Inputs:
    inputs = Inputs.open(spark, input_dir)
    return replace(
        inputs,
        warehouse=stage_bucketed_warehouse(spark, inputs.warehouse, namespace, 32),
    )


@pytest.mark.parametrize(
    "name",
    [
        "scored_attempts",
        "score_trajectory",
        "score_percentile_rank",
        "score_at_activity",
        "study_between_tests",
        "activity_difficulty",
        "activity_transitions",
    ],
)
def test_ordered_queries_are_exact_across_chunks(spark, awkward_dir, name):
    assert_same_rows(
        find_queries()[name](spark, awkward_dir), run_sql_definition(awkward_dir, name)
    )


def test_activity_extract_is_exact_with_salted_enrollment_key(spark, sample_dir):
    assert Inputs.open(spark, sample_dir).warehouse.hot_keys["enrollment_id"].values
    assert_same_rows(
        find_queries()["activity_extract"](spark, sample_dir),
        run_sql_definition(sample_dir, "activity_extract"),
    )


def test_skewed_attempt_is_salted_and_duplicates_are_preserved(
    spark, school, tmp_path, namespace
):
    school.score(school.enroll(1), "test", 150.0)
    school.score(school.enroll(2), "test", 160.0)
    input_dir = school.write(tmp_path)
    (tmp_path / "activities.parquet").unlink()
    hot_row, other_row = school.tables["activities"]
    for part in range(4):
        write_table(
            tmp_path / "activities.parquet" / f"{part}.parquet",
            "activities",
            [other_row] + [hot_row] * 3000,
        )

    assert Inputs.open(spark, input_dir).warehouse.hot_keys["activity_id"].values == (
        hot_row["activity_id"],
    )
    for name in ("score_extract", "activity_extract"):
        assert_same_rows(
            find_queries()[name](spark, input_dir), run_sql_definition(input_dir, name)
        )

    bucketed_inputs = make_bucketed_inputs(spark, input_dir, namespace)
    assert len(bucketed_inputs.warehouse["activities"].inputFiles()) >= 4
    assert_same_rows(
        extract_scores(bucketed_inputs), run_sql_definition(input_dir, "score_extract")
    )


def test_bucketed_activities_are_not_shuffled_by_activity_id(
    spark, sample_dir, namespace, plan_of
):
    def has_activity_shuffle(df) -> bool:
        sections = plan_of(df).split("\n\n")
        return any(
            "hashpartitioning(activity_id" in section and "enrollment_id#" in section
            for section in sections
        )

    bucketed_inputs = make_bucketed_inputs(spark, sample_dir, namespace)
    assert has_activity_shuffle(extract_scores(Inputs.open(spark, sample_dir)))
    assert not has_activity_shuffle(extract_scores(bucketed_inputs))
    assert "Exchange" not in plan_of(
        completions(bucketed_inputs.warehouse["activities"])
    )
    assert_same_rows(
        extract_scores(bucketed_inputs), run_sql_definition(sample_dir, "score_extract")
    )


@pytest.mark.parametrize("name", ["student_report", "control_sheet_audit"])
def test_large_control_sheet_is_joined_without_broadcast(
    spark, awkward_dir, monkeypatch, plan_of, name
):
    monkeypatch.setattr(bounded, "MAX_PINNED_ROWS", 3)
    assert_same_rows(
        find_queries()[name](spark, awkward_dir), run_sql_definition(awkward_dir, name)
    )
    assert "Broadcast" not in plan_of(build_report(Cohort.open(spark, awkward_dir)))


def test_large_incremental_refresh_works_without_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", 0)
    refreshed_df = find_queries()["report_incremental_refresh"](spark, awkward_dir)
    assert_same_rows(
        refreshed_df.drop("changed"), run_sql_definition(awkward_dir, "student_report")
    )


def test_enrollment_window_uses_first_of_many_date_ranges(spark, tmp_path):
    ranges_df = spark.range(200_000).selectExpr(
        "-id AS row_no", "string(date '1500-01-01' + int(id)) AS range_start"
    )
    ranges_df.selectExpr("*", "'' AS range_end").write.parquet(
        str(tmp_path / "date_range.parquet")
    )
    start = date(1500, 1, 1) + timedelta(199_999)
    window_df = find_queries()["enrollment_window"](spark, str(tmp_path))
    assert window_df.collect() == [(start, start.replace(start.year + 5))]


def test_report_plan_salts_keys_prunes_scans_and_avoids_expensive_operators(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_report(Cohort.open(spark, sample_dir)))
    assert not re.search("Python|Cartesian|NestedLoop|Window|SinglePartition", plan)
    assert re.search(r"hashpartitioning\(enrollment_id#\w+, _salt", plan)
    scans = find_table_scans(plan, "activities")
    assert len(scans) == 2
    assert all(
        "EqualTo(status,completed)" in scan and "activity_title" not in scan
        for scan in scans
    )


def test_enrollment_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(select_eligible(Inputs.open(spark, sample_dir)))
    assert "Broadcast" not in plan
    assert "GreaterThanOrEqual(start_date" in find_table_scans(plan, "enrollments")[0]
    assert "In(product_code" in find_table_scans(plan, "products")[0]
    assert all(
        "EqualTo(code,476)" in scan
        for scan in find_table_scans(plan, "billing_transactions")
    )

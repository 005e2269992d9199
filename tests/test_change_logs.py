"""Tests that jobs consuming the change logs match a full rebuild from the updated tables."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from studypulse import Inputs, Warehouse
from studypulse.incremental.change_logs import CHANGE_KEYS
from studypulse.incremental.enrollment_history import (
    EnrollmentHistory,
    enrollment_history,
)
from studypulse.incremental.report_refresh import report_refresh_after_enrollment_change
from studypulse.streaming.roster import DestinationRoster, stream_destination_roster
from tests.compare import assert_same_rows, run_sql_definition
from tests.school import SchoolBuilder, parse_timestamp, make_edge_case_school
from tests.test_streaming import inject_failure_after_write, write_inbox_file


def test_roster_matches_sql_on_sample(spark, sample_dir, tmp_path):
    updated_dir = SchoolBuilder.read(sample_dir).altered().write(tmp_path)
    assert_same_rows(
        stream_destination_roster(spark, sample_dir),
        run_sql_definition(updated_dir, "destination_roster"),
    )


def test_roster_tolerates_out_of_order_changes_duplicates_and_crashes(
    spark, awkward_dir, tmp_path
):
    school = make_edge_case_school()
    inbox = tmp_path / "inbox"

    def write_changes_and_create_job(batch_slice: slice) -> DestinationRoster:
        for log in CHANGE_KEYS:
            write_inbox_file(
                inbox,
                log,
                random.Random(0).sample(school.tables[log], len(school.tables[log]))[
                    batch_slice
                ],
            )
        return DestinationRoster(
            spark, str(tmp_path / "job"), Inputs.open(spark, awkward_dir)
        )

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_failure_after_write(write_changes_and_create_job(slice(30))).catch_up(
            str(inbox)
        )
    roster_df = write_changes_and_create_job(slice(20, None)).catch_up(str(inbox))
    assert_same_rows(
        roster_df,
        run_sql_definition(
            school.altered().write(tmp_path / "altered"), "destination_roster"
        ),
    )


def test_billing_exclusion_with_null_enrollment_id_empties_roster_until_deleted(
    spark, school, tmp_path
):
    school.enroll(1)
    job = DestinationRoster(
        spark,
        str(tmp_path / "job"),
        Inputs.open(spark, school.write(tmp_path / "tables")),
    )
    for change_id, (deleted, n_rows) in enumerate([(False, 0), (True, 1)]):
        exclusion = {
            "change_id": change_id,
            "changed_at": parse_timestamp("2025-05-02"),
            "deleted": deleted,
            "code": "476",
        }
        write_inbox_file(tmp_path, "billing_changes", [exclusion])
        assert job.catch_up(str(tmp_path)).count() == n_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_enrollment_history_matches_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        enrollment_history(spark, input_dir),
        run_sql_definition(input_dir, "enrollment_periods"),
    )


def test_late_arriving_changes_split_and_merge_periods(spark, school, tmp_path):
    school.enroll(1)
    changes = [
        (4, "Active"),
        (6, "Drop"),
        (7, "Active"),
        (8, None),
        (2, "Freeze"),
        (6, "Active"),
    ]
    for change_id, (day, status) in enumerate(changes):
        change = {
            "change_id": change_id,
            "changed_at": parse_timestamp(f"2025-05-0{day}"),
            "deleted": status is None,
            "status": status,
        }
        school.add("enrollment_changes", **school.tables["enrollments"][0] | change)
    warehouse = Warehouse.open(spark, school.write(tmp_path))
    history = EnrollmentHistory(spark, str(tmp_path / "job"))

    def merge_and_get_periods(predicate: str) -> list[tuple]:
        history.merge(warehouse["enrollment_changes"].filter(predicate))
        periods_df = history.periods.read().selectExpr(
            "version_no", "day(valid_from)", "day(valid_to)", "status"
        )
        return sorted(periods_df.collect())

    history.start(warehouse["enrollments"])
    assert merge_and_get_periods("change_id < 4") == [
        (1, None, 6, "Active"),
        (2, 6, 7, "Drop"),
        (3, 7, 8, "Active"),
    ]
    for predicate in ("change_id >= 4", "change_id < 4"):
        assert merge_and_get_periods(predicate) == [
            (1, None, 2, "Active"),
            (2, 2, 4, "Freeze"),
            (3, 4, 8, "Active"),
        ]

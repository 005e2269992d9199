"""Check audit and analytics queries against small hand-computed examples covering ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date

import pytest

from studypulse.catalog import find_queries
from tests.compare import to_records
from tests.school import DIAGNOSTIC, FINAL, MIDPOINT_1, MIDPOINT_2, parse_timestamp

QUERIES = find_queries()
ANSWERED = "total_scored_items_answered"
CORRECT = "total_scored_items_answered_correct"


@pytest.fixture
def result(spark, school, tmp_path):
    """Provide a function that runs a query on the school data and returns all or selected columns as a tuple set."""

    def run_query(name: str, *columns: str) -> set[tuple]:
        rows = to_records(
            QUERIES[name](spark, school.write(tmp_path)).selectExpr(*columns or "*")
        )
        distinct_rows = {tuple(row.values()) for row in rows}
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def test_load_monitor_distinguishes_progress_from_corrections(school, result):
    def load_attempt(attempt_id: int, day: int, **overrides) -> None:
        school.complete(
            1,
            "quiz",
            "2024-02-01",
            activity_id=attempt_id,
            loaded_at=parse_timestamp(f"2024-02-{day:02}"),
            **overrides,
        )

    load_attempt(1, 1, status="started")
    load_attempt(1, 2)
    load_attempt(1, 10)
    load_attempt(1, 10)
    load_attempt(1, 11, total_items=5)
    load_attempt(1, 12, status="abandoned")
    load_attempt(2, 4)
    load_attempt(3, 5)
    # Tuple fields: day, rows, new, progressed, corrected, voided, duplicates, late.
    columns = [
        "n_rows",
        "n_new_attempts",
        "n_progressed",
        "n_corrections",
        "n_voided",
        "n_copies",
        "n_late",
    ]
    assert result("load_monitor", "day(load_day)", *columns) == {
        (1, 1, 1, 0, 0, 0, 0, 0),
        (2, 1, 0, 1, 0, 0, 0, 0),
        (4, 1, 1, 0, 0, 0, 0, 0),
        (5, 1, 1, 0, 0, 0, 0, 1),
        (10, 2, 0, 0, 0, 0, 2, 0),
        (11, 1, 0, 0, 1, 0, 0, 0),
        (12, 1, 0, 0, 0, 1, 0, 0),
    }


def test_inflation_audit_accounts_for_every_detail_row(school, result):
    school.add_sheet_row("lesson_lists", assignment_name="quiz_a", category="Test")
    inactive = school.enroll(1, access=2)
    active = school.enroll(2, access=3)
    _ = school.enroll(3)
    school.tables["activities"].append(school.complete(active, "quiz_a"))
    assert result("detail_inflation_audit") == {
        (inactive, 1, 0, 1, 0, 0, 1, 0, 2),
        (active, 2, 1, 0, 1, 2, 8, 0, 12),
    }


def test_undated_tutoring_is_neither_converted_nor_class_only(school, result):
    for student_id, purchased_at in enumerate(
        [
            None,
            parse_timestamp("2024-01-10"),
            parse_timestamp("2024-02-09"),
            parse_timestamp("2024-02-10"),
        ],
        1,
    ):
        school.enroll(student_id, "LOL-1")
        school.enroll(student_id, created_on=purchased_at)
    school.enroll(5, "LOL-1")
    assert result("class_to_tutoring_conversion") == {
        (date(2024, 1, 1), 3, 1, 2, 2, 2, 30.5, 1)
    }


def test_daily_caseload(school, result):
    for student_id, start_day, end_day in [
        (1, 1, 2),
        (1, 2, 2),
        (1, 4, 4),
        (2, 2, 3),
        (3, 9, 8),
    ]:
        period = {
            "created_on": parse_timestamp(f"2024-03-0{start_day} 23:00"),
            "expiration_date": parse_timestamp(f"2024-03-0{end_day} 01:00"),
        }
        school.enroll(student_id, access=2, **period)
    school.enroll(4, expiration_date=None)
    actual = result(
        "daily_caseload",
        "destination",
        "day(day)",
        "n_enrollments",
        "n_students",
        "n_new",
    )
    assert actual == {
        ("north", 1, 1, 1, 1),
        ("north", 2, 3, 2, 1),
        ("north", 3, 1, 1, 0),
        ("north", 4, 1, 1, 1),
    }


def test_destination_summary_counts_shared_student_once(school, result):
    school.add_sheet_row(
        "product_lists",
        family="TUT",
        product_code="TUT-1",
        active=1,
        destination="south",
    )
    shared_enrollment = school.enroll(1)
    south_enrollment = school.enroll(2, "TUT-13")
    school.score(shared_enrollment, FINAL, 180.0)
    school.complete(shared_enrollment, "video_a")
    school.score(south_enrollment, FINAL, 999.0)
    actual = result("destination_summary")
    assert len(actual) == 9
    assert actual >= {
        (0, None, None, None, 2, 2, 0.5, 180.0),
        (1, "north", None, None, 1, 1, 1.0, 180.0),
        (1, "south", None, None, 2, 2, 0.5, 180.0),
        (3, "south", "TUT-13", 2024, 1, 1, 0.0, None),
    }


def test_milestone_funnel_requires_strictly_increasing_test_times(school, result):
    for student_id, days in enumerate([(1, 2, 3, 9), (1, 1, 3, 4), (1, 3, 2, 4)], 1):
        enrollment_id = school.enroll(student_id)
        for test_name, day in zip(
            (DIAGNOSTIC, MIDPOINT_1, MIDPOINT_2, FINAL), days, strict=True
        ):
            school.score(enrollment_id, test_name, None, f"2024-02-0{day}")
    school.enroll(4, created_on=None)
    assert result("milestone_funnel") == {
        (date(2024, 1, 1), 3, 3, 2, 1, 1, 8.0),
        (None, 1, 0, 0, 0, 0, None),
    }


def test_leaderboard_breaks_ties_by_time_then_student_id(school, result):
    school.add("classes", class_id=1)
    for student_id, score, day in [
        (4, 170, 1),
        (4, 120, 9),
        (3, 170, 2),
        (2, 170, 2),
        (1, 130, 1),
        (5, 999, 1),
    ]:
        school.score(
            school.enroll(student_id, class_id=1),
            "test",
            float(score),
            f"2024-02-0{day}",
        )
    school.score(school.enroll(6, class_id=77), "test", 180.0)
    expected = {
        (1, rank, None, student_id, 170.0, 4, 160.0)
        for rank, student_id in enumerate((4, 2, 3), 1)
    }
    assert result("class_leaderboard") == expected


def test_study_between_tests_and_score_at_activity(school, result):
    enrollment_id = school.enroll(1)
    for attempt_id, (score, day) in enumerate([(150.0, 1), (160.0, 5), (155.0, 5)], 1):
        school.score(
            enrollment_id, "test", score, f"2024-02-0{day}", activity_id=attempt_id
        )
    for attempt_id, (day, activity_type, n_answered) in enumerate(
        [(1, "lesson", 9), (2, "lesson", 4), (3, None, -2), (6, None, 1)], 4
    ):
        school.complete(
            enrollment_id,
            "a",
            f"2024-02-0{day}",
            activity_id=attempt_id,
            activity_type=activity_type,
        )[ANSWERED] = n_answered
    actual = result(
        "study_between_tests",
        "activity_id",
        "score_change",
        "n_completions",
        "n_lessons",
        "items_answered",
    )
    assert actual == {(2, 10.0, 2, 1, 4), (3, -5.0, 0, 0, 0)}
    prior_scores = dict(result("score_at_activity", "activity_id", "prior_score"))
    assert prior_scores == {1: None, 2: 150, 3: 150, 4: None, 5: 150, 6: 150, 7: 155}


def test_routing_gaps(school, result):
    school.add("products", product_id=9, product_code="TUT-9")
    school.add_sheet_row(
        "product_lists", family="TUT", product_code="TUT-9", active=1, destination=" "
    )
    for student_id, product_code in [
        (1, "TUT-1"),
        (1, "TUT-13"),
        (2, "TUT-1"),
        (2, "TUT-2"),
        (3, "TUT-9"),
    ]:
        school.enroll(student_id, product_code)
    school.enroll(4, created_on=None)
    assert result("routing_gaps") == {
        (1, "south", "detail_only", "TUT-1"),
        (3, None, "unrouted", "TUT-9"),
        (4, "north", "detail_only", None),
    }


def test_control_sheet_audit(school, result):
    rows = [
        ("TUT", " ", 1),
        ("LoL", "TUT-2", 1),
        ("LoL", "LOL-1", 1),
        ("TUT", "x", 1),
        ("LoL", "TUT-1", 0),
    ]
    for family, code, active in rows:
        school.add_sheet_row(
            "product_lists", family=family, product_code=code, active=active
        )
    school.add_sheet_row("lesson_lists", assignment_name="video_a", category="")
    school.complete(None, "video_a", status="started")
    assert result("control_sheet_audit", "left(sheet, 1)", "row_no", "issue") == {
        *[
            ("p", 3, "both_families"),
            ("p", 5, "blank_code"),
            ("p", 6, "both_families"),
            ("p", 7, "repeated_row"),
        ],
        *[("p", 8, "unknown_code"), ("p", 8, "no_destination")],
        *[("l", 2, "never_seen"), ("l", 3, "no_category"), ("l", 3, "repeated_name")],
    }


def test_exclusion_audit_reports_first_failing_rule(school, result):
    late_start = {"start_date": parse_timestamp("2024-12-31 00:00:01")}
    staff_email = "trash.example@staff.example"
    expected = {
        (school.enroll(1, access=0, status="Drop"), "no_access", 0),
        (school.enroll(2, email=staff_email, **late_start), "window", 1),
        (school.enroll(3, email=staff_email, status=None), "email", 1),
        (frozen_id := school.enroll(4, status="Freeze"), "status", 1),
        (excluded_id := school.enroll("pending"), "billing", 1),
        (school.enroll("pending"), "no_student_id", 1),
        (school.enroll(4, "LOL-1"), "lol_only", 1),
        (
            school.enroll(5, access=2, start_date=parse_timestamp("2024-12-31")),
            "in_cohort",
            2,
        ),
        (school.enroll(6, **late_start), "product", 1),
    }
    school.tables["enrollments"][-1]["product_id"] = None
    school.tables["billing_transactions"] += [
        {"enrollment_id": id_, "code": "476"} for id_ in (frozen_id, excluded_id)
    ]
    assert result("enrollment_exclusion_audit") == expected


def test_ranks_retakes_and_trajectories(school, result):
    for student_id, scores in enumerate(
        [(150, 140, 160, 160), (150, 145), (170,), (120,)], 1
    ):
        enrollment_id = school.enroll(student_id)
        for day, score in enumerate(scores, 1):
            school.score(enrollment_id, "test", float(score), f"2024-02-0{day}")
    ranks = result("score_percentile_rank", "student_id", "score_rank", "percentile")
    assert ranks == {(1, 2, 50), (2, 2, 50), (3, 1, 87.5), (4, 4, 12.5)}
    assert result("retake_effect") == {("test", 4, 147.5, 2, 1, 2.5, 10)}
    columns = (
        "student_id",
        "test_no",
        "score_change",
        "round(recent_mean, 1)",
        "best_so_far",
        "is_personal_best",
    )
    assert {row[1:] for row in result("score_trajectory", *columns) if row[0] == 1} == {
        (1, None, 150, 150, True),
        (2, -10, 145, 150, False),
        (3, 20, 150, 160, True),
        (4, 0, 153.3, 160, False),
    }


def test_inactive_students_and_missing_core_lessons(school, result):
    for student_id, last_active in enumerate(
        ["2025-04-17 23:59", "2025-04-18", "2025-05-01"], 1
    ):
        school.complete(
            school.enroll(student_id, expiration_date=parse_timestamp("2025-05-01")),
            "video_a",
            last_active,
        )
    school.enroll(4, expiration_date=parse_timestamp("2025-04-30 23:59"))
    assert result("inactive_students", "student_id", "idle_days") == {(1, 14), (3, 477)}
    missing_lessons = result(
        "missing_core_lessons", "student_id", "lesson_name", "todo_no"
    )
    assert missing_lessons == {
        (4, "video_a", 1),
        *[(student_id, "quiz_a", 1) for student_id in (1, 2, 3, 4)],
    }


def test_weekly_engagement_retention_streaks_and_transitions(school, result):
    enrollment_id = school.enroll(1)
    _ = school.enroll(2)
    for name, day in [("a", "09"), ("a", "10"), ("b", "14"), ("a", "23"), ("b", "24")]:
        school.complete(enrollment_id, name, f"2024-01-{day}")
    weeks = result(
        "weekly_engagement",
        "day(week_start)",
        "n_completions",
        "weekly_change",
        "running_completions",
    )
    assert weeks == {(8, 3, None, 3), (15, 0, -3, 3), (22, 2, 2, 5)}
    assert result("intake_retention", "week_no", "retention") == {
        (week, 0.5 * (week < 3)) for week in range(26)
    }
    assert result("study_streaks") == {(enrollment_id, 5, 3, 2, date(2024, 1, 9), 8)}
    transitions = result(
        "activity_transitions",
        "from_name",
        "to_name",
        "n_transitions",
        "round(share, 2)",
    )
    assert transitions == {("a", "a", 1, 0.33), ("a", "b", 2, 0.67), ("b", "a", 1, 1)}


def test_activity_difficulty(school, result):
    attempts = [
        ("completed", 10, 5, 100),
        ("completed", 30, 25, 600),
        ("completed", 5, 6, 9),
        (None, 1, 1, 1),
    ]
    for status, answered, correct, seconds in attempts:
        counters = {
            ANSWERED: answered,
            CORRECT: correct,
            "total_scored_items_time_elapsed": seconds,
        }
        school.complete(1, "a", status=status, **counters)
    assert result("activity_difficulty") == {("a", 4, 0.75, 2, 0.75, 15)}


def test_score_store_reconciliation_and_referential_integrity(school, result):
    attempts = [
        ([150, 151], [151]),
        ([150, 150], []),
        ([], [150]),
        ([150], [150]),
        ([150], [9]),
    ]
    for attempt_id, store_scores in enumerate(attempts):
        for store, scores in zip(
            ("legacy_scores", "current_scores"), store_scores, strict=True
        ):
            for score in scores:
                school.add(
                    store,
                    activity_id=attempt_id,
                    history_db_id=21,
                    score_name="scaledScore",
                    score_value=score,
                )
    school.add(
        "legacy_scores", activity_id=7, score_name="scaledScore", score_value=150
    )
    school.complete(None, " Quiz_A", activity_id=0)
    verdicts = ["ambiguous", "legacy_only", "current_only", "agree", "differ"]
    assert result("score_store_reconciliation", "activity_id", "verdict") == set(
        enumerate(verdicts)
    )
    assert result("warehouse_link_audit") >= {
        ("legacy_attempt", 7, 1, 4, 3),
        ("activity_enrollment", 1, 1, 0, 0),
    }
    assert result("unmapped_activities") == {
        (" Quiz_A", 1, 0, parse_timestamp("2024-02-01"), "quiz_a")
    }


def test_queries_use_milestones_from_rules_config(school, result, tmp_path):
    milestones = [
        f'{{prefix = "{name}", heading = "{name}", activity_name = "{name}"}}'
        for name in ("pre", "post")
    ]
    (tmp_path / "rules.toml").write_text(f"milestones = [{', '.join(milestones)}]")
    enrollment_id = school.enroll(1)
    school.score(enrollment_id, "pre", 160.0)
    school.score(enrollment_id, "post", 155.0, "2025-02-01")
    assert result("report_changes") == {(1, "post_score_value", None, 155)}
    assert result("score_gain_by_product") == {("TUT-1", 1, 1, -5, -5, None, None)}
    assert result("destination_summary", "level", "n_with_final") == {
        (level, 1) for level in range(4)
    }

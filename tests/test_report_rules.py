"""Tests for report rules against hand-computed results, using a small dataset with one student per case."""

from __future__ import annotations

import pytest

from studypulse import Cohort, Inputs, ReportLayout, Rules, build_report
from studypulse.plans.enrollments import select_eligible
from studypulse.plans.report import activity_report, flat_report, student_report
from studypulse.quality.what_if import (
    PROPOSED_RULE_CHANGES,
    cleanup_impact,
    rule_change_impact,
)
from tests.compare import assert_same_rows, run_sql_definition, to_records
from tests.school import (
    DIAGNOSTIC,
    FINAL,
    MIDPOINT_2,
    SchoolBuilder,
    parse_timestamp,
    make_edge_case_school,
)

(
    IDLE,
    CLASS_ONLY,
    ONE_TEST_DOMAIN,
    BOTH_TEST_DOMAINS,
    NO_ADDRESS,
    BARRED,
    ALSO_DROPPED,
    LAST_MIDNIGHT,
    LAST_MORNING,
    TWO_GRANTS,
    IN_CLASS,
    RETAKER,
    EARLY_BIRD,
    EARLY_AND_AGAIN,
    NEAR_MISSES,
    TIED,
    TWO_DESTINATIONS,
    UNSCORED,
    UNDATED,
) = range(1, 20)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    school = SchoolBuilder.with_sheet()
    school.add_sheet_row(
        "lesson_lists", assignment_name="never_taken", category="Essay club"
    )
    school.add_sheet_row("lesson_lists", assignment_name="quiz_a", category="Video")

    school.enroll(IDLE)
    school.enroll("pending")
    school.complete(school.enroll(CLASS_ONLY, "LOL-1"), "video_a")
    school.enroll(ONE_TEST_DOMAIN, email="pat@staff.example")
    school.enroll(BOTH_TEST_DOMAINS, email="trash.example@staff.example")
    school.enroll(NO_ADDRESS, email=None)
    school.add("billing_transactions", enrollment_id=school.enroll(BARRED), code="476")
    school.enroll(ALSO_DROPPED)
    school.score(school.enroll(ALSO_DROPPED, status="Drop"), FINAL, 170.0)
    school.enroll(LAST_MIDNIGHT, start_date=parse_timestamp("2024-12-31"))
    school.enroll(LAST_MORNING, start_date=parse_timestamp("2024-12-31 09:00"))
    school.complete(school.enroll(TWO_GRANTS, access=2), "quiz_a")

    class_enrollment = school.enroll(IN_CLASS, "LOL-1")
    school.enroll(f" 00{IN_CLASS} ")
    for day in ("2024-02-01", "2024-03-01"):
        school.complete(class_enrollment, "live_a", day)

    retake_enrollment = school.enroll(RETAKER)
    school.score(retake_enrollment, DIAGNOSTIC, 175.0, "2024-03-01")
    school.score(retake_enrollment, DIAGNOSTIC, 150.0, "2024-02-01")

    school.complete(school.enroll(EARLY_BIRD), "video_a", "2024-01-05")
    rewatch_enrollment = school.enroll(EARLY_AND_AGAIN)
    for day in ("2024-01-05", "2024-01-15"):
        school.complete(rewatch_enrollment, "video_a", day)

    name_variants_enrollment = school.enroll(NEAR_MISSES)
    for score, name in enumerate(
        [DIAGNOSTIC, DIAGNOSTIC.upper(), "lsac24pt93", DIAGNOSTIC + "0"], start=141
    ):
        school.score(name_variants_enrollment, name, float(score))
    tied_enrollment = school.enroll(TIED)
    school.score(tied_enrollment, DIAGNOSTIC, 160.0, "2024-02-01")
    school.score(
        tied_enrollment,
        MIDPOINT_2,
        160.0,
        "2024-03-01",
        date_created=parse_timestamp("2024-01-20"),
    )

    school.complete(
        school.enroll(
            TWO_DESTINATIONS, "TUT-13", created_on=parse_timestamp("2024-06-01")
        ),
        "video_a",
    )
    school.enroll(TWO_DESTINATIONS, "TUT-1")
    school.enroll(TWO_DESTINATIONS, "TUT-2")
    school.score(school.enroll(UNSCORED), DIAGNOSTIC, None)
    school.enroll(UNDATED, created_on=None)
    return school.write(tmp_path_factory.mktemp("cases"))


@pytest.fixture(scope="module")
def cohort(spark, folder) -> Cohort:
    return Cohort.open(spark, folder)


@pytest.fixture(scope="module")
def report(cohort) -> dict[int, dict]:
    return {row["student_id"]: row for row in to_records(build_report(cohort))}


@pytest.mark.parametrize(
    ("student", "expected"),
    [
        pytest.param(
            IDLE,
            {"class_codes": [], "video_count": None, "n_videos": None},
            id="nothing-gives-null",
        ),
        pytest.param(
            ALSO_DROPPED,
            {"n_enrollments": 1, "max_score_value": 170},
            id="dropped-scores-count",
        ),
        pytest.param(
            TWO_GRANTS,
            {"quiz_count": 1, "video_count": None},
            id="repeats-count-once-in-first-category",
        ),
        pytest.param(
            IN_CLASS,
            {"lol_class_date": parse_timestamp("2024-02-01")},
            id="class-date-is-the-first",
        ),
        pytest.param(
            IN_CLASS,
            {"product_codes": ["TUT-1", "LOL-1"]},
            id="tutoring-is-listed-first",
        ),
        pytest.param(
            RETAKER,
            {"max_score_value": 150, "three_digit_pt_count": 1},
            id="retakes-do-not-count",
        ),
        pytest.param(
            EARLY_BIRD,
            {"video_count": None, "n_videos": 1},
            id="only-categories-ask-for-a-date",
        ),
        pytest.param(
            EARLY_AND_AGAIN,
            {"video_count": 1, "n_videos": 1},
            id="early-completion-hides-nothing",
        ),
        pytest.param(
            NEAR_MISSES,
            {"three_digit_pt_count": 3, "diagnostics_score_value": 141},
            id="test-names",
        ),
        pytest.param(
            TIED, {"max_activity_name": MIDPOINT_2}, id="tie-goes-to-smallest-name"
        ),
        pytest.param(
            TIED, {"first_activity_name": MIDPOINT_2}, id="first-means-opened-first"
        ),
        pytest.param(
            UNSCORED,
            {"first_activity_name": DIAGNOSTIC, "max_activity_name": None},
            id="null-score",
        ),
        pytest.param(
            TWO_DESTINATIONS,
            {"tut_product_codes": ["TUT-1"], "n_products": 3},
            id="earliest-is-primary",
        ),
        pytest.param(
            UNDATED,
            {"tut_product_codes": None, "n_enrollments": 1},
            id="undated-is-not-primary",
        ),
    ],
)
def test_report_row(report, student, expected):
    assert {name: report[student][name] for name in expected} == expected


def test_rules_are_configurable(spark, folder):
    rules = Rules.from_toml(f"""
        drop_any_test_domain = true
        report_latest_class_date = true
        excluded_statuses = []
        milestones = [{{prefix = "mock", heading = "Mock", activity_name = "{FINAL}"}}]
        """)
    rows = to_records(build_report(Cohort.select(Inputs.open(spark, folder, rules))))
    report = {row["student_id"]: row for row in rows}
    assert ONE_TEST_DOMAIN not in report
    assert report[IN_CLASS]["lol_class_date"] == parse_timestamp("2024-03-01")
    assert (
        report[ALSO_DROPPED]["n_enrollments"],
        report[ALSO_DROPPED]["mock_score_value"],
    ) == (2, 170)


def test_rule_change_impact(spark, folder):
    changes = PROPOSED_RULE_CHANGES | {"barring_code": "999"}
    expected = [
        {"student_id": ONE_TEST_DOMAIN, "effect": "removed", "changed_columns": None},
        {"student_id": BARRED, "effect": "added", "changed_columns": None},
        {
            "student_id": IN_CLASS,
            "effect": "changed",
            "changed_columns": ["lol_class_date"],
        },
    ]
    assert_same_rows(rule_change_impact(spark, folder, changes), expected)


def test_cleanup_impact_of_voided_attempts_and_placeholder_scores(
    spark, school, tmp_path
):
    valid, voided, placeholder = (school.enroll(student_id) for student_id in (1, 2, 3))
    school.add("activities", **school.complete(valid, "video_a"))
    attempt = school.complete(voided, "video_a")
    school.complete(
        voided,
        "video_a",
        "2024-02-02",
        activity_id=attempt["activity_id"],
        status="abandoned",
    )
    school.score(placeholder, "mock_a", 150.0)
    school.score(placeholder, "mock_b", 999.0)
    expected = [
        {"student_id": 2, "changed_columns": ["video_count", "n_videos"]},
        {"student_id": 3, "changed_columns": ["max_activity_name", "max_score_value"]},
    ]
    assert_same_rows(cleanup_impact(spark, school.write(tmp_path)), expected)


def test_barring_code_with_null_enrollment_excludes_all_unless_disabled(
    spark, school, tmp_path
):
    school.enroll(1)
    school.add("billing_transactions", enrollment_id=None, code="476")
    data_dir = school.write(tmp_path)
    assert select_eligible(Inputs.open(spark, data_dir)).count() == 0
    (tmp_path / "rules.toml").write_text("unattributed_bar_blocks_all = false")
    assert select_eligible(Inputs.open(spark, data_dir)).count() == 1


def test_keeps_tutoring_students_when_no_class_product_is_active(
    spark, school, tmp_path
):
    school.enroll(1)
    school.enroll(1, "LOL-1")
    school.tables["product_lists"][-1]["active"] = 0
    (profile,) = to_records(Cohort.open(spark, school.write(tmp_path)).profiles())
    assert profile["product_codes"] == ["TUT-1"]


def test_count_columns_default_to_lookup_categories(spark, folder):
    count_columns = ["video_count", "quiz_count", "essay_club_count"]
    assert activity_report(spark, folder, categories=None).columns[12:] == count_columns
    flat_df = flat_report(spark, folder)
    assert (flat_df.columns[12:15], len(flat_df.columns)) == (
        count_columns,
        61 + len(count_columns),
    )
    student_ids = [row["student_id"] for row in to_records(flat_df)]
    assert student_ids == sorted(student_ids, reverse=True)


def test_colliding_category_names_get_unique_columns():
    layout = ReportLayout(["Video", "video ", "Three digit PT", "学", "Video"])
    assert list(layout.count_columns.values()) == [
        "video_count",
        "video_count_2",
        "three_digit_pt_count_2",
        "category_count",
    ]
    assert len({heading.lower() for heading in layout.headings.values()}) == len(
        layout.cells
    )


def test_report_ignores_duplicates_and_input_order_and_is_stored_flat(
    spark, awkward_dir, tmp_path
):
    school = make_edge_case_school()
    for table in (
        "course_access",
        "activities",
        "legacy_scores",
        "current_scores",
        "billing_transactions",
    ):
        school.tables[table] = school.tables[table][::-1] * 2
    output_path = str(tmp_path / "report")
    spark.range(3).write.parquet(output_path)

    rows = to_records(student_report(spark, school.write(tmp_path), str(tmp_path)))
    assert_same_rows(rows, run_sql_definition(awkward_dir, "student_report"))
    assert [row["student_id"] for row in rows] == sorted(
        (row["student_id"] for row in rows), reverse=True
    )
    stored_df = spark.read.option("mergeSchema", "true").parquet(output_path)
    assert (stored_df.count(), len(stored_df.columns)) == (len(rows), 67)

"""Audit why students are missing from the report or wrongly included in it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed
from studypulse.functions.text import ascii_lower
from studypulse.operators.skew import with_group_totals
from studypulse.plans.cohort import Cohort
from studypulse.plans.enrollments import build_eligibility_flags, is_test_email
from studypulse.plans.routing import route
from studypulse.sources.inputs import Inputs
from studypulse.storage.folders import materialize

# Conditions an enrollment must meet, in priority order. Only the first failure is reported.
_ELIGIBILITY_CHECKS = {
    "no_access": "n_access > 0",
    "product": "is_tutoring OR is_class_based",
    "window": "window_ok",
    "email": "email_ok",
    "status": "status_ok",
    "billing": "billing_ok",
    "no_student_id": "student_id IS NOT NULL",
}


def explain_exclusions(inputs: Inputs) -> DataFrame:
    """Return every enrollment with ``outcome`` set to the first rule it fails, or ``in_cohort``."""
    access_counts = (
        inputs.warehouse["course_access"]
        .groupBy("enrollment_id")
        .agg(F.count("*").alias("n_access"))
    )
    flags = (
        build_eligibility_flags(inputs)
        .join(access_counts, "enrollment_id", "left")
        .fillna({"n_access": 0})
    )
    failures = [
        F.when(~F.expr(check).eqNullSafe(True), outcome)
        for outcome, check in _ELIGIBILITY_CHECKS.items()
    ]
    first_failure = F.coalesce(*failures).alias("outcome")
    checked = materialize(
        flags.select(
            "enrollment_id", first_failure, "n_access", "student_id", "is_tutoring"
        )
    )

    eligible = with_group_totals(
        checked.filter("outcome IS NULL"),
        ["student_id"],
        ["enrollment_id"],
        tutored=(F.max, "is_tutoring"),
    )
    classified = eligible.withColumn(
        "outcome", F.when(F.col("tutored"), "in_cohort").otherwise("lol_only")
    )
    outcomes = checked.dropna(subset=["outcome"]).unionByName(
        classified.drop("tutored")
    )
    return outcomes.select("enrollment_id", "outcome", "n_access")


def find_routing_gaps(cohort: Cohort) -> DataFrame:
    """Find students who are unrouted, or whose detail is routed to a destination without their report row."""
    sheet = cohort.inputs.sheet
    primary_codes = cohort.profiles().select(
        "student_id", F.col("tut_product_codes")[0].alias("primary_code")
    )
    students = cohort.tutoring_lists().join(primary_codes, "student_id")
    has_primary_code = F.array_contains(
        "product_codes", F.col("primary_code")
    ).eqNullSafe(True)
    detail_only = (
        route(students, sheet)
        .join(sheet.for_join(sheet.destinations()), "destination")
        .filter(~has_primary_code)
        .select(
            "student_id",
            "destination",
            F.lit("detail_only").alias("gap"),
            "primary_code",
        )
    )
    routed_codes = (
        sheet.destinations().agg(F.flatten(F.collect_list("product_codes"))).scalar()
    )
    unrouted = students.filter(~F.arrays_overlap("tut_product_codes", routed_codes))
    return detail_only.unionByName(
        unrouted.select("student_id", F.lit("unrouted").alias("gap"), "primary_code"),
        allowMissingColumns=True,
    )


def find_staff_accounts(cohort: Cohort) -> DataFrame:
    """Find cohort students with a test email or a flagged activity, and count the cohort rows they add."""
    by_enrollment = cohort.warehouse["activities"].groupBy("enrollment_id")
    activity_stats = by_enrollment.agg(
        F.bool_or("potential_test_user").alias("flagged"),
        F.count_if(is_completed()).alias("n_completed"),
    )
    strict_rules = replace(cohort.inputs.rules, drop_any_test_domain=True)
    return (
        cohort.memberships()
        .groupBy("enrollment_id", "student_id", "email")
        .agg(F.count("*").alias("n_copies"))
        .join(activity_stats, "enrollment_id", "left")
        .groupBy("student_id")
        .agg(
            F.bool_or(is_test_email(ascii_lower("email"), strict_rules)).alias(
                "by_email"
            ),
            F.bool_or(F.col("flagged").eqNullSafe(True)).alias("by_flag"),
            F.sum(F.col("n_copies") * F.greatest("n_completed", F.lit(1))).alias(
                "n_cohort_rows"
            ),
        )
        .filter("by_email OR by_flag")
    )


def enrollment_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain exclusions from the report by listing the first eligibility rule each enrollment fails."""
    return explain_exclusions(Inputs.open(spark, data_dir))


def routing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students who are unrouted, or whose activities are routed to a destination without their report row."""
    return find_routing_gaps(Cohort.open(spark, data_dir))


def staff_accounts_in_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List test accounts that remain in the report because of its permissive email filter."""
    return find_staff_accounts(Cohort.open(spark, data_dir))

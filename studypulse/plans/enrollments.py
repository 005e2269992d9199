"""Enrollment eligibility rules.

An enrollment is *scorable* (its scores are reported) if it has course access, a listed product, a
start date within the window and a usable email address. It is *eligible* (its activities are reported
too) if it is also not dropped, frozen or blocked by billing.

Each rule is a boolean column, so that the report and the exclusion audit share one definition.
Filtering on the columns lets Catalyst push the predicates down to the scans.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import timestamp_ntz_literal
from studypulse.functions.text import parse_student_id
from studypulse.operators.skew import HotKeys, find_hot_keys_unless_tiny, salted_join
from studypulse.rules import CLASS_BASED, TUTORING, Rules
from studypulse.sources.inputs import Inputs

SCORABLE_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "enrollment_id",
    "student_id",
    "enroll_start_date",
    "enroll_exp_date",
    "product_code",
)
ELIGIBLE_COLUMNS = (*SCORABLE_COLUMNS, "class_code", "class_start_date")

IN_SCOPE = "(is_tutoring OR is_class_based) AND window_ok AND email_ok"
IN_GOOD_STANDING = "status_ok AND billing_ok"


def is_test_email(email: Column, rules: Rules) -> Column:
    """Return whether the test-domain rule excludes this email, or null for a null email."""
    domain_matches = [email.contains(domain) for domain in rules.test_domains]
    return reduce(
        operator.or_ if rules.drop_any_test_domain else operator.and_,
        domain_matches or [F.lit(False)],
    )


def with_scope_flags(enrollments: DataFrame, inputs: Inputs) -> DataFrame:
    """Join products and persons, and add the flag columns used by ``IN_SCOPE``.

    The window is checked against the course start date, but the reported start is the purchase time.
    Products have no broadcast hint: Spark broadcasts them automatically while they are small enough.
    Beyond that, both sides of the join come straight from a shuffle, so AQE can split skewed partitions.
    The join to persons is salted for null and hot ``person_id`` keys.
    """
    window = inputs.sheet.window
    product_code = F.col("product_code")
    email = F.col("email")
    with_product = enrollments.join(inputs.warehouse["products"], "product_id", "left")
    hot_persons = find_hot_keys_unless_tiny(
        inputs.warehouse["enrollments"], "person_id"
    )
    return (
        salted_join(
            with_product,
            inputs.warehouse["persons"],
            hot_persons,
            ["enrollment_id"],
            "left",
        )
        .withColumnsRenamed(
            {"created_on": "enroll_start_date", "expiration_date": "enroll_exp_date"}
        )
        .withColumns(
            {
                "student_id": parse_student_id("student_id"),
                "is_tutoring": product_code.isin(inputs.sheet.active_codes(TUTORING)),
                "is_class_based": product_code.isin(
                    inputs.sheet.active_codes(CLASS_BASED)
                ),
                "window_ok": F.col("start_date").between(
                    timestamp_ntz_literal(window.start),
                    timestamp_ntz_literal(window.end),
                ),
                "email_ok": email.isNotNull() & ~is_test_email(email, inputs.rules),
            }
        )
    )


def with_standing_flags(enrollments: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the flag columns used by ``IN_GOOD_STANDING``.

    The billing rule has SQL ``NOT IN`` semantics. Spark would run that by broadcasting every blocked id,
    so it is written as a regular join plus a check for a blocking transaction with a null id.
    """
    rules = inputs.rules
    blocking_transactions = inputs.warehouse["billing_transactions"].filter(
        F.col("code") == rules.barring_code
    )
    blocked_ids = (
        blocking_transactions.select("enrollment_id")
        .distinct()
        .withColumn("_barred", F.lit(True))
    )
    billing_ok = F.isnull("_barred")
    if rules.unattributed_bar_blocks_all:
        billing_ok &= ~blocking_transactions.filter(F.isnull("enrollment_id")).exists()
    status_ok = F.col("status").isNotNull() & ~F.col("status").isin(
        *rules.excluded_statuses
    )
    joined = enrollments.join(blocked_ids, "enrollment_id", "left")
    return joined.withColumns({"status_ok": status_ok, "billing_ok": billing_ok}).drop(
        "_barred"
    )


def build_eligibility_flags(inputs: Inputs) -> DataFrame:
    """Return all enrollments with flag columns for every rule except course access."""
    return with_scope_flags(
        with_standing_flags(inputs.warehouse["enrollments"], inputs), inputs
    )


def with_class(enrollments: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the class code and start date. Most enrollments have no class, so null join keys are salted."""
    return salted_join(
        enrollments,
        inputs.warehouse["classes"],
        HotKeys("class_id"),
        ["enrollment_id"],
        "left",
    )


def once_per_access(enrollments: DataFrame, inputs: Inputs) -> DataFrame:
    """Return one row per enrollment and access grant, as in the extracts. Enrollments without one are dropped."""
    return enrollments.join(inputs.warehouse["course_access"], "enrollment_id")


def having_access(enrollments: DataFrame, inputs: Inputs) -> DataFrame:
    """Filter to enrollments with at least one access grant, without duplicating rows."""
    return enrollments.join(
        inputs.warehouse["course_access"].distinct(), "enrollment_id", "left_semi"
    )


def select_scorable(inputs: Inputs, repeats: bool = True) -> DataFrame:
    """Return scorable enrollments, one row per access grant, or per enrollment if ``repeats`` is false."""
    join_access = once_per_access if repeats else having_access
    return with_scope_flags(
        join_access(inputs.warehouse["enrollments"], inputs), inputs
    ).filter(IN_SCOPE)


def select_with_standing(inputs: Inputs, repeats: bool = True) -> DataFrame:
    """Return scorable enrollments with their class and an ``eligible`` flag."""
    join_access = once_per_access if repeats else having_access
    flagged = with_standing_flags(
        join_access(inputs.warehouse["enrollments"], inputs), inputs
    )
    scorable = with_scope_flags(flagged, inputs).filter(IN_SCOPE)
    return with_class(scorable, inputs).withColumn("eligible", F.expr(IN_GOOD_STANDING))


def select_eligible(inputs: Inputs, repeats: bool = True) -> DataFrame:
    """Return eligible enrollments with their class."""
    return select_with_standing(inputs, repeats).filter("eligible")


def scorable_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose scores are reported, one row per access grant."""
    return select_scorable(Inputs.open(spark, data_dir)).select(*SCORABLE_COLUMNS)


def eligible_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments whose activities are reported, with their class, one row per access grant."""
    return select_eligible(Inputs.open(spark, data_dir)).select(*ELIGIBLE_COLUMNS)

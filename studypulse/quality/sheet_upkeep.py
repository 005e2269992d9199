"""Audits for control sheet maintainers: invalid entries and unmapped activities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed
from studypulse.functions.text import is_not_blank, normalise_key
from studypulse.rules import CLASS_BASED, TUTORING
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY


def audit_product_lists(sheet: ControlSheet, products: DataFrame) -> DataFrame:
    """Validate the active product list entries and return one row per issue."""
    active = _with_seen_flag(
        sheet, sheet["product_lists"].filter("active = 1"), products, "product_code"
    )
    family = F.col("family")
    has_code = is_not_blank("product_code")
    families = F.collect_set("family").over(Window.partitionBy("product_code"))
    first_row_no = F.min("row_no").over(
        Window.partitionBy("product_code", "family", "destination")
    )
    checks = {
        "blank_code": ~has_code,
        "unknown_code": has_code & F.isnull("seen"),
        "both_families": has_code
        & F.array_contains(families, TUTORING)
        & F.array_contains(families, CLASS_BASED),
        "no_destination": has_code
        & (family == TUTORING)
        & ~is_not_blank("destination"),
        "repeated_row": has_code & (first_row_no < F.col("row_no")),
    }
    return _list_issues(active, "product_lists", checks)


def audit_lookup(sheet: ControlSheet, activities: DataFrame) -> DataFrame:
    """Validate the lookup entries that have an activity name and return one row per issue."""
    activity_names = activities.select(F.col("activity_name").alias("assignment_name"))
    checks = {
        "no_category": F.isnull("category"),
        "repeated_name": F.min("row_no").over(Window.partitionBy("assignment_name"))
        < F.col("row_no"),
        "never_seen": F.isnull("seen"),
    }
    return _list_issues(
        _with_seen_flag(sheet, sheet.lookup(), activity_names, "assignment_name"),
        "lesson_lists",
        checks,
    )


def _with_seen_flag(
    sheet: ControlSheet, sheet_df: DataFrame, source_df: DataFrame, join_key: str
) -> DataFrame:
    """Flag sheet rows whose key exists in a large table. A semi join filters the scan to the sheet's keys."""
    matched_keys = (
        source_df.join(sheet.for_join(sheet_df), join_key, "left_semi")
        .select(join_key)
        .distinct()
    )
    return sheet_df.join(matched_keys.withColumn("seen", F.lit(True)), join_key, "left")


def _list_issues(
    df: DataFrame, sheet_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    flagged = df.withColumn(
        "issues",
        F.array(*[F.when(condition, issue) for issue, condition in checks.items()]),
    )
    return flagged.select(
        F.lit(sheet_name).alias("sheet"), "row_no", F.explode("issues").alias("issue")
    ).dropna()


def find_unmapped_activities(activities: DataFrame, sheet: ControlSheet) -> DataFrame:
    """Find completed activity names missing from the lookup; ``near_match`` differs only in case or spaces."""
    lookup = sheet.lookup()
    unmapped = (
        activities.filter(is_completed() & is_not_blank("activity_name"))
        .join(
            sheet.for_join(lookup),
            F.col("activity_name") == F.col("assignment_name"),
            "left_anti",
        )
        .groupBy("activity_name")
        .agg(
            F.count_distinct(*ATTEMPT_KEY).alias("n_attempts"),
            F.count_distinct("enrollment_id").alias("n_enrollments"),
            F.max("date_completed").alias("last_completed"),
        )
    )
    by_normalised_name = lookup.groupBy(
        normalise_key("assignment_name").alias("spelling")
    )
    near_matches = sheet.for_join(
        by_normalised_name.agg(
            F.min_by("assignment_name", "row_no").alias("near_match")
        )
    )
    return unmapped.join(
        near_matches, normalise_key("activity_name") == F.col("spelling"), "left"
    ).drop("spelling")


def control_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List control sheet errors that would silently drop or duplicate report rows."""
    inputs = Inputs.open(spark, data_dir)
    product_issues = audit_product_lists(inputs.sheet, inputs.warehouse["products"])
    return product_issues.unionByName(
        audit_lookup(inputs.sheet, inputs.warehouse["activities"])
    )


def unmapped_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed activities that map to no category, with the likely intended lookup entry."""
    inputs = Inputs.open(spark, data_dir)
    return find_unmapped_activities(inputs.warehouse["activities"], inputs.sheet)

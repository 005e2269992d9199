"""Impact analysis: preview how a rule change or data cleanup would affect the report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import is_valid_score
from studypulse.operators.ranking import last_per_group
from studypulse.operators.sieve import BloomFilter, find_duplicate_keys
from studypulse.plans.cohort import Cohort
from studypulse.plans.report import build_report
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse

# Overrides that make the three counterintuitive rules behave as their names suggest.
PROPOSED_RULE_CHANGES = {
    "drop_any_test_domain": True,
    "unattributed_bar_blocks_all": False,
    "report_latest_class_date": True,
}


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return students ``added``, ``removed`` or ``changed`` between two flat reports, with the changed columns."""
    common = [name for name in old.columns if name in new.columns]
    old_rows, new_rows = (
        report.select("student_id", F.struct(*common).alias(side))
        for report, side in ((old, "old"), (new, "new"))
    )
    diff_cols = F.array_compact(
        F.array(
            *[
                F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
                for name in common
            ]
        )
    )
    effect = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old_rows.join(new_rows, "student_id", "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "student_id",
            effect.alias("effect"),
            F.when(effect == "changed", diff_cols).alias("changed_columns"),
        )
    )


def clean_warehouse(warehouse: Warehouse) -> Warehouse:
    """Deduplicate activities to each attempt's latest state and drop sentinel scores such as 999.

    A Bloom filter lets attempts that were loaded only once skip the deduplication shuffle.
    """
    activities = warehouse["activities"]
    candidates, unique_rows = (
        BloomFilter.of(find_duplicate_keys(activities, ATTEMPT_KEY))
        .stored()
        .split(activities)
    )
    return warehouse.replacing(
        activities=unique_rows.unionByName(
            last_per_group(candidates, ATTEMPT_KEY, F.col("loaded_at"))
        ),
        legacy_scores=warehouse["legacy_scores"].filter(is_valid_score("score_value")),
        current_scores=warehouse["current_scores"].filter(
            is_valid_score("score_value")
        ),
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    changes: Mapping[str, object] = PROPOSED_RULE_CHANGES,
) -> DataFrame:
    """List students whose report row would be added, removed or changed by the given rule overrides."""
    baseline = Inputs.open(spark, data_dir)
    proposed = replace(baseline, rules=replace(baseline.rules, **changes))
    return diff_reports(
        build_report(Cohort.select(baseline)), build_report(Cohort.select(proposed))
    )


def cleanup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students whose report metrics depend on superseded activity rows or out-of-range scores."""
    cohort = Cohort.open(spark, data_dir)
    cleaned = cohort.reading(clean_warehouse(cohort.warehouse))
    old, new = (
        build_report(variant.reading(variant.stored_work()))
        for variant in (cohort, cleaned)
    )
    return diff_reports(old, new).drop("effect")

"""Referential integrity and reconciliation checks across warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.operators.stacking import union_all
from studypulse.rules import SCALED_SCORE
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse

# Relationship name -> (child table, parent table, key columns).
FOREIGN_KEYS = {
    "enrollment_person": ("enrollments", "persons", ["person_id"]),
    "enrollment_product": ("enrollments", "products", ["product_id"]),
    "enrollment_class": ("enrollments", "classes", ["class_id"]),
    "access_enrollment": ("course_access", "enrollments", ["enrollment_id"]),
    "billing_enrollment": ("billing_transactions", "enrollments", ["enrollment_id"]),
    "activity_enrollment": ("activities", "enrollments", ["enrollment_id"]),
    "legacy_attempt": ("legacy_scores", "activities", ATTEMPT_KEY),
    "current_attempt": ("current_scores", "activities", ATTEMPT_KEY),
}


def audit_foreign_key(
    child: DataFrame, parent: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row counting all child rows, rows with a null key, and dangling rows and keys.

    Both sides are reduced to one row per key before the join.
    """
    child_counts = child.groupBy(*key_columns).agg(F.count("*").alias("n"))
    parent_keys = (
        parent.select(*key_columns).distinct().withColumn("found", F.lit(True))
    )
    is_null = F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
    is_dangling = ~is_null & F.isnull("found")
    counts = child_counts.join(parent_keys, list(key_columns), "left").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n"))).alias("n_null"),
        F.sum(F.when(is_dangling, F.col("n"))).alias("n_dangling"),
        F.count_if(is_dangling).alias("n_dangling_keys"),
    )
    return counts.fillna(0)


def reconcile_scores(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Return each attempt's highest scaled score per store, with the comparison result in ``verdict``."""
    all_scores = legacy.withColumnRenamed("score_value", "legacy").unionByName(
        current.withColumnRenamed("score_value", "current"), allowMissingColumns=True
    )
    scaled_scores = all_scores.filter(F.col("score_name") == SCALED_SCORE).dropna(
        subset=ATTEMPT_KEY
    )
    attempts = (
        scaled_scores.dropna(how="all", subset=["legacy", "current"])
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.max("legacy").alias("legacy_value"),
            F.max("current").alias("current_value"),
            (
                (F.min("legacy") < F.max("legacy"))
                | (F.min("current") < F.max("current"))
            ).alias("ambiguous"),
        )
    )
    verdict = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(F.isnull("current_value"), "legacy_only")
        .when(F.isnull("legacy_value"), "current_only")
        .when(F.col("legacy_value") == F.col("current_value"), "agree")
        .otherwise("differ")
    )
    return attempts.withColumn("verdict", verdict).drop("ambiguous")


def warehouse_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each foreign key's null and dangling values, which the extract joins silently drop."""
    warehouse = Warehouse.open(spark, data_dir)
    audits = [
        audit_foreign_key(warehouse[child], warehouse[parent], key_columns).select(
            F.lit(fk_name).alias("link"), "*"
        )
        for fk_name, (child, parent, key_columns) in FOREIGN_KEYS.items()
    ]
    return union_all(audits)


def score_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy and current score stores by attempt."""
    warehouse = Warehouse.open(spark, data_dir)
    return reconcile_scores(warehouse["legacy_scores"], warehouse["current_scores"])

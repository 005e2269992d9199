"""Build the two warehouse extracts: completed activities, and scaled scores from both score stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed
from studypulse.operators.codebook import Codebook
from studypulse.operators.sieve import should_use_bloom_filter, prefilter_for_join
from studypulse.plans.enrollments import (
    ELIGIBLE_COLUMNS,
    select_eligible,
    select_scorable,
)
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize

ENROLLMENT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "enrollment_id",
    "student_id",
    "product_code",
    "class_code",
    "class_start_date",
    "enroll_start_date",
    "enroll_exp_date",
)
ITEM_COUNT_COLUMNS = (
    "total_items",
    "total_scored_items",
    "total_scored_items_answered",
    "total_scored_items_answered_correct",
)
# The activity extract refers to activities as sequences.
SEQUENCE_RENAMES = {
    "activity_name": "sequence_name",
    "activity_title": "sequence_title",
    "activity_id": "sequence_id",
}
SEQUENCE_COLUMNS = (
    "date_created",
    "date_completed",
    "status",
    "sequence_name",
    "sequence_title",
    "activity_type",
    "activity_subtype",
    *ITEM_COUNT_COLUMNS,
    "sequence_id",
    "total_scored_items_time_elapsed",
)
ACTIVITY_EXTRACT_COLUMNS = (*ENROLLMENT_COLUMNS, *SEQUENCE_COLUMNS)
# Columns that are usually identical across completed attempts at the same activity.
DESCRIPTION_COLUMNS = (
    *("status", "activity_name", "activity_title", "activity_type", "activity_subtype"),
    *("total_items", "total_scored_items"),
)
# Activity columns required by the report.
REPORTED_COLUMNS = (
    *ATTEMPT_KEY,
    *(
        "enrollment_id",
        "source_system",
        "activity_name",
        "status",
        "date_created",
        "date_completed",
        "loaded_at",
    ),
    *ITEM_COUNT_COLUMNS,
)
SCORE_EXTRACT_COLUMNS = (
    "enrollment_id",
    "student_id",
    "enroll_start_date",
    *ATTEMPT_KEY,
    "source_system",
    "template_id",
    "activity_name",
    "activity_title",
    "activity_type",
    "template_name",
    "date_created",
    "date_completed",
    "status",
    "potential_test_user",
    "total_items",
    "total_scored_items",
    "total_scored_items_time_elapsed",
    "total_scored_items_answered",
    "total_scored_items_answered_correct",
    "score_name",
    "score_value",
)


def completed_activities(warehouse: Warehouse) -> DataFrame:
    """Return all completed activity rows, including duplicates and superseded rows."""
    return warehouse["activities"].filter(is_completed())


def join_sequences(enrollments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Inner join enrollments to their completed activities and apply the extract's column names."""
    completed = prefilter_for_join(
        completed_activities(warehouse), enrollments.select("enrollment_id")
    )
    return warehouse.join_enrollments(completed, enrollments).withColumnsRenamed(
        SEQUENCE_RENAMES
    )


def join_wide_sequences(enrollments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join like ``join_sequences``, optimised for outputs that keep all ``DESCRIPTION_COLUMNS``.

    These columns make up most of a row, so for large tables they are dictionary-encoded as a single
    number during the shuffle and sort.
    """
    completed = completed_activities(warehouse)
    if not should_use_bloom_filter(completed):
        return join_sequences(enrollments, warehouse)
    codebook = Codebook.of(completed, DESCRIPTION_COLUMNS)
    candidates = prefilter_for_join(
        codebook.encode(completed), enrollments.select("enrollment_id")
    )
    return codebook.decode(
        warehouse.join_enrollments(candidates, enrollments)
    ).withColumnsRenamed(SEQUENCE_RENAMES)


def left_join_sequences(
    enrollments: DataFrame,
    warehouse: Warehouse,
    filtered_warehouse: Warehouse | None = None,
) -> DataFrame:
    """Left join enrollments to their completed activities, keeping unmatched enrollments with nulls.

    The large side of this left join can be neither salted nor split at run time, so it is implemented
    as an inner join plus the enrollments with no completed activity. Those are identified using
    ``filtered_warehouse`` if the enrollments' activities have been materialized separately.
    """
    enrollments = materialize(enrollments, "enrollments")
    return append_idle_enrollments(
        join_wide_sequences(enrollments, warehouse),
        enrollments,
        filtered_warehouse or warehouse,
    )


def append_idle_enrollments(
    sequences: DataFrame, enrollments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append the enrollments that have no completed activity in ``warehouse``, with null activity columns."""
    active_ids = completed_activities(warehouse).select("enrollment_id").distinct()
    idle_enrollments = enrollments.join(active_ids, "enrollment_id", "left_anti")
    return sequences.unionByName(idle_enrollments, allowMissingColumns=True)


def union_scaled_scores(inputs: Inputs) -> DataFrame:
    """Union the scaled scores of both stores, flagging each row's source in ``from_current_store``."""
    rules = inputs.rules
    score_name = F.col("score_name")
    legacy = inputs.warehouse["legacy_scores"].filter(
        (F.col("history_db_id") == rules.legacy_history_db)
        & score_name.isin(*rules.legacy_score_names)
    )
    current = inputs.warehouse["current_scores"].filter(
        (F.col("source_system") == rules.current_source)
        & score_name.isin(*rules.current_score_names)
    )
    columns = [
        *ATTEMPT_KEY,
        "score_name",
        F.nanvl("score_value", F.lit(None)).alias("score_value"),
    ]
    return legacy.select(
        *columns, F.lit(False).alias("from_current_store")
    ).unionByName(current.select(*columns, F.lit(True).alias("from_current_store")))


def join_scores(enrollments: DataFrame, scores: DataFrame, inputs: Inputs) -> DataFrame:
    """Join enrollments to their completed activities and each attempt's rows from ``union_scaled_scores``.

    Activities are scanned once for both stores and joined to the scores first, so that only the small
    scored subset reaches the enrollment join.
    """
    on_current_platform = F.col("source_system") == inputs.rules.current_source
    candidates = prefilter_for_join(
        completed_activities(inputs.warehouse), scores.select(*ATTEMPT_KEY)
    )
    joined = inputs.warehouse.join_attempts(candidates, scores)
    scored_attempts = joined.filter(~F.col("from_current_store") | on_current_platform)
    enrollment_lookup = enrollments.select(
        "enrollment_id", "student_id", "enroll_start_date"
    )
    return inputs.warehouse.join_enrollments(scored_attempts, enrollment_lookup)


def extract_activities(inputs: Inputs) -> DataFrame:
    """Return eligible enrollments with their completed activities, without deduplication."""
    eligible = select_eligible(inputs).select(*ELIGIBLE_COLUMNS)
    return left_join_sequences(eligible, inputs.warehouse).select(
        *ACTIVITY_EXTRACT_COLUMNS
    )


def extract_scores(inputs: Inputs) -> DataFrame:
    """Return scorable enrollments with their scaled scores. An attempt in both stores gets rows from each."""
    return join_scores(
        select_scorable(inputs), union_scaled_scores(inputs), inputs
    ).select(*SCORE_EXTRACT_COLUMNS)


def activity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity extract: eligible enrollments with their completed activities."""
    return extract_activities(Inputs.open(spark, data_dir))


def combined_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled scores of the legacy and current stores, without filtering by enrollment."""
    return union_scaled_scores(Inputs.open(spark, data_dir))


def score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score extract: scaled scores of completed activities from both score stores."""
    return extract_scores(Inputs.open(spark, data_dir))

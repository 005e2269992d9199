"""Validate activity rows, passing valid rows through and quarantining the rest with failure reasons."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import ELAPSED, is_completed
from studypulse.functions.text import is_not_blank
from studypulse.operators.bounded import broadcast_if_small
from studypulse.plans.extracts import ITEM_COUNT_COLUMNS
from studypulse.rules import ABANDONED, COMPLETED, STARTED
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize, resolve_output_path
from studypulse.storage.slices import overwrite_partitioned_table

SOUND, QUARANTINE = "sound", "quarantine"


class ValidationResult(NamedTuple):
    """The stored valid and quarantined tables, which together contain exactly the input rows."""

    sound: DataFrame
    quarantined: DataFrame


def with_failure_reasons(warehouse: Warehouse) -> DataFrame:
    """Return every activity row with a ``reasons`` array of the validation rules it fails.

    The wide activity rows are joined to the unknown enrollment ids rather than to all enrollments.
    That set is usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    activities = warehouse["activities"]
    activity_keys = activities.select("enrollment_id").distinct()
    unknown_ids = materialize(
        activity_keys.join(warehouse["enrollments"], "enrollment_id", "left_anti"),
        "unknown-ids",
    )
    unknown_flags = broadcast_if_small(unknown_ids).withColumn("unknown", F.lit(True))
    flagged = warehouse.join_enrollments(activities, unknown_flags, "left")
    failures = [
        F.when(is_violated, reason).otherwise("")
        for reason, is_violated in _rules().items()
    ]
    return flagged.select(
        *activities.columns, F.array_remove(F.array(*failures), "").alias("reasons")
    )


def _rules() -> dict[str, Column]:
    status = F.col("status")
    return {
        "no_enrollment": F.isnull("enrollment_id") | F.col("unknown"),
        "no_name": ~is_not_blank("activity_name"),
        "bad_status": status.isNull() | ~status.isin(COMPLETED, STARTED, ABANDONED),
        "no_completion_date": is_completed() & F.isnull("date_completed"),
        "dates_reversed": F.col("date_completed") < F.col("date_created"),
        "negative_counter": F.least(*ITEM_COUNT_COLUMNS, ELAPSED) < 0,
        "counters_inconsistent": F.greatest(
            *[F.col(b) > F.col(a) for a, b in itertools.pairwise(ITEM_COUNT_COLUMNS)]
        ),
    }


def validate_activities(warehouse: Warehouse, path: str) -> ValidationResult:
    """Overwrite the ``verdict=sound`` and ``verdict=quarantine`` partitions under ``path`` in a single pass."""
    verdict = F.when(F.size("reasons") == 0, SOUND).otherwise(QUARANTINE)
    validated = with_failure_reasons(warehouse).withColumn("verdict", verdict)
    written = overwrite_partitioned_table(
        validated, path, ["verdict"], [[SOUND], [QUARANTINE]]
    )
    return ValidationResult(
        sound=written.filter(F.col("verdict") == SOUND).drop("verdict", "reasons"),
        quarantined=written.filter(F.col("verdict") == QUARANTINE).drop("verdict"),
    )


def activity_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all activity rows and return the quarantined rows with their failure reasons."""
    result = validate_activities(
        Warehouse.open(spark, data_dir),
        resolve_output_path(spark, output_dir, "validation"),
    )
    return result.quarantined.select(
        *ATTEMPT_KEY, "loaded_at", "enrollment_id", "reasons"
    )

"""Base datasets for the analytics jobs, deduplicated to one row per attempt across reloads and rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed, is_valid_score
from studypulse.incremental.upsert import get_attempt_table
from studypulse.operators.ranking import first_per_group, last_per_group
from studypulse.operators.timeline import with_window_measures, sum_preceding
from studypulse.plans.enrollments import select_scorable
from studypulse.plans.extracts import union_scaled_scores, join_scores
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import Warehouse

# Chronological sort order for attempts, with the key columns as tiebreakers.
ATTEMPT_ORDER = ("date_completed", *ATTEMPT_KEY)
STUDENT_TEST_KEY = ("student_id", "activity_name")
_COMPLETION_COLUMNS = ("enrollment_id", "date_completed", "status")


def get_latest_states(activities: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of each attempt's most recently loaded row. Other columns are not shuffled."""
    states = activities.select(*ATTEMPT_KEY, *columns, "loaded_at")
    return last_per_group(states, ATTEMPT_KEY, F.col("loaded_at")).drop("loaded_at")


def completions(activities: DataFrame, *columns: str) -> DataFrame:
    """Return attempts whose latest state is completed with a non-null date and enrollment, including ``columns``."""
    return _filter_completed(
        get_latest_states(activities, *_COMPLETION_COLUMNS, *columns)
    )


def read_completions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read completed attempts (see ``completions``) from the tables in ``data_dir``.

    If the ``merge`` command maintains a table in ``<data_dir>/attempts``, read that instead to avoid
    sorting and shuffling all activities. The result then reflects the table's last load.
    """
    attempt_table = get_attempt_table(spark, f"{data_dir}/attempts")
    if attempt_table.version() is None:
        return completions(Warehouse.open(spark, data_dir)["activities"], *columns)
    return _filter_completed(
        attempt_table.read().select(*ATTEMPT_KEY, *_COMPLETION_COLUMNS, *columns)
    )


def _filter_completed(states: DataFrame) -> DataFrame:
    return (
        states.filter(is_completed())
        .dropna(subset=["enrollment_id", "date_completed"])
        .drop("status")
    )


def clean_scores(inputs: Inputs) -> DataFrame:
    """Return one row per scored attempt of a known student, with its highest valid score from either store."""
    by_store = (
        union_scaled_scores(inputs)
        .filter(is_valid_score("score_value"))
        .groupBy(*ATTEMPT_KEY, "from_current_store")
    )
    max_scores = by_store.agg(F.max("score_value").alias("score_value"))
    scores = join_scores(
        select_scorable(inputs, repeats=False), max_scores, inputs
    ).select(
        *ATTEMPT_KEY,
        "student_id",
        "enrollment_id",
        "activity_name",
        "date_completed",
        "score_value",
    )
    sort_key = F.struct(
        -F.col("score_value"), "date_completed", "enrollment_id", "activity_name"
    )
    has_required_fields = "student_id IS NOT NULL AND activity_name IS NOT NULL AND date_completed IS NOT NULL"
    return first_per_group(scores.filter(has_required_fields), ATTEMPT_KEY, sort_key)


def add_attempt_number(scores: DataFrame) -> DataFrame:
    """Add ``attempt_no``, the 1-based attempt number per student and test."""
    with_prior_counts = with_window_measures(
        scores, STUDENT_TEST_KEY, ATTEMPT_ORDER, attempt_no=sum_preceding(F.lit(1))
    )
    return with_prior_counts.withColumn("attempt_no", F.col("attempt_no") + 1)


def get_first_attempts(scores: DataFrame) -> DataFrame:
    """Return the rows that ``add_attempt_number`` would number 1, without sorting the remaining attempts."""
    return first_per_group(scores, STUDENT_TEST_KEY, F.struct(*ATTEMPT_ORDER))


def scored_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid score per attempt across both stores, with its attempt number."""
    return add_attempt_number(clean_scores(Inputs.open(spark, data_dir)))

"""Score metrics for the report. All use first attempts only, so a higher retake score is ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import count_or_null
from studypulse.operators.ranking import first_per_group, nulls_last
from studypulse.plans.cohort import Cohort
from studypulse.plans.extracts import (
    ITEM_COUNT_COLUMNS,
    union_scaled_scores,
    join_scores,
)
from studypulse.rules import Rules
from studypulse.sources.schemas import ATTEMPT_KEY

# Fields reported for each scored attempt.
BLOCK_FIELDS = ("activity_name", "date_created", *ITEM_COUNT_COLUMNS, "score_value")

FIRST_ATTEMPT_KEY = ("student_id", "activity_name")
# Order by earliest completion; the remaining columns break ties to keep reruns deterministic.
FIRST_ATTEMPT_ORDER = (
    "date_completed",
    *ATTEMPT_KEY,
    "score_name",
    "score_value",
    "date_created",
    *ITEM_COUNT_COLUMNS,
)


def keep_first_attempts(scores: DataFrame) -> DataFrame:
    """Return the earliest score per student and activity, ignoring rows with a null name or completion date."""
    valid_scores = scores.dropna(subset=["activity_name", "date_completed"])
    candidates = valid_scores.select(*FIRST_ATTEMPT_KEY, *FIRST_ATTEMPT_ORDER)
    return first_per_group(
        candidates, FIRST_ATTEMPT_KEY, nulls_last(*FIRST_ATTEMPT_ORDER)
    )


def first_attempts(cohort: Cohort) -> DataFrame:
    """Return each student's earliest score per activity across all scorable enrollments, including dropped ones."""
    scores = union_scaled_scores(cohort.inputs).distinct()
    return keep_first_attempts(join_scores(cohort.scorable, scores, cohort.inputs))


def summarise_scores(attempts: DataFrame, rules: Rules) -> DataFrame:
    """Compute all of the report's score metrics in a single aggregation over first attempts.

    Returns ``three_digit_pt_count`` and a ``<prefix>_block`` struct for each milestone, the attempt
    created ``first`` and the ``max`` score. Ties are broken by activity name ascending.
    """
    name = F.col("activity_name")
    created_at = F.col("date_created")
    score = F.col("score_value")
    block = F.struct(*BLOCK_FIELDS)
    return attempts.groupBy("student_id").agg(
        count_or_null(name.rlike(rules.practice_test_pattern)).alias(
            "three_digit_pt_count"
        ),
        *[
            F.max(F.when(name == milestone.activity_name, block)).alias(
                f"{milestone.prefix}_block"
            )
            for milestone in rules.milestones
        ],
        F.min_by(
            block, F.when(created_at.isNotNull(), F.struct(created_at, name))
        ).alias("first_block"),
        F.min_by(block, F.when(score.isNotNull(), F.struct(-score, name))).alias(
            "max_block"
        ),
    )


def build_score_summary(cohort: Cohort) -> DataFrame:
    """Return score metrics for every cohort student who has a score."""
    return summarise_scores(first_attempts(cohort), cohort.inputs.rules)


def flatten_blocks(summary: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Select ``student_id`` and flatten the given block structs into ``<prefix>_<field>`` columns."""
    field_exprs = [
        f"{prefix}_block.{field} AS {prefix}_{field}"
        for prefix in prefixes
        for field in BLOCK_FIELDS
    ]
    return summary.selectExpr("student_id", *field_exprs)


def first_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort student's earliest score per activity."""
    return first_attempts(Cohort.open(spark, data_dir))


def milestone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's first attempts at the milestone tests, pivoted into columns."""
    cohort = Cohort.open(spark, data_dir)
    student_scores = cohort.students.join(
        build_score_summary(cohort), "student_id", "left"
    )
    return flatten_blocks(
        student_scores,
        [milestone.prefix for milestone in cohort.inputs.rules.milestones],
    )


def practice_test_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct three-digit practice tests each student has a score for."""
    cohort = Cohort.open(spark, data_dir)
    counts = build_score_summary(cohort).select("student_id", "three_digit_pt_count")
    return cohort.students.join(counts, "student_id", "left")


def first_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's baseline score: the first attempt with the earliest ``date_created``."""
    summary = build_score_summary(Cohort.open(spark, data_dir))
    return flatten_blocks(summary.filter("first_block IS NOT NULL"), ["first"])


def max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's highest first-attempt score."""
    summary = build_score_summary(Cohort.open(spark, data_dir))
    return flatten_blocks(summary.filter("max_block IS NOT NULL"), ["max"])

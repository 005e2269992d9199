"""Match completed activities to the preceding and following tests.

An as-of or range join would compare every completion of an enrollment with each of its tests. Instead,
both are unioned into one timeline and a window finds each row's latest preceding test in a linear scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import ATTEMPT_ORDER, clean_scores, read_completions
from studypulse.functions.measures import ANSWERED
from studypulse.operators.timeline import last_preceding, with_window_measures
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY


def _with_prior_test(
    completions: DataFrame, scores: DataFrame, tests_first: bool
) -> DataFrame:
    """Union completions and tests; ``test`` is set only on test rows and ``prior`` holds the preceding test.

    ``tests_first`` controls whether a test sorts before a completion with the same timestamp.
    """
    test = F.struct(*ATTEMPT_ORDER, "activity_name", "score_value").alias("test")
    events = completions.unionByName(
        scores.select("enrollment_id", *ATTEMPT_ORDER, test), allowMissingColumns=True
    )
    events = events.withColumn("goes_second", F.isnull("test") == tests_first)
    sort_columns = ("date_completed", "goes_second", *ATTEMPT_KEY)
    return with_window_measures(
        events, ["enrollment_id"], sort_columns, prior=last_preceding(F.col("test"))
    )


def attach_prior_score(completions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each completion with the latest strictly earlier score from the same enrollment, if any."""
    events = _with_prior_test(completions, scores, tests_first=False)
    return events.filter("test IS NULL").selectExpr(
        *completions.columns,
        "prior.activity_name AS prior_test",
        "prior.score_value AS prior_score",
        "prior.date_completed AS prior_time",
    )


def summarise_study_between_tests(
    completions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Aggregate the completions strictly between each pair of consecutive tests in an enrollment."""
    events = _with_prior_test(completions, scores, tests_first=True).filter(
        "prior IS NOT NULL"
    )
    is_between_tests = F.isnull("test") & (
        F.col("date_completed") > F.col("prior.date_completed")
    )
    intervals = events.groupBy("enrollment_id", "prior").agg(
        F.max("test").alias("closing"),
        F.count_if(is_between_tests).alias("n_completions"),
        F.count_if(is_between_tests & (F.col("activity_type") == "lesson")).alias(
            "n_lessons"
        ),
        F.sum(
            F.when(is_between_tests & (F.col(ANSWERED) > 0), F.col(ANSWERED)).otherwise(
                0
            )
        ).alias("items_answered"),
    )
    return intervals.filter("closing IS NOT NULL").selectExpr(
        "closing.activity_id",
        "closing.history_db_id",
        "enrollment_id",
        "prior.date_completed AS from_time",
        "closing.date_completed AS to_time",
        "closing.score_value - prior.score_value AS score_change",
        "n_completions",
        "n_lessons",
        "items_answered",
    )


def score_at_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed activity with the learner's latest test score as of its completion time."""
    inputs = Inputs.open(spark, data_dir)
    return attach_prior_score(read_completions(spark, data_dir), clean_scores(inputs))


def study_between_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study activity counts and the score change between consecutive scored tests."""
    inputs = Inputs.open(spark, data_dir)
    completions = read_completions(spark, data_dir, "activity_type", ANSWERED)
    return summarise_study_between_tests(completions, clean_scores(inputs))

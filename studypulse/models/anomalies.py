"""Flag attempts whose speed or accuracy is anomalous for both the activity and the learner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import read_completions
from studypulse.functions.measures import ANSWERED, CORRECT, ELAPSED, is_graded
from studypulse.operators.bounded import collect_aggregates
from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.storage.folders import materialize

# Pseudo-count of average attempts added to each group, which shrinks the means of small groups towards zero.
_PRIOR_ATTEMPTS = 3
_MEASURES = ("pace", "skill")


def compute_attempt_metrics(completions: DataFrame) -> DataFrame:
    """Return graded, timed completions with ``pace`` (log seconds per item) and ``skill`` (log odds correct)."""
    valid_df = completions.filter(
        F.isnotnull("activity_name") & is_graded() & (F.col(ELAPSED) >= 0)
    )
    return valid_df.withColumns(
        {
            "pace": F.log((F.col(ELAPSED) + 1.0) / F.col(ANSWERED)),
            "skill": F.log(
                (F.col(CORRECT) + 0.5) / (F.col(ANSWERED) - F.col(CORRECT) + 0.5)
            ),
        }
    )


def _subtract_leave_one_out_mean(attempts: DataFrame, key: str) -> DataFrame:
    """Subtract from each measure its smoothed mean over the *other* attempts with the same key.

    Excluding the current attempt prevents an outlier from biasing its own baseline in a small group.
    """
    group_totals = attempts.groupBy(key).agg(
        F.count("*").alias("_n"), *[F.sum(m).alias(f"_{m}") for m in _MEASURES]
    )
    joined_df = salted_join(
        attempts, group_totals, find_hot_keys(attempts, key), ATTEMPT_KEY
    )
    smoothed_count = F.col("_n") - 1 + _PRIOR_ATTEMPTS
    residuals = joined_df.withColumns(
        {m: F.col(m) - (F.col(f"_{m}") - F.col(m)) / smoothed_count for m in _MEASURES}
    )
    return residuals.select(*attempts.columns)


def add_anomaly_scores(attempts: DataFrame) -> DataFrame:
    """Add the z-scores ``speed_z`` and ``accuracy_z``; positive means faster or more accurate than expected."""
    materialized_df = materialize(attempts, "attempts")
    means = collect_aggregates(materialized_df, **{m: F.avg(m) for m in _MEASURES})
    centred_df = materialized_df.withColumns(
        {m: F.col(m) - (means[m] or 0.0) for m in _MEASURES}
    )
    activity_residuals = materialize(
        _subtract_leave_one_out_mean(centred_df, "activity_name"), "attempts"
    )
    # Scale by the standard error, because log odds are noisier for a short quiz than for a long test.
    std_error = F.sqrt(
        1 / (F.col(CORRECT) + 0.5) + 1 / (F.col(ANSWERED) - F.col(CORRECT) + 0.5)
    )
    unscaled_residuals = _subtract_leave_one_out_mean(
        activity_residuals, "enrollment_id"
    )
    residuals = materialize(
        unscaled_residuals.withColumn("skill", F.col("skill") / std_error), "attempts"
    )
    stddevs = collect_aggregates(residuals, **{m: F.stddev(m) for m in _MEASURES})
    pace_z, skill_z = (F.col(m) / (stddevs[m] or 1.0) for m in _MEASURES)
    return residuals.withColumns({"speed_z": -pace_z, "accuracy_z": skill_z}).drop(
        *_MEASURES
    )


def flag_attempts(scored_df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return the anomalous attempts, each labelled with a ``reason``.

    ``fast_and_accurate`` suggests copied answers, ``rushed`` suggests clicking through, and
    ``unusually_accurate`` suggests outside help.
    """
    speed_z = F.col("speed_z")
    accuracy_z = F.col("accuracy_z")
    reason = (
        F.when((speed_z >= threshold) & (accuracy_z >= 0), "fast_and_accurate")
        .when(speed_z >= threshold, "rushed")
        .when(accuracy_z >= threshold + 1, "unusually_accurate")
    )
    return scored_df.select(
        *ATTEMPT_KEY,
        "enrollment_id",
        "activity_name",
        "date_completed",
        (F.col(ELAPSED) / F.col(ANSWERED)).alias("seconds_per_item"),
        (F.col(CORRECT) / F.col(ANSWERED)).alias("accuracy"),
        speed_z,
        accuracy_z,
        reason.alias("reason"),
    ).filter("reason IS NOT NULL")


def suspicious_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts that are far faster or more accurate than expected for the activity and learner."""
    completions = read_completions(
        spark, data_dir, "activity_name", ANSWERED, CORRECT, ELAPSED
    )
    return flag_attempts(add_anomaly_scores(compute_attempt_metrics(completions)))

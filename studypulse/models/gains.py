"""Forecast score gains from the diagnostic to the final test, and estimate the effect of tutoring on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.analytics.attempts import ATTEMPT_ORDER, clean_scores
from studypulse.models.learning import (
    DEFAULT_SPLIT_TIME,
    predict_value,
    train_test_split_column,
)
from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.plans.enrollments import select_with_standing
from studypulse.rules import MAX_SCORE, MIN_SCORE, Rules
from studypulse.sources.inputs import Inputs
from studypulse.storage.folders import materialize

_Z_95 = 1.96


def get_course_results(scores: DataFrame, rules: Rules) -> DataFrame:
    """Return the score and time of each student's first diagnostic and first final, and the gain between them.

    Students without a diagnostic are excluded. The final is null unless it was taken after the diagnostic.
    """

    def get_first_attempt(activity_name: str) -> Column:
        return F.min(
            F.when(
                F.col("activity_name") == activity_name,
                F.struct(*ATTEMPT_ORDER, "score_value"),
            )
        )

    diagnostic = rules.milestones[0].activity_name
    final = rules.milestones[-1].activity_name
    return (
        scores.filter(F.col("activity_name").isin(diagnostic, final))
        .groupBy("student_id")
        .agg(
            get_first_attempt(diagnostic).alias("diagnostic"),
            get_first_attempt(final).alias("final"),
        )
        .filter("diagnostic IS NOT NULL")
        .withColumn(
            "final",
            F.expr("if(final.date_completed > diagnostic.date_completed, final, NULL)"),
        )
        .selectExpr(
            "student_id",
            "diagnostic.score_value AS diagnostic_score",
            "diagnostic.date_completed AS diagnostic_time",
            "final.score_value AS final_score",
            "final.date_completed AS final_time",
            "final.score_value - diagnostic.score_value AS gain",
        )
    )


def forecast_finals(
    scores: DataFrame, rules: Rules, split_time: datetime = DEFAULT_SPLIT_TIME
) -> DataFrame:
    """Predict each student's final score from their scores before the final, or all scores if there is no final."""
    scores = materialize(scores, "scores")
    results = get_course_results(scores, rules)
    score_delta = F.col("score_value") - F.col("diagnostic_score")
    history_aggs = {
        "mean_lead": F.avg(score_delta),
        "best_lead": F.max(score_delta),
        "latest_lead": F.max_by(score_delta, F.struct(*ATTEMPT_ORDER)),
        "log_tests": F.log(F.count("*")),
        **{
            f"took_{m.prefix}": F.bool_or(F.col("activity_name") == m.activity_name)
            for m in rules.milestones[1:-1]
        },
    }
    students = (
        salted_join(
            scores, results, find_hot_keys(scores, "student_id"), ["activity_id"]
        )
        .filter("final_time IS NULL OR date_completed < final_time")
        .groupBy(*results.columns)
        .agg(*[expr.alias(name) for name, expr in history_aggs.items()])
        .select("*", train_test_split_column("diagnostic_time", split_time))
    )
    features = {name: F.col(name) for name in ("diagnostic_score", *history_aggs)}
    predicted_score = F.col("diagnostic_score") + F.col("predicted_gain")
    clamped_score = F.greatest(
        F.least(predicted_score, F.lit(MAX_SCORE)), F.lit(MIN_SCORE)
    )
    return predict_value(students, features, "gain", "predicted_gain").select(
        "student_id",
        "split",
        "diagnostic_score",
        "final_score",
        clamped_score.alias("predicted_score"),
    )


def assign_treatment_groups(results: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Assign students with a non-null gain to the treatment (``tutored``) or control (classes only) group.

    Only purchases before the final count, since later ones cannot have affected it. Students whose
    earlier tutoring was dropped or frozen are excluded from both groups.
    """

    def get_first_purchase_date(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col("enroll_start_date")))

    def is_before_final(col_name: str) -> Column:
        return (F.col(col_name) < F.col("final_time")).eqNullSafe(True)

    purchases = enrollments.groupBy("student_id").agg(
        get_first_purchase_date("is_tutoring").alias("any_tutoring"),
        get_first_purchase_date("is_tutoring AND eligible").alias("tutoring"),
        get_first_purchase_date("is_class_based AND eligible").alias("classes"),
    )
    return (
        results.filter("gain IS NOT NULL")
        .join(purchases, "student_id")
        .withColumn("tutored", is_before_final("tutoring"))
        .filter(
            F.col("tutored")
            | (is_before_final("classes") & ~is_before_final("any_tutoring"))
        )
    )


def estimate_treatment_effect(students: DataFrame, band_width: int = 5) -> DataFrame:
    """Estimate the average treatment effect on tutored students, per diagnostic score band and overall (null band).

    Students are compared only within their band and diagnostic year (coarsened exact matching), and
    each stratum is weighted by its number of tutored students. Tutored students in strata with no
    controls are counted in ``n_unmatched``. Tutoring was not randomly assigned, so unobserved
    confounders such as motivation can bias the estimate.
    """
    treated_gain, control_gain = (
        F.when(F.col("tutored") == arm, F.col("gain")) for arm in (True, False)
    )
    band = (F.floor(F.col("diagnostic_score") / band_width) * band_width).cast("int")
    strata = students.groupBy(
        band.alias("diagnostic_band"), F.year("diagnostic_time")
    ).agg(
        F.count(treated_gain).alias("n"),
        F.count(control_gain).alias("m"),
        F.avg(treated_gain).alias("tutored_mean"),
        F.avg(control_gain).alias("class_mean"),
        # Sample variance is undefined for a group of one student, so fall back to the stratum's variance.
        F.coalesce(F.variance(treated_gain), F.variance("gain")).alias(
            "tutored_variance"
        ),
        F.coalesce(F.variance(control_gain), F.variance("gain")).alias(
            "class_variance"
        ),
    )
    weight = F.when(F.col("m") > 0, F.col("n")).otherwise(0)
    variance = F.try_divide("tutored_variance", "n") + F.try_divide(
        "class_variance", "m"
    )
    band_stats = strata.rollup("diagnostic_band").agg(
        F.sum(weight).alias("n_tutored"),
        F.sum(F.when(F.col("n") > 0, F.col("m")).otherwise(0)).alias("n_class_only"),
        F.sum(F.col("n") - weight).alias("n_unmatched"),
        F.try_divide(F.sum(weight * F.col("tutored_mean")), F.sum(weight)).alias(
            "tutored_gain"
        ),
        F.try_divide(F.sum(weight * F.col("class_mean")), F.sum(weight)).alias(
            "comparable_gain"
        ),
        F.try_divide(F.sqrt(F.sum(F.pow(weight, 2) * variance)), F.sum(weight)).alias(
            "standard_error"
        ),
    )
    effect = F.col("tutored_gain") - F.col("comparable_gain")
    margin = _Z_95 * F.col("standard_error")
    return band_stats.withColumns(
        {
            "effect": effect,
            "effect_low": effect - margin,
            "effect_high": effect + margin,
        }
    )


def final_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's final score from the diagnostic and subsequent tests."""
    inputs = Inputs.open(spark, data_dir)
    return forecast_finals(clean_scores(inputs), inputs.rules)


def tutoring_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score gain from tutoring relative to classes alone, with a 95% confidence interval."""
    inputs = Inputs.open(spark, data_dir)
    results = get_course_results(clean_scores(inputs), inputs.rules)
    return estimate_treatment_effect(
        assign_treatment_groups(results, select_with_standing(inputs, repeats=False))
    )

"""Tests for models: agreement with brute-force references, held-out accuracy and absence of data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from studypulse import Inputs, Rules, Warehouse
from studypulse.analytics.attempts import clean_scores, completions
from studypulse.catalog import find_queries
from studypulse.models import (
    abilities,
    anomalies,
    categories,
    demand,
    drills,
    gains,
    peers,
    risk,
    segments,
)
from studypulse.operators import timeline
from studypulse.operators.bounded import create_local_df
from tests.brute_force import roc_auc, reference_two_way_effects
from tests.compare import assert_same_rows, run_sql_definition, to_records, run_sql
from tests.school import DIAGNOSTIC, FINAL, parse_timestamp, make_single_student_school

MODELS = {
    name: query
    for name, query in find_queries().items()
    if ".models." in query.__module__
}


def to_pandas(rows) -> pd.DataFrame:
    return pd.DataFrame(to_records(rows))


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert to_records(MODELS[name](spark, empty_dir)) == []


@pytest.mark.parametrize("name", MODELS)
def test_single_student_input_returns_finite_values(spark, tmp_path, name):
    rows = to_records(MODELS[name](spark, make_single_student_school().write(tmp_path)))
    assert rows or name in ("similar_enrollments", "suspicious_attempts")
    assert all(
        np.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )


def test_adjusted_scores(spark, awkward_dir):
    first_attempts_pdf = to_pandas(
        run_sql_definition(awkward_dir, "scored_attempts")
    ).query("attempt_no == 1")
    mean = first_attempts_pdf.score_value.mean()
    cells = [
        (row.student_id, row.activity_name, 1, row.score_value - mean)
        for row in first_attempts_pdf.itertuples()
    ]
    effects = reference_two_way_effects(cells, logistic=False, penalty=2)
    expected = [
        {
            "student_id": student_id,
            "n_tests": len(scores),
            "mean_score": scores.mean(),
            "adjusted_score": mean + effects[student_id],
        }
        for student_id, scores in first_attempts_pdf.groupby("student_id").score_value
    ]
    assert_same_rows(abilities.adjusted_student_scores(spark, awkward_dir), expected)


def test_calibration(spark, sample_dir):
    completions_pdf = to_pandas(run_sql_definition(sample_dir, "completions")).dropna(
        subset="activity_name"
    )
    completions_pdf = completions_pdf.assign(
        n=completions_pdf.total_scored_items_answered,
        c=completions_pdf.total_scored_items_answered_correct,
    )
    completions_pdf = completions_pdf.query("n > 0 and 0 <= c <= n")[
        ["enrollment_id", "activity_name", "n", "c"]
    ]
    effects = reference_two_way_effects(
        list(completions_pdf.itertuples(index=False)), logistic=True, penalty=1
    )
    expected = [
        {
            "activity_name": name,
            "n_answered": int(group.n.sum()),
            "raw_accuracy": group.c.sum() / group.n.sum(),
            "calibrated_accuracy": 1 / (1 + np.exp(-effects[name])),
        }
        for name, group in completions_pdf.groupby("activity_name")
    ]
    assert_same_rows(
        abilities.activity_calibration(spark, sample_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "words", [10, 1], ids=["most-names-have-bits", "most-names-are-rare"]
)
def test_peers_are_near_optimal_with_exact_jaccard_similarity(
    spark, sample_dir, monkeypatch, words
):
    monkeypatch.setattr(peers, "_WORDS", words)
    sql = """SELECT enrollment_id, list(DISTINCT activity_name) AS names FROM activities
             WHERE status = 'completed' AND enrollment_id IS NOT NULL AND activity_name IS NOT NULL
             GROUP BY 1 HAVING len(names) >= 10"""
    sets = {
        row["enrollment_id"]: set(row["names"])
        for row in to_records(run_sql(sample_dir, sql))
    }
    jaccard = {
        a: {b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in sets if b != a}
        for a in sets
    }

    peers_pdf = to_pandas(peers.similar_enrollments(spark, sample_dir))
    assert peers_pdf.similarity.tolist() == [
        jaccard[row.enrollment_id][row.peer_id] for row in peers_pdf.itertuples()
    ]
    sorted_pdf = peers_pdf.sort_values(
        ["enrollment_id", "similarity", "peer_id"], ascending=[True, False, True]
    )
    assert sorted_pdf.place.tolist() == [1, 2, 3] * len(sets)
    assert not peers_pdf.duplicated(["enrollment_id", "peer_id"]).any()
    assert peers_pdf.similarity.sum() >= 0.95 * sum(
        sum(sorted(scores.values())[-3:]) for scores in jaccard.values()
    )


def test_finds_peers_for_many_identical_sets_but_not_disjoint_set(spark):
    members_df = spark.range(30_010).selectExpr(
        "id div 10 AS enrollment_id",
        "string(if(id < 30000, id % 10, id)) AS activity_name",
    )
    assert peers.find_peers(members_df).groupBy("similarity").count().collect() == [
        (1.0, 9_000)
    ]


def test_final_score_forecast_beats_mean_baseline(spark, sample_dir):
    forecast_pdf = to_pandas(gains.final_score_forecast(spark, sample_dir))
    diagnostics_pdf = to_pandas(
        run_sql_definition(sample_dir, "scored_attempts")
    ).query("attempt_no == 1 and activity_name == @DIAGNOSTIC")
    assert dict(forecast_pdf[["student_id", "diagnostic_score"]].values) == dict(
        diagnostics_pdf[["student_id", "score_value"]].values
    )
    assert forecast_pdf.predicted_score.between(120, 180).all()
    train_pdf, test_pdf = (
        forecast_pdf.dropna().query("split == @split") for split in ("train", "test")
    )
    baseline_error = np.linalg.norm(test_pdf.final_score - train_pdf.final_score.mean())
    assert (
        np.linalg.norm(test_pdf.final_score - test_pdf.predicted_score)
        <= 0.6 * baseline_error
    )


def test_final_score_forecast_has_no_leakage_from_held_out_finals_or_later_scores(
    spark, sample_dir
):
    scores_df = spark.createDataFrame(
        clean_scores(Inputs.open(spark, sample_dir)).toArrow()
    )
    held_out_df = gains.get_course_results(scores_df, Rules()).where(
        "diagnostic_time >= '2024-01-01'"
    )
    perturbed_df = scores_df.join(held_out_df, "student_id", "left").withColumn(
        "score_value", F.expr("if(date_completed >= final_time, 120, score_value)")
    )
    forecast_df, perturbed_forecast_df = (
        gains.forecast_finals(df.select(scores_df.columns), Rules())
        for df in (scores_df, perturbed_df)
    )
    assert_same_rows(
        forecast_df.drop("final_score"),
        perturbed_forecast_df.drop("final_score"),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("query", "label", "score", "least"),
    [
        (risk.drop_risk, "dropped", "risk", 0.75),
        (risk.staff_account_detection, "flagged", "suspicion", 0.85),
    ],
)
def test_classifiers_meet_minimum_auc_on_held_out_rows(
    spark, large_dir, awkward_dir, query, label, score, least
):
    test_pdf = to_pandas(query(spark, large_dir)).query("split == 'test'")
    assert roc_auc(test_pdf[label], test_pdf[score]) >= least
    edge_case_pdf = to_pandas(query(spark, awkward_dir))
    assert (
        edge_case_pdf[score].between(0, 1).all()
        and edge_case_pdf.enrollment_id.is_unique
    )


def test_drop_risk_uses_only_first_four_weeks(spark, school, tmp_path):
    enrollment_id = school.enroll(1)
    school.enroll(2, status=None)
    school.complete(
        enrollment_id,
        "in time",
        "2024-01-11",
        loaded_at=parse_timestamp("2024-02-06 23:59"),
    )
    school.complete(
        enrollment_id,
        "loaded too late",
        "2024-01-11",
        loaded_at=parse_timestamp("2024-02-07"),
    )
    features_df = risk.build_early_activity_features(
        Warehouse.open(spark, school.write(tmp_path))
    )
    assert [row.n_rows for row in features_df.collect()] == [1]
    assert [row.risk for row in risk.score_drop_risk(features_df).collect()] == [0.5]


def test_segments_explain_share_variance(spark, sample_dir):
    segments_pdf = to_pandas(segments.study_style_segments(spark, sample_dir))
    shares_pdf = segments_pdf[list(segments.SHARE_COLUMNS)]
    within_cluster_sse = (
        (shares_pdf - shares_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert (
        set(segments_pdf.segment) == {0, 1, 2, 3}
        and segments_pdf.n_completions.min() >= 10
    )
    assert np.allclose(shares_pdf.sum(axis=1), 1)
    assert (
        within_cluster_sse
        <= 0.25 * ((shares_pdf - shares_pdf.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize(
    ("tables", "times_better"), [("sample_dir", 5), ("awkward_dir", 0)]
)
def test_recommended_drills_are_unseen_and_beat_popularity_baseline(
    spark, request, tables, times_better
):
    data_dir = request.getfixturevalue(tables)
    drills_sql = """SELECT DISTINCT assignment_name FROM lesson_lists
                WHERE category = 'Drill' AND trim(assignment_name) <> ''"""
    history_sql = f"""SELECT enrollment_id, list(activity_name ORDER BY first_done, activity_name) AS history FROM (
                  SELECT enrollment_id, activity_name, min(date_completed) AS first_done FROM activities
                  WHERE status = 'completed' AND enrollment_id IS NOT NULL AND date_completed IS NOT NULL
                    AND activity_name IN ({drills_sql}) GROUP BY ALL
              ) GROUP BY 1 HAVING len(history) >= 5"""
    histories = {
        row["enrollment_id"]: row["history"]
        for row in to_records(run_sql(data_dir, history_sql))
    }
    popular = [
        name
        for name, _ in Counter(
            name for names in histories.values() for name in names[:-1]
        ).most_common()
    ]
    n_drills = run_sql(data_dir, drills_sql).num_rows

    recommendations_pdf = to_pandas(drills.drill_recommendations(spark, data_dir))
    assert set(recommendations_pdf.enrollment_id) == set(histories)
    baseline_hits = 0
    for enrollment_id, group in recommendations_pdf.groupby("enrollment_id"):
        *seen, held_out = histories[enrollment_id]
        assert set(group.held_out) == {held_out} and sorted(group.place) == list(
            range(1, len(group) + 1)
        )
        assert (
            len(set(group.activity_name) - set(seen))
            == len(group)
            == min(5, n_drills - len(seen))
        )
        baseline_hits += held_out in [name for name in popular if name not in seen][:5]
    assert (
        recommendations_pdf.activity_name == recommendations_pdf.held_out
    ).sum() >= times_better * baseline_hits


def test_suggested_categories_match_held_out_labels(spark, sample_dir):
    suggestions_pdf = to_pandas(
        categories.category_suggestions(spark, sample_dir)
    ).sort_values("activity_name")
    labelled_pdf = suggestions_pdf.dropna(subset="category")
    test_pdf = suggestions_pdf.query("split == 'test'")
    assert test_pdf.activity_name.tolist() == labelled_pdf.activity_name.tolist()[4::5]
    assert set(suggestions_pdf.suggested_category) <= set(
        suggestions_pdf.query("split == 'train'").category
    )
    assert (test_pdf.category == test_pdf.suggested_category).mean() >= 0.95


def test_demand_forecast_is_accurate_and_uses_only_historical_data(spark, large_dir):
    forecast_df = demand.weekly_demand_forecast(spark, large_dir)
    forecast_pdf = to_pandas(forecast_df)
    assert len(
        forecast_pdf
    ) == 12 * forecast_pdf.activity_type.nunique() and forecast_pdf.week_start.min() == date(
        2025, 1, 6
    )
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() <= 0.12 * forecast_pdf.actual.sum()
    completions_df = completions(
        Warehouse.open(spark, large_dir)["activities"], "activity_type"
    )
    history_df = completions_df.where("date_completed < '2025-01-06'")
    assert_same_rows(
        demand.forecast_demand(history_df, date(2025, 1, 6)).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_seasonal_factors_capture_yearly_pattern_and_ignore_launch():
    january_peak = {week: 200 if week % 52 < 10 else 100 for week in range(-156, 0)}
    assert demand.compute_seasonal_factors(january_peak, 13)[2::10] == [2, 1]
    assert demand.compute_seasonal_factors(
        {week: 100 for week in range(-55, 0)}, 3
    ) == [1, 1, 1]


def test_flags_injected_anomalies_but_not_consistently_fast_learner(
    spark, school, tmp_path
):
    rng = random.Random(0)

    def add_attempt(
        enrollment_id: int, quiz: int, seconds: float, n_correct: int
    ) -> int:
        counters = {
            "total_scored_items_answered": 20,
            "total_scored_items_answered_correct": n_correct,
            "total_scored_items_time_elapsed": int(seconds * (1 + quiz)),
        }
        return school.complete(enrollment_id, f"quiz {quiz}", **counters)["activity_id"]

    for enrollment_id in range(40):
        for quiz in range(20):
            add_attempt(
                enrollment_id,
                quiz,
                (200 if enrollment_id == 0 else 600) * rng.uniform(0.7, 1.4),
                rng.randint(9, 15),
            )
    injected = {
        add_attempt(1, 3, 30, 20): "fast_and_accurate",
        add_attempt(2, 4, 30, 3): "rushed",
    }
    flagged = to_records(anomalies.suspicious_attempts(spark, school.write(tmp_path)))
    assert {row["activity_id"]: row["reason"] for row in flagged} == injected


def test_recovers_simulated_tutoring_effect_despite_selection_bias(
    spark, school, tmp_path
):
    rng = random.Random(0)
    for student_id in range(1, 601):
        diagnostic = rng.choice([135.0, 150.0, 160.0])
        tutored = rng.random() < (0.8 if diagnostic < 140 else 0.2)
        enrollment_id = school.enroll(student_id, "TUT-1" if tutored else "LOL-1")
        school.score(enrollment_id, DIAGNOSTIC, diagnostic, "2024-02-01")
        school.score(
            enrollment_id,
            FINAL,
            (diagnostic + 165) / 2 + 3 * tutored + rng.gauss(0, 2),
            "2024-05-01",
        )
        if not tutored and student_id % 2:
            school.enroll(student_id, "TUT-1", created_on=parse_timestamp("2024-06-01"))
    (overall,) = to_records(
        gains.tutoring_effect(spark, school.write(tmp_path)).where(
            "diagnostic_band IS NULL"
        )
    )
    assert (
        overall["effect_low"] < 3 < overall["effect_high"]
        and overall["standard_error"] < 0.3
    )
    assert overall["n_tutored"] + overall["n_class_only"] == 600


def test_tutored_students_without_controls_are_counted_as_unmatched(spark):
    schema = "tutored boolean, diagnostic_score double, diagnostic_time timestamp_ntz, gain double"
    day = parse_timestamp("2024-01-01")
    students_df = create_local_df(
        spark,
        [(True, 140.0, day, 9.0), (False, 141.0, day, 5.0), (True, 170.0, day, 1.0)],
        schema,
    )
    results_by_band = {
        row.diagnostic_band: (row.n_unmatched, row.effect)
        for row in gains.estimate_treatment_effect(students_df).collect()
    }
    assert results_by_band == {140: (0, 4), 170: (1, None), None: (1, 4)}


def test_peers_are_independent_of_chunk_boundaries(spark, configure, monkeypatch):
    members_df = spark.range(12_000).selectExpr(
        "id div 20 AS enrollment_id", "string(pmod(hash(id), 60)) AS activity_name"
    )
    unchunked = to_records(peers.find_peers(members_df.distinct(), n_orders=4))
    monkeypatch.setattr(timeline, "MIN_CHUNK_ROWS", 1)
    for n_partitions in ("4", "32"):
        configure("spark.sql.shuffle.partitions", n_partitions)
        assert_same_rows(peers.find_peers(members_df.distinct(), n_orders=4), unchunked)


def test_large_drill_catalog_is_ranked_by_affinity_then_popularity(
    spark, school, tmp_path, capsys
):
    for drill_id in range(5000):
        school.add_sheet_row(
            "lesson_lists", assignment_name=f"d{drill_id:04}", category="Drill"
        )
    for enrollment_id, drill_ids in enumerate(
        [[4990, 4991, 4992, 4993, 4994], [4993, 4999], [77], [77], [55]]
    ):
        for day, drill_id in enumerate(drill_ids, 1):
            school.complete(enrollment_id, f"d{drill_id:04}", f"2024-02-0{day}")
    recommendations_df = drills.drill_recommendations(
        spark, school.write(tmp_path)
    ).orderBy("place")
    expected_names = ["d4999", "d0077", "d0055", "d0000", "d0001"]
    assert recommendations_df.collect() == [
        (0, rank, name, "d4994") for rank, name in enumerate(expected_names, 1)
    ]
    recommendations_df.explain()
    assert "Python" not in capsys.readouterr().out

"""Sketch estimates match the exact results within their stated error bounds."""

from __future__ import annotations

import pytest

from studypulse import Warehouse
from studypulse.analytics import sketches
from tests.compare import assert_same_rows, run_sql_definition, to_records, run_sql

COMPLETED_DAYS_SQL = """
    SELECT DISTINCT enrollment_id, CAST(date_completed AS DATE) AS day FROM activities
    WHERE status = 'completed' AND date_completed IS NOT NULL AND enrollment_id IS NOT NULL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, n_key_columns: int) -> dict[tuple, tuple]:
    values = [tuple(row.values()) for row in to_records(rows)]
    return {row[:n_key_columns]: row[n_key_columns:] for row in values}


def assert_estimates(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05)


def test_approx_active_learners_is_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT product_code, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT person_id) AS n
        FROM ({COMPLETED_DAYS_SQL}) JOIN enrollments USING (enrollment_id) JOIN products USING (product_id)
        WHERE person_id IS NOT NULL AND product_code IS NOT NULL
        GROUP BY CUBE (product_code, month) HAVING n > 0
    """
    assert_estimates(
        index_by_key(sketches.approx_active_learners(spark, folder), 2),
        index_by_key(run_sql(folder, exact_sql), 2),
    )


def test_approx_trailing_active_is_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH active AS ({COMPLETED_DAYS_SQL})
        SELECT d.day, count(DISTINCT enrollment_id) FILTER (a.day = d.day),
               count(DISTINCT enrollment_id) FILTER (a.day > d.day - 7), count(DISTINCT enrollment_id)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
        GROUP BY d.day
    """
    assert_estimates(
        index_by_key(sketches.approx_trailing_active(spark, folder), 1),
        index_by_key(run_sql(folder, exact_sql), 1),
    )


def test_high_cardinality_daily_sketches_have_bounded_size_and_ignore_duplicates(spark):
    activities_df = spark.range(300_000).selectExpr(
        "id % 200000 AS enrollment_id",
        "'completed' AS status",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(int(id / 100000)) AS date_completed",
    )
    sketches_df = sketches.build_daily_sketches(activities_df)
    assert all(len(row["active"]) < 70_000 for row in to_records(sketches_df))
    counts_df = sketches.count_trailing_active(sketches_df)
    assert [
        row.active_7d for row in counts_df.orderBy("day").collect()
    ] == pytest.approx([1e5, 2e5, 2e5], rel=0.05)
    union_sketches_df = sketches.build_daily_sketches(
        activities_df.union(activities_df).repartition(7)
    )
    assert_same_rows(sketches.count_trailing_active(union_sketches_df), counts_df)


def test_time_quantiles_are_within_rank_error(spark, folder):
    durations = {}
    for row in to_records(run_sql_definition(folder, "completions")):
        seconds = row["total_scored_items_time_elapsed"]
        if row["activity_name"] is not None and seconds is not None and seconds >= 0:
            durations.setdefault((row["activity_name"],), []).append(seconds)
    estimated = index_by_key(sketches.approx_time_quantiles(spark, folder), 1)
    assert estimated.keys() == durations.keys()
    for key, (n, *quantiles) in estimated.items():
        assert n == len(durations[key]) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, seconds in enumerate(sorted(durations[key]), 1)
                if seconds == value
            ]
            assert any(abs(rank - q * n) <= 0.005 * n + 1 for rank in ranks)


def test_time_quantiles_are_within_tolerance_for_large_group(spark):
    df = spark.range(500_000).selectExpr(
        "'quiz' AS activity_name", "id AS total_scored_items_time_elapsed"
    )
    assert sketches.estimate_time_quantiles(df).first()[2:] == pytest.approx(
        [250_000, 450_000, 495_000], abs=2_500
    )


def assert_heavy_enrollments(actual_df, activities_df) -> None:
    keys_df = activities_df.filter("enrollment_id IS NOT NULL").selectExpr(
        "year(loaded_at) AS year", "enrollment_id"
    )
    yearly_totals = dict(keys_df.groupBy("year").count().collect())
    heavy_hitters = index_by_key(actual_df, 2)
    for (year, enrollment_id), (n,) in index_by_key(
        keys_df.groupBy("year", "enrollment_id").count(), 2
    ).items():
        if (year, enrollment_id) in heavy_hitters:
            estimate, year_total = heavy_hitters.pop((year, enrollment_id))
            assert year_total == yearly_totals[year] and n >= 0.01 * year_total >= abs(
                estimate - n
            )
        else:
            assert n < 0.02 * yearly_totals[year]
    assert not heavy_hitters


def test_finds_heavy_hitter_enrollments(spark, folder):
    activities_df = Warehouse.open(spark, folder)["activities"]
    assert_heavy_enrollments(
        sketches.approx_heavy_enrollments(spark, folder), activities_df
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    activities_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 WHEN id < 4200 THEN -3 ELSE id END AS enrollment_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS loaded_at",
    )
    assert_heavy_enrollments(
        sketches.find_heavy_hitter_enrollments(activities_df), activities_df
    )

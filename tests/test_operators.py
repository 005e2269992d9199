"""Verify that the skew-resistant operators match the equivalent plain join, window or reference algorithm."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from studypulse.operators import bounded, timeline
from studypulse.operators.bounded import create_local_df, pin
from studypulse.operators.graph import connected_components, page_rank
from studypulse.operators.quantiles import exact_median
from studypulse.operators.ranking import first_per_group, nulls_last
from studypulse.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from studypulse.operators.two_way import LINEAR, LOGISTIC, fit_two_way
from tests.brute_force import (
    reference_components,
    reference_page_rank,
    reference_two_way_effects,
)
from tests.compare import assert_same_rows, to_records


@pytest.fixture(scope="module")
def skewed(spark):
    """Key 0 holds a third of the rows, nearly all on one day. Most values and a few keys are null."""
    return spark.range(0, 30_000, 1, 3).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN 1 + id % 499 END AS key",
        "if(id % 50 = 0, pmod(hash(id), 9), 4) AS day",
        "if(id % 7 = 0 AND id NOT BETWEEN 9000 AND 21000, pmod(hash(id, 1), 1000), NULL) AS value",
    )


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(timeline, "MIN_CHUNK_ROWS", 10)


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert hot_keys.values == (0,) and hot_keys.slices >= 4
    assert find_hot_keys(skewed.filter("key > 0"), "key").values == ()
    assert find_hot_keys(skewed.filter("key = 0"), "key").values == (0,)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, skewed, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    dim_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (-1, "e")],
        "key bigint, tag string",
    )
    salted_df = salted_join(skewed, dim_df, HotKeys("key", (0, 6, -1), 7), ["id"], how)
    assert_same_rows(salted_df, skewed.join(dim_df, "key", how))


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, HotKeys("key"), ["id"], "full")


def test_group_totals_match_window_aggregates(skewed):
    df = skewed.filter("key IS NOT NULL")
    key_window = Window.partitionBy("key")
    assert_same_rows(
        with_group_totals(
            df, ["key"], ["id"], total=(F.sum, "value"), low=(F.min, "id")
        ),
        df.withColumns(
            {
                "total": F.sum("value").over(key_window),
                "low": F.min("id").over(key_window),
            }
        ),
    )


@pytest.mark.usefixtures("small_chunks")
def test_chunked_measures_match_window_aggregates(skewed):
    df = skewed.filter("key IS NOT NULL")
    value = F.col("value")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("day", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    actual_df = timeline.with_window_measures(
        df,
        ["key"],
        ["day", "id"],
        total=timeline.sum_preceding(value),
        highest=timeline.max_preceding(value),
        latest=timeline.last_preceding(value),
        whole=timeline.group_total(value),
    )
    expected_columns = {
        "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "highest": F.max(value).over(preceding_window),
        "latest": F.last(value, ignorenulls=True).over(preceding_window),
        "whole": F.sum(value).over(key_window),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))


@pytest.mark.usefixtures("small_chunks")
def test_chunks_are_balanced_when_group_is_skewed_to_one_day(configure, skewed):
    configure("spark.sql.shuffle.partitions", "50")
    chunked_df = timeline.ChunkBoundaries.find(
        skewed, ["key"], ["day", "id"]
    ).number_chunks(skewed)
    assert (
        chunked_df.groupBy("key", timeline.CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 50
    )


@pytest.mark.usefixtures("small_chunks")
def test_exact_median_matches_builtin_median(skewed):
    df = skewed.filter("key IS NOT NULL")
    expected_df = df.groupBy("key").agg(F.median("value").alias("middle")).dropna()
    assert_same_rows(exact_median(df, ["key"], "value", "middle"), expected_df)


def test_first_per_group_returns_whole_row_with_nulls_last(spark):
    df = create_local_df(
        spark,
        [(1, None, "a"), (1, 9, None), (2, None, "b")],
        "key int, time int, tag string",
    )
    expected = [
        {"key": 1, "time": 9, "tag": None},
        {"key": 2, "time": None, "tag": "b"},
    ]
    assert_same_rows(first_per_group(df, ["key"], nulls_last("time")), expected)


def test_pin_returns_none_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_PINNED_ROWS", 5)
    assert pin(spark.range(5)).count() == 5
    assert pin(spark.range(6)) is None


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(900, leaf) for leaf in range(500, 800)],
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (999, 999)]
    actual_df = connected_components(
        create_local_df(spark, edges, "node bigint, peer bigint")
    )
    expected = [
        {"node": node, "component": root}
        for node, root in reference_components(edges).items()
        if node != root
    ]
    assert_same_rows(actual_df, expected)


def test_page_rank_handles_cycles_self_loops_and_dangling_nodes(spark):
    edges = [
        ("a", "b", 0.5),
        ("a", "c", 0.5),
        ("b", "a", 0.9),
        ("b", "b", 0.1),
        ("d", "a", 0.3),
        ("d", "e", 0.7),
    ]
    ranks_df = page_rank(
        create_local_df(spark, edges, "node string, peer string, share double")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(edges), abs=1e-7
    )


@pytest.mark.parametrize("link", [LINEAR, LOGISTIC], ids=["linear", "logistic"])
def test_two_way_effects_reach_the_optimum_even_for_isolated_learners(spark, link):
    rng = random.Random(0)
    cells = [
        (learner, f"item {i}", 10, rng.randint(0, 10))
        for learner in range(30)
        for i in rng.sample(range(8), 4)
    ]
    cells.append((100, "taken by one", 200, 200))
    cells_df = create_local_df(
        spark, cells, "learner int, item string, trials int, outcome int"
    )
    learners, items = fit_two_way(cells_df, link, penalty=1)
    fitted = {
        row.get("learner", row.get("item")): row["effect"]
        for row in to_records(learners) + to_records(items)
    }
    assert fitted == pytest.approx(
        reference_two_way_effects(cells, link is LOGISTIC, 1), abs=1e-6
    )


def test_two_way_effects_reach_the_optimum_beside_very_heavy_cells(spark):
    rng = random.Random(1)
    cells = [
        (learner, f"item {i}", 10, rng.randint(0, 10))
        for learner in range(50)
        for i in rng.sample(range(9), 4)
    ]
    for learner, trials in enumerate([10**5, 10**8] * 20, start=30):
        cells.append(
            (
                learner,
                f"own set {learner}",
                trials,
                round(trials * rng.uniform(0.1, 0.9)),
            )
        )
    cells_df = create_local_df(
        spark, cells, "learner int, item string, trials long, outcome long"
    )
    learners, items = fit_two_way(cells_df, LOGISTIC, penalty=1)
    assert dict(learners.collect() + items.collect()) == pytest.approx(
        reference_two_way_effects(cells, True, 1), abs=1e-6
    )


def test_two_way_fit_does_not_write_parquet_per_iteration(spark, monkeypatch):
    rng, written_paths = random.Random(2), []
    cells = [
        (learner, f"item {i}", 20, rng.randint(0, 20))
        for learner in range(90)
        for i in rng.sample(range(30), 3)
    ]
    cells += [
        (i % 9, f"own set {i}", 12, rng.randint(0, 12)) for i in range(40)
    ] + cells[:2]

    def parquet_spy(writer, path, original_parquet=DataFrameWriter.parquet):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    cells_df = create_local_df(
        spark, cells, "learner int, item string, trials int, outcome int"
    )
    learners, items = fit_two_way(cells_df, LOGISTIC, penalty=1)
    assert dict(learners.collect() + items.collect()) == pytest.approx(
        reference_two_way_effects(cells, True, 1), abs=1e-6
    )
    # Expect one write each for the shared items, the cells by learner and the effects.
    assert len(written_paths) == 3


def test_two_way_effects_reach_the_optimum_when_shared_items_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_KEYS", 3)
    test_two_way_effects_reach_the_optimum_beside_very_heavy_cells(spark)

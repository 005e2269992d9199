"""Recommend drills using item-to-item co-occurrence in learners' practice histories.

The model is a table of each drill's nearest neighbours, so it scales to any number of drills in the control sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed
from studypulse.operators.ranking import top_per_group
from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.operators.timeline import with_window_measures, sum_preceding
from studypulse.session import shuffle_partitions
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.inputs import Inputs
from studypulse.storage.folders import materialize

DRILL_CATEGORY = "Drill"
# Two drills co-occur if they are at most this many positions apart in a learner's history.
_CONTEXT = 6


def get_listed_drills(sheet: ControlSheet) -> DataFrame:
    """Return each distinct ``activity_name`` that the lookup table lists as a drill."""
    drills = sheet.lookup().filter(F.col("category") == DRILL_CATEGORY)
    return drills.select(F.col("assignment_name").alias("activity_name")).distinct()


def build_drill_histories(activities: DataFrame, drills: DataFrame) -> DataFrame:
    """Build each enrollment's ``history``: its distinct drills in order of first completion."""
    ordered_drills = F.sort_array(
        F.collect_list(F.struct("first_done", "activity_name"))
    )["activity_name"]
    return (
        activities.filter(
            is_completed()
            & F.isnotnull("enrollment_id")
            & F.isnotnull("date_completed")
        )
        .join(drills, "activity_name", "left_semi")
        .groupBy("enrollment_id", "activity_name")
        .agg(F.min("date_completed").alias("first_done"))
        .groupBy("enrollment_id")
        .agg(ordered_drills.alias("history"))
    )


def hold_out_latest(histories: DataFrame, min_length: int = 5) -> DataFrame:
    """Move the latest drill to ``held_out`` for evaluation, in histories with at least ``min_length`` drills."""
    history = F.col("history")
    held_out = F.when(F.size(history) >= min_length, F.element_at(history, -1))
    return histories.withColumns(
        {"held_out": held_out, "history": F.array_except(history, F.array(held_out))}
    )


def compute_drill_affinities(histories: DataFrame, top_k: int = 50) -> DataFrame:
    """Return the ``top_k`` neighbours of each ``drill`` by ``affinity`` (co-occurrence normalized by popularity)."""
    exploded_df = histories.select(
        "history", F.posexplode("history").alias("position", "first")
    )
    pairs = exploded_df.select(
        "first",
        F.explode(F.slice("history", F.col("position") + 2, _CONTEXT)).alias("second"),
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, first, second, second, first) AS (drill, activity_name)"
    )
    counts = materialize(
        symmetric_pairs.groupBy("drill", "activity_name").count(), "drill-pairs"
    )
    weighted_df = counts
    for key in ("drill", "activity_name"):
        weighted_df = weighted_df.join(
            counts.groupBy(key).agg(F.sqrt(F.sum("count")).alias(f"{key}_weight")), key
        )
    scores = weighted_df.selectExpr(
        "drill",
        "activity_name",
        "count / drill_weight / activity_name_weight AS affinity",
    )
    return top_per_group(
        scores, ["drill"], [F.desc("affinity"), "activity_name"], top_k
    ).drop("place")


def rank_by_popularity(histories: DataFrame, drills: DataFrame) -> DataFrame:
    """Assign each drill a 0-based ``rank`` by descending number of histories containing it, breaking ties by name."""
    occurrences = histories.select(
        F.explode("history").alias("activity_name")
    ).unionByName(drills)
    counts = occurrences.groupBy("activity_name").agg(
        (-F.count("*")).alias("rarity"), F.lit(0).alias("all")
    )
    ranked_df = with_window_measures(
        counts, ["all"], ["rarity", "activity_name"], rank=sum_preceding(F.lit(1))
    )
    return ranked_df.select("activity_name", "rank")


def recommend(
    learners: DataFrame, affinities: DataFrame, popularity: DataFrame, n: int = 5
) -> DataFrame:
    """Return each learner's top ``n`` unseen drills, ranked by total affinity to the drills in their ``history``.

    Remaining slots fall back to popular drills. Considering only the ``n + size(history)`` most popular
    is enough to leave ``n`` unseen candidates.
    """
    seen_df = learners.select("enrollment_id", F.explode("history").alias("drill"))
    ranks = learners.select(
        "enrollment_id",
        F.explode(F.sequence(F.lit(0), F.size("history") + n - 1)).alias("rank"),
    )
    candidates = seen_df.select(
        "enrollment_id",
        F.col("drill").alias("activity_name"),
        F.lit(True).alias("tried"),
    )
    for left_df, right_df, join_key in (
        (seen_df, affinities, "drill"),
        (ranks, popularity, "rank"),
    ):
        joined_df = salted_join(
            left_df, right_df, find_hot_keys(left_df, join_key), ["enrollment_id"]
        )
        candidates = candidates.unionByName(joined_df, allowMissingColumns=True)
    # Sum scaled integers so that the total is order-independent and ties break deterministically across runs.
    total_affinity = F.sum((F.col("affinity") * 1e12).cast("long"))
    unseen_df = (
        candidates.groupBy("enrollment_id", "activity_name")
        .agg(
            total_affinity.alias("pull"),
            F.min("rank").alias("rank"),
            F.count("tried").alias("tried"),
        )
        .filter("tried = 0")
    )
    sort_keys = [F.desc_nulls_last("pull"), F.asc_nulls_last("rank"), "activity_name"]
    return top_per_group(unseen_df, ["enrollment_id"], sort_keys, n).select(
        "enrollment_id", "place", "activity_name"
    )


def drill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five drills per enrollment with at least five completed, alongside its held-out latest drill."""
    inputs = Inputs.open(spark, data_dir)
    drills = get_listed_drills(inputs.sheet)
    histories = build_drill_histories(
        inputs.warehouse["activities"], inputs.sheet.for_join(drills)
    )
    # Each history explodes into many candidates, so partitioning by input size would create too few tasks.
    histories = hold_out_latest(histories).repartition(
        shuffle_partitions(spark), "enrollment_id"
    )
    histories = materialize(histories, "histories")
    learners = histories.filter("held_out IS NOT NULL")
    affinities = materialize(compute_drill_affinities(histories), "affinities")
    recommendations = recommend(
        learners, affinities, rank_by_popularity(histories, drills)
    )
    return recommendations.join(
        learners.select("enrollment_id", "held_out"), "enrollment_id"
    )

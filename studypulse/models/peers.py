"""Find enrollments that covered nearly the same material, without comparing all pairs.

Enrollments are sorted by MinHash signature in several independent orderings. Similar sets tend to
sort close together, so each is compared only with the next few. The cost stays linear even when
thousands of sets are identical. Candidate generation is approximate, but every reported Jaccard
similarity is exact.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from studypulse.functions.measures import is_completed
from studypulse.operators.bounded import create_local_df
from studypulse.operators.ranking import top_per_group
from studypulse.operators.timeline import CHUNK_COLUMN, ChunkBoundaries
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize

# The most frequent activity names are stored in a bitset of this many 64-bit words, keeping row size fixed.
_WORDS = 10
_NUM_MIN_HASHES = 48
_SIGNATURE_LENGTH = 6


def find_peers(
    members: DataFrame,
    n_peers: int = 3,
    min_size: int = 10,
    n_orders: int = 24,
    reach: int = 2,
) -> DataFrame:
    """Return each enrollment's most similar peers, given distinct ``(enrollment_id, activity_name)`` rows.

    Each set is compared with the ``reach`` sets on either side of it in each of ``n_orders`` orderings.
    Increasing either improves recall. The result does not depend on how the data are partitioned.
    """
    members = materialize(members, "members")
    activity_counts = members.groupBy("activity_name").count().filter("count > 1")
    top_activities = activity_counts.orderBy(F.desc("count"), "activity_name").take(
        64 * _WORDS
    )
    bit_positions = [(row.activity_name, bit) for bit, row in enumerate(top_activities)]
    bit_lookup = create_local_df(
        members.sparkSession, bit_positions, "activity_name string, bit int"
    )
    indexed_members = members.join(F.broadcast(bit_lookup), "activity_name", "left")

    sets = materialize(_summarise_sets(indexed_members, min_size), "sets")
    pairs = materialize(_candidate_pairs(sets, n_orders, reach), "pairs")
    rare_df = (
        indexed_members.filter("bit IS NULL")
        .drop("bit")
        .join(activity_counts, "activity_name", "left_semi")
    )
    intersection_size = F.col("shared") + F.coalesce("count", F.lit(0))
    symmetric_pairs = (
        pairs.join(_count_rare_overlap(pairs, rare_df), ["smaller", "larger"], "left")
        .filter(intersection_size > 0)
        .withColumn(
            "similarity", intersection_size / (F.col("sizes") - intersection_size)
        )
        .selectExpr(
            "stack(2, smaller, larger, larger, smaller) AS (enrollment_id, peer_id)",
            "similarity",
        )
    )
    top_peers = top_per_group(
        symmetric_pairs, ["enrollment_id"], [F.desc("similarity"), "peer_id"], n_peers
    )
    return top_peers.select("enrollment_id", "peer_id", "place", "similarity")


def _summarise_sets(indexed_members: DataFrame, min_size: int) -> DataFrame:
    """Compute ``size``, the frequent-activity bitset ``words`` and ``min_hashes`` for sets of at least ``min_size``."""
    words = [
        f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(_WORDS)
    ]
    min_hashes = [f"min(hash({seed}, name_hash))" for seed in range(_NUM_MIN_HASHES)]
    return (
        indexed_members.withColumn("name_hash", F.xxhash64("activity_name"))
        .groupBy("enrollment_id")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.expr, words)).alias("words"),
            F.array(*map(F.expr, min_hashes)).alias("min_hashes"),
        )
        .filter(F.col("size") >= min_size)
    )


def _candidate_pairs(sets: DataFrame, n_orders: int, reach: int) -> DataFrame:
    """Return distinct pairs that are neighbours in any ordering, with their summed sizes and bitset overlap.

    Large orderings are split into chunks. A second window over only the rows at the ends of each chunk
    finds pairs that span a boundary, since those rows are as far apart there as in the full ordering.
    """
    rng = random.Random(0)
    hashes = [f"min_hashes[{position}]" for position in range(_NUM_MIN_HASHES)]
    signatures = [
        F.expr(f"array({', '.join(rng.sample(hashes, _SIGNATURE_LENGTH))})")
        for _ in range(n_orders)
    ]
    exploded = sets.select(
        "*", F.posexplode(F.array(*signatures)).alias("ordering", "signature")
    )
    # Break ties differently in each ordering so that identical sets get different neighbours.
    exploded = exploded.withColumn("lot", F.xxhash64("ordering", "enrollment_id"))
    order_by = ("signature", "size", "lot")
    current = F.struct("size", "enrollment_id", "words", CHUNK_COLUMN)

    def lead_rows(window: WindowSpec) -> Column:
        return F.array(
            *[F.lead(current, offset).over(window) for offset in range(1, reach + 1)]
        )

    by_chunk = Window.partitionBy("ordering", CHUNK_COLUMN).orderBy(*order_by)
    chunked = ChunkBoundaries.find(exploded, ["ordering"], order_by).number_chunks(
        exploded
    )
    within = chunked.withColumns(
        {"following": lead_rows(by_chunk), "position": F.row_number().over(by_chunk)}
    )
    boundary_rows = within.filter(
        (F.col("position") <= reach) | F.col("following")[reach - 1].isNull()
    )
    across = boundary_rows.withColumn(
        "following", lead_rows(Window.partitionBy("ordering").orderBy(*order_by))
    )
    within, across = (
        df.select(current.alias("a"), F.explode("following").alias("b"))
        for df in (within, across)
    )
    return (
        within.filter("b IS NOT NULL")
        .union(across.filter(f"a.{CHUNK_COLUMN} <> b.{CHUNK_COLUMN}"))
        .selectExpr(
            "least(a, b).enrollment_id AS smaller",
            "greatest(a, b).enrollment_id AS larger",
            "a.size + b.size AS sizes",
            " + ".join(
                f"bit_count(a.words[{word}] & b.words[{word}])"
                for word in range(_WORDS)
            )
            + " AS shared",
        )
        .distinct()
    )


def _count_rare_overlap(pairs: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Count each pair's shared activities outside the bitset. Only the smaller set is expanded and looked up."""
    probes = pairs.join(
        rare_df.withColumnRenamed("enrollment_id", "smaller"), "smaller"
    )
    hits = probes.join(
        rare_df.withColumnRenamed("enrollment_id", "larger"),
        ["larger", "activity_name"],
        "left_semi",
    )
    return hits.groupBy("smaller", "larger").count()


def similar_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's three most similar peers by completed activities, for forming study groups."""
    completed = Warehouse.open(spark, data_dir)["activities"].filter(is_completed())
    return find_peers(
        completed.select("enrollment_id", "activity_name").dropna().distinct()
    )

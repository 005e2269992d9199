"""Salted joins and group aggregates that spread a hot key over many tasks.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and never
splits a window or an aggregate. These operators do not depend on the shape of the plan. Salts are
deterministic and independent of row order, so a retried task sends each row to the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.session import shuffle_partitions
from studypulse.storage.folders import input_size_exceeds

SPLITS_PER_PARTITION = 4
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20
_MAX_HOT_KEYS = 1_000
_TINY_TABLE_BYTES = 1 << 20


def target_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits needed for hash partitioning to balance the shuffle partitions."""
    return SPLITS_PER_PARTITION * shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """Join key values that are too frequent for one task, and the number of salt buckets to split them into."""

    key: str
    values: tuple = ()
    slices: int = 1


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate the hot values of ``key`` from a sample of that column.

    The estimate only affects partitioning: join results are exact with any set of hot keys.
    """
    return find_hot_keys_by_column(df, key)[key]


def find_hot_keys_unless_tiny(df: DataFrame, key: str) -> HotKeys:
    """Find hot keys in a materialized table, skipping the Spark job if the table easily fits in one task."""
    return (
        find_hot_keys(df, key)
        if input_size_exceeds(df, _TINY_TABLE_BYTES)
        else HotKeys(key)
    )


def find_hot_keys_by_column(df: DataFrame, *keys: str) -> dict[str, HotKeys]:
    """Estimate the hot values of several columns in one pass."""
    sample = df.select(*keys).sample(fraction=_SAMPLE_FRACTION, seed=0)
    counts = sample.groupingSets([[], *[[key] for key in keys]], *keys).count()
    # The largest count comes from the empty grouping set and equals the sample size.
    top_rows = counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    sample_size = top_rows[0]["count"] if top_rows else 0
    split_size = max(
        sample_size / target_split_count(df.sparkSession), _MIN_SAMPLE_COUNT
    )

    def get_hot_keys(key: str) -> HotKeys:
        hot_counts = {
            row[key]: row["count"]
            for row in top_rows
            if row[key] is not None and row["count"] > split_size
        }
        return HotKeys(
            key,
            tuple(hot_counts),
            math.ceil(max(hot_counts.values(), default=1) / split_size),
        )

    return {key: get_hot_keys(key) for key in keys}


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    salt_columns: Sequence[Column | str],
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on ``hot_keys.key`` and ``also_on``, salting hot fact rows with the hash of ``salt_columns``.

    Only dimension rows with hot keys are replicated, once per salt bucket. For joins that keep
    unmatched facts, null keys are salted as well.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched dimension rows.")
    if not hot_keys.values and how in ("inner", "left_semi"):
        return facts.join(dimension, [hot_keys.key, *also_on], how)
    join_key = F.col(hot_keys.key)
    salt_hash = F.hash(*salt_columns)
    n_buckets = F.when(join_key.isin(*hot_keys.values), hot_keys.slices).otherwise(1)
    salted = facts.withColumn(
        "_salt",
        F.when(join_key.isNull(), salt_hash).otherwise(F.pmod(salt_hash, n_buckets)),
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [hot_keys.key, *also_on, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row without shuffling a whole group to one partition.

    Each total is ``name=(aggregate, value)``, where the aggregate can be applied to its own results:
    ``F.sum``, ``F.min`` or ``F.max``. Groups are partially aggregated by salt bucket, so the window
    processes only one row per bucket. Keys must not be null.
    """
    salt = F.pmod(F.hash(*salt_columns), F.lit(target_split_count(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *[aggregate(value).alias(name) for name, (aggregate, value) in totals.items()]
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: aggregate(name).over(window) for name, (aggregate, _) in totals.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).select(*df.columns, *totals)

"""Exact ranks and medians from a histogram, without holding a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypulse.operators.timeline import (
    group_total,
    with_window_measures,
    sum_preceding,
)


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and non-null value, with ``n_equal``, ``n_below`` and the group's ``n_values``."""
    histogram = (
        df.dropna(subset=[value_column])
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("n_equal"))
    )
    freq = F.col("n_equal")
    return with_window_measures(
        histogram,
        keys,
        [value_column],
        n_below=sum_preceding(freq),
        n_values=group_total(freq),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return each group's median, averaging the middle two for an even count. Groups without values are omitted."""
    midpoint = F.col("n_values") / 2
    spans_midpoint = (F.col("n_below") <= midpoint) & (
        F.col("n_below") + F.col("n_equal") >= midpoint
    )
    middle_values = cumulative_counts(df, keys, value_column).filter(spans_midpoint)
    return middle_values.groupBy(*keys).agg(F.avg(value_column).alias(output_column))

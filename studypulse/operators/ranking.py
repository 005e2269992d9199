"""Select the first, last or top-k rows of each group.

Rows are pruned map-side before the shuffle, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build a single sort key that orders by these columns ascending, with nulls last."""
    fields = [f"`{name}` IS NULL AS `{name}_missing`, `{name}`" for name in columns]
    return F.expr(f"struct({', '.join(fields)})")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the smallest ``order_by`` value in each group."""
    return _select_one_per_group(df, keys, lambda row: F.min_by(row, order_by))


def last_per_group(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the largest ``order_by`` value in each group."""
    return _select_one_per_group(df, keys, lambda row: F.max_by(row, order_by))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows, numbered from 1 in the ``place`` column.

    Spark optimizes the row number filter into a map-side limit per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _select_one_per_group(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[Column], Column]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(aggregate(F.struct(*value_columns)).alias("_row"))
    return selected.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )

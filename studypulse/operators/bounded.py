"""Helpers for small DataFrames, with size checks for collecting and broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PINNED_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_KEYS = 1_000_000


def pin(rows: DataFrame) -> DataFrame | None:
    """Snapshot a small DataFrame as a local relation, or return ``None`` if it exceeds the size limits.

    The result is safe to broadcast or collect, and does not change if the source is modified
    while a job runs.
    """
    table = rows.limit(MAX_PINNED_ROWS + 1).toArrow()
    if table.num_rows > MAX_PINNED_ROWS or table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return rows.sparkSession.createDataFrame(table, rows.schema)


def is_broadcastable(count: int) -> bool:
    """Return whether ``count`` rows can be broadcast, assuming only a few numeric columns."""
    return count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of keys and add a broadcast hint if it is small enough."""
    return F.broadcast(keys) if is_broadcastable(keys.count()) else keys


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute global aggregates and return them as a dict keyed by name."""
    return (
        rows.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .first()
        .asDict()
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows. Using Arrow avoids a Python worker and preserves size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty local relation, so that the optimizer can eliminate joins and unions with it."""
    return create_local_df(spark, [], schema)

"""Ordered windows (lag, running total, as-of) over groups that may be too large for one task.

A standard window sorts a whole group in one task. Here, large groups are split into consecutive chunks
of roughly equal size. Each chunk is windowed independently, then merged with carryover values from
a table with one summary row per chunk. The result is identical to that of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from studypulse.operators.skew import target_split_count
from studypulse.storage.folders import materialize

CHUNK_COLUMN = "_chunk"
MIN_CHUNK_ROWS = 10_000
_SAMPLES_PER_CHUNK = 8


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate that can be computed per chunk and merged across chunks."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_chunk: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.over_rows(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )


def sum_preceding(value: Column) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, which is 0 for the first row."""
    return WindowMeasure(
        value,
        over_rows=F.sum,
        over_chunk=lambda values, _: F.sum(values),
        merge=lambda carryover, local: F.coalesce(carryover, F.lit(0))
        + F.coalesce(local, F.lit(0)),
    )


def max_preceding(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows, which is null for the first row."""
    return WindowMeasure(
        value,
        over_rows=F.max,
        over_chunk=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def last_preceding(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in preceding rows, for lags and as-of lookups."""
    return WindowMeasure(
        value,
        over_rows=lambda values: F.last(values, ignorenulls=True),
        over_chunk=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=lambda carryover, local: F.coalesce(local, carryover),
    )


def group_total(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group, including the current and following rows."""
    return WindowMeasure(
        value,
        over_rows=F.sum,
        over_chunk=lambda values, _: F.sum(values),
        merge=F.coalesce,
        frame_end=Window.unboundedFollowing,
    )


@dataclass(frozen=True)
class ChunkBoundaries:
    """Range boundaries that split a table's large groups into chunks.

    Boundaries are sampled rows, so they follow the data distribution even when most of a group falls on
    one day. Their number scales with the shuffle partition count, not the table size. They only affect
    partitioning; ``with_window_measures`` gives the same result with any boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    count: int = 0
    points: Column | None = None
    group_hashes: Sequence[int] = ()

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> ChunkBoundaries:
        """Choose chunk boundaries by sampling ``rows``, which should be cheap to rescan."""
        n_rows = rows.count()
        if n_rows <= MIN_CHUNK_ROWS:
            return cls(keys, order_by)
        chunk_size = max(n_rows / target_split_count(rows.sparkSession), MIN_CHUNK_ROWS)
        sample = rows.select(*keys, *order_by).sample(
            fraction=min(_SAMPLES_PER_CHUNK / chunk_size, 1.0), seed=0
        )
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        n_boundaries, boundaries_json, group_hashes = (
            sample.withColumn("_position", position)
            .filter(F.col("_position") % _SAMPLES_PER_CHUNK == 0)
            .agg(
                F.count("*"),
                F.to_json(F.collect_list(F.struct(*keys, *order_by))),
                F.collect_set(F.xxhash64(*keys)),
            )
            .first()
        )
        boundaries = F.sort_array(
            F.from_json(F.lit(boundaries_json), ArrayType(sample.schema))
        )
        return cls(keys, order_by, n_boundaries, boundaries, group_hashes)

    def in_large_group(self) -> Column:
        """Return a predicate for rows whose group is split into chunks."""
        return F.xxhash64(*self.keys).isin(*self.group_hashes)

    def number_chunks(self, rows: DataFrame) -> DataFrame:
        """Add ``CHUNK_COLUMN``, which increases in sort order within large groups and is constant in the others.

        Its value is the number of boundaries at or before the row, found by binary search. The search is
        unrolled so that Spark can generate code for it, whereas a lambda would be interpreted.
        """
        sort_key = F.struct(*self.keys, *self.order)
        chunk_index = F.col(CHUNK_COLUMN)
        rows = rows.withColumn(
            CHUNK_COLUMN, F.when(self.in_large_group(), 0).otherwise(self.count)
        )
        for stride in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            reached_boundary = F.get(self.points, chunk_index + stride - 1) <= sort_key
            rows = rows.withColumn(
                CHUNK_COLUMN,
                chunk_index + F.when(reached_boundary, stride).otherwise(0),
            )
        return rows


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group's rows sorted ascending by ``order_by``.

    Keys must not be null, and ``order_by`` must uniquely identify the rows within a group.
    """
    materialized = materialize(rows, "timeline")
    boundaries = ChunkBoundaries.find(materialized, keys, order_by)
    within_chunk = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    local_measures = {
        name: measure.over(measure.value, within_chunk)
        for name, measure in measures.items()
    }
    carryover = F.broadcast(
        _compute_chunk_carryover(materialized, boundaries, measures)
    )
    merged = [
        measure.merge(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        for name, measure in measures.items()
    ]
    windowed = boundaries.number_chunks(materialized).withColumns(local_measures)
    return windowed.join(carryover, [*keys, CHUNK_COLUMN], "left").select(
        *rows.columns, *merged
    )


def _compute_chunk_carryover(
    rows: DataFrame, boundaries: ChunkBoundaries, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one carryover row per chunk of a large group: at most two per boundary, regardless of table size."""
    sort_key = F.struct(*boundaries.order)
    summaries = (
        boundaries.number_chunks(rows.filter(boundaries.in_large_group()))
        .groupBy(*boundaries.keys, CHUNK_COLUMN)
        .agg(
            *[
                measure.over_chunk(measure.value, sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    across_chunks = Window.partitionBy(*boundaries.keys).orderBy(CHUNK_COLUMN)
    carryover = {
        f"_carried_{name}": measure.over(F.col(name), across_chunks)
        for name, measure in measures.items()
    }
    return summaries.withColumns(carryover).drop(*measures)

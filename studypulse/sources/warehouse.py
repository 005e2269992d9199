"""Access to the school's nine warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import timestamp_ntz_literal
from studypulse.operators.skew import HotKeys, find_hot_keys_by_column, salted_join
from studypulse.session import once
from studypulse.sources.readers import TableReader, parquet_reader
from studypulse.sources.schemas import WAREHOUSE_SCHEMAS

# Tables that record each row's load time in ``loaded_at``.
LOADED_TABLES = ("activities", "current_scores")


class LoadPeriod(NamedTuple):
    """A half-open interval ``[start, end)`` of load times; ``None`` leaves that side unbounded."""

    start: datetime | None
    end: datetime | None

    def holds_row(self) -> Column:
        """Return a predicate that is true when ``loaded_at`` falls within the period."""
        start_filter = (
            F.col("loaded_at") >= timestamp_ntz_literal(self.start)
            if self.start
            else F.lit(True)
        )
        return (
            start_filter & (F.col("loaded_at") < timestamp_ntz_literal(self.end))
            if self.end
            else start_filter
        )


def get_latest_load_time(df: DataFrame) -> datetime | None:
    """Return the maximum ``loaded_at``, or ``None`` if the DataFrame is empty."""
    max_loaded_at = df.agg(F.max("loaded_at").cast("string")).first()[0]
    return max_loaded_at and datetime.fromisoformat(max_loaded_at)


class Warehouse:
    """Access to tables by name, as in ``warehouse["activities"]``. Each is opened lazily on first use.

    If the activities are a subset of a parent warehouse's, pass the parent as ``whole`` to reuse its hot keys.
    """

    def __init__(self, reader: TableReader, whole: Warehouse | None = None):
        self._read = cache(reader)
        self._whole = whole
        self._hot_keys: dict[str, HotKeys] | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Open the warehouse from a folder of Parquet tables."""
        return cls(parquet_reader(spark, folder))

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(table)

    def open_all(self) -> dict[str, DataFrame]:
        """Open and return all nine tables so that a missing table or schema mismatch fails before any write."""
        return {name: self[name] for name in WAREHOUSE_SCHEMAS}

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a warehouse with the given tables replaced."""
        parent = None if "activities" in overrides else self
        return Warehouse(
            lambda name: overrides[name] if name in overrides else self[name], parent
        )

    def narrowed(self, build_activities: Callable[[], DataFrame]) -> Warehouse:
        """Return a warehouse restricted to a subset of the activities, built lazily on first use.

        The subset is scanned for hot keys only if this warehouse has not already computed its own.
        """
        get_subset = once(build_activities)
        parent = self if self._hot_keys else None
        return Warehouse(
            lambda name: get_subset() if name == "activities" else self[name], parent
        )

    def for_writing(self) -> Warehouse:
        """Return a warehouse with activities repartitioned if a write would otherwise leave most cores idle.

        One core is reserved for small jobs that run concurrently with the write. Large tables are never affected.
        """
        activities_df = self["activities"]
        n_tasks = activities_df.sparkSession.sparkContext.defaultParallelism - 1
        if 2 * activities_df.rdd.getNumPartitions() > n_tasks:
            return self
        return Warehouse(
            lambda name: (
                activities_df.repartition(n_tasks)
                if name == "activities"
                else self[name]
            ),
            self,
        )

    def as_of(self, load_time: datetime) -> Warehouse:
        """Return a point-in-time view with the loads up to and including ``load_time``."""
        return self.with_loads(F.col("loaded_at") <= timestamp_ntz_literal(load_time))

    def before(self, load_time: datetime) -> Warehouse:
        """Return a point-in-time view with the loads strictly before ``load_time``."""
        return self.with_loads(F.col("loaded_at") < timestamp_ntz_literal(load_time))

    def with_loads(self, condition: Column) -> Warehouse:
        """Return a warehouse filtered by a ``loaded_at`` condition. Tables without that column are unchanged."""
        return Warehouse(
            lambda name: (
                self[name].filter(condition) if name in LOADED_TABLES else self[name]
            ),
            self,
        )

    def with_activities(self, condition: Column) -> Warehouse:
        """Return a warehouse with the activities filtered by ``condition``."""
        return Warehouse(
            lambda name: (
                self[name].filter(condition) if name == "activities" else self[name]
            ),
            self,
        )

    @property
    def hot_keys(self) -> dict[str, HotKeys]:
        """Skewed IDs with too many activity rows for one task: shared logins and heavily duplicated attempts."""
        if self._hot_keys is None and self._whole is not None:
            self._hot_keys = self._whole.hot_keys
        elif self._hot_keys is None:
            self._hot_keys = find_hot_keys_by_column(
                self["activities"], "enrollment_id", "activity_id"
            )
        return self._hot_keys

    def join_enrollments(
        self, activities_df: DataFrame, enrollments_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join activities to enrollment data on ``enrollment_id``, salting hot keys."""
        return salted_join(
            activities_df,
            enrollments_df,
            self.hot_keys["enrollment_id"],
            self._spread_by(),
            how,
        )

    def join_attempts(
        self, activities_df: DataFrame, attempts_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join activities to attempt data on the attempt key, salting hot keys."""
        hot_keys = self.hot_keys["activity_id"]
        return salted_join(
            activities_df,
            attempts_df,
            hot_keys,
            self._spread_by(),
            how,
            also_on=["history_db_id"],
        )

    def _spread_by(self) -> list[Column | str]:
        # Exact duplicates can only be told apart by partition ID. Salting on it blocks predicate
        # pushdown for later filters, so it is included only when ``activity_id`` has hot keys.
        return (
            ["activity_id", F.spark_partition_id()]
            if self.hot_keys["activity_id"].values
            else ["activity_id"]
        )

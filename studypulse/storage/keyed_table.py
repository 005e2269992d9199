"""A Parquet table with upsert support, for clusters without a table format that offers MERGE."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from studypulse.operators.bounded import create_empty_df
from studypulse.operators.sieve import BloomFilter, should_use_bloom_filter
from studypulse.operators.stacking import union_all
from studypulse.storage.folders import (
    ManagedFolders,
    list_child_names,
    read_text,
    write_text,
)

_RUN_FOLDER_PATTERN = re.compile(r"(\d{20})-(\d{20})")
_COMMIT_FILE = "_commit.json"
# Above this many distinct leading keys, a lookup prunes files by min/max range only.
_MAX_LISTED_KEYS = 10_000


class _SortedRun(NamedTuple):
    """A sorted run covering versions ``first`` to ``last``. Each file entry is (name, min key, max key, has nulls)."""

    first: int
    last: int
    folder: str
    n_rows: int
    files: list[list]
    schema: dict
    note: dict


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of runs sorted by key, where newer runs supersede older rows with the same key.

    Each upsert writes a run to a new folder and leaves existing runs unchanged, so an interrupted write
    leaves the previous version readable. Once there are ``max_runs`` runs, the newest are compacted,
    along with each older run that is at most twice their combined size. The base run is therefore
    rewritten only when the changes reach half its size. Concurrent writers are not supported.

    Without a ``schema`` the table cannot be read before its first upsert.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None
    keys: Sequence[str]
    max_runs: int = 8
    _own: ManagedFolders = field(
        default_factory=ManagedFolders, init=False, compare=False, repr=False
    )

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table has never been written."""
        runs = self._runs()
        return runs[-1].last if runs else None

    def note(self) -> dict:
        """Return the user metadata committed with the latest version."""
        runs = self._runs()
        return runs[-1].note if runs else {}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._live_rows(self._runs(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only the keys in ``keys_df``, pruning files by the leading key."""
        runs = self._runs(before)
        if not runs:
            return self._live_rows(runs)
        might_contain = self._file_test(keys_df)
        pruned_runs = [
            run._replace(files=[file for file in run.files if might_contain(*file[1:])])
            for run in runs
        ]
        distinct_keys_df = keys_df.select(self._key().alias("_wanted")).distinct()
        return self._live_rows(pruned_runs).join(
            distinct_keys_df, self._key() == F.col("_wanted"), "left_semi"
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        clear: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Replace all stored rows for the keys in ``df`` or ``clear`` with ``df``. Key matching is null-safe.

        Versions must increase. Writing a version the table has already reached is a no-op, which makes
        micro-batch replays idempotent. ``version`` defaults to the next available one.
        """
        runs = self._runs()
        next_version = runs[-1].last + 1 if runs else 0
        if version is not None and version < next_version:
            return
        if len(runs) >= self.max_runs:
            self._merge_newest(runs)
        changes_df = df.withColumn("_is_row", F.lit(True))
        if clear is not None:
            tombstones_df = clear.select(*self.keys, F.lit(False).alias("_is_row"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            changes_df,
            next_version,
            next_version if version is None else version,
            note or {},
        )

    def remove_obsolete(self) -> None:
        """Delete the ``obsolete_folders`` written by this instance. Their versions can no longer be read."""
        self._own.remove(self.spark, self.obsolete_folders())

    def obsolete_folders(self) -> list[str]:
        """List the folders that neither the current nor the previous version references."""
        referenced_folders = {
            run.folder for run in self._runs() + self._runs(before=self.version())
        }
        return [
            folder
            for _, _, folder in self._folders()
            if folder not in referenced_folders
        ]

    def _key(self) -> Column:
        return F.struct(*self.keys)

    def _leading_key(self, df: DataFrame) -> Column:
        """Cast the first key column to long or string, so it sorts consistently across Spark, JSON and Python."""
        is_integral = isinstance(df.schema[self.keys[0]].dataType, IntegralType)
        return F.col(self.keys[0]).cast("long" if is_integral else "string")

    def _folders(self) -> list[tuple[int, int, str]]:
        matches = filter(
            None,
            map(_RUN_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, self.path)),
        )
        return [
            (int(match[1]), int(match[2]), f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _runs(self, before: int | None = None) -> list[_SortedRun]:
        """Return the minimal set of committed runs covering the versions below ``before``, oldest first."""
        runs: list[_SortedRun] = []
        for first_version, last_version, folder in sorted(
            self._folders(), key=lambda entry: (-entry[1], entry[0])
        ):
            if (before is None or last_version < before) and (
                commit := read_text(self.spark, f"{folder}/{_COMMIT_FILE}")
            ):
                runs.insert(
                    0,
                    _SortedRun(
                        first_version, last_version, folder, **json.loads(commit)
                    ),
                )
                before = first_version
        return runs

    def _write(
        self, df: DataFrame, first_version: int, last_version: int, note: dict
    ) -> None:
        folder = f"{self.path}/{first_version:020d}-{last_version:020d}"
        # Sorting by the row hash as well lets a skewed key span multiple files.
        df.orderBy(*self.keys, F.hash(*df.columns)).write.mode("overwrite").parquet(
            folder
        )
        self._own.add(folder)
        key = self._leading_key(df)
        by_file = (
            self.spark.read.schema(df.schema)
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(
            F.min(key), F.max(key), F.bool_or(key.isNull()), F.count("*")
        ).collect()
        manifest = {
            "n_rows": sum(stats[-1] for stats in file_stats),
            "files": [stats[:-1] for stats in file_stats],
        }
        commit = manifest | {"schema": df.schema.jsonValue(), "note": note}
        write_text(self.spark, f"{folder}/{_COMMIT_FILE}", json.dumps(commit))

    def _merge_newest(self, runs: list[_SortedRun]) -> None:
        start = len(runs) - 1
        while start > 0 and runs[start - 1].n_rows <= 2 * sum(
            run.n_rows for run in runs[start:]
        ):
            start -= 1
        if start < len(runs) - 1:
            merged_df = self._newest_of_each_key(runs[start:])
            self._write(
                merged_df if start else merged_df.filter("_is_row"),
                runs[start].first,
                runs[-1].last,
                runs[-1].note,
            )

    def _live_rows(self, runs: list[_SortedRun]) -> DataFrame:
        if runs:
            return self._newest_of_each_key(runs).filter("_is_row").drop("_is_row")
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path} yet.")
        return create_empty_df(self.spark, self.schema)

    def _newest_of_each_key(self, runs: list[_SortedRun]) -> DataFrame:
        schema = StructType.fromJson(runs[-1].schema)
        reader = self.spark.read.schema(schema)
        run_dfs = [
            reader.parquet(
                *[f"{run.folder}/{file[0]}" for file in run.files]
            ).withColumn("_version", F.lit(run.last))
            for run in runs
            if run.files
        ]
        if len(run_dfs) <= 1:
            return (
                run_dfs[0].drop("_version")
                if run_dfs
                else create_empty_df(self.spark, schema)
            )
        newer_df = union_all(run_dfs[1:])
        current_df = run_dfs[-1]
        if should_use_bloom_filter(run_dfs[0]):
            # Avoid shuffling the whole base run for the few keys that newer runs supersede.
            run_dfs[0], unchanged_df = BloomFilter.of(
                newer_df.select(*self.keys)
            ).split(run_dfs[0])
            current_df = current_df.unionByName(unchanged_df)
        versions_df = newer_df.groupBy(self._key().alias("_key")).agg(
            F.max("_version").alias("_replaced_in")
        )
        is_stale = (self._key() == F.col("_key")) & (
            F.col("_version") < F.col("_replaced_in")
        )
        return (
            union_all(run_dfs[:-1])
            .join(versions_df, is_stale, "left_anti")
            .unionByName(current_df)
            .drop("_version")
        )

    def _file_test(self, keys_df: DataFrame) -> Callable[..., bool]:
        key = self._leading_key(keys_df)
        key_values = sorted(
            row[0]
            for row in keys_df.select(key)
            .dropna()
            .distinct()
            .take(_MAX_LISTED_KEYS + 1)
        )
        if len(key_values) > _MAX_LISTED_KEYS:
            min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
            return lambda low, high, has_nulls: has_nulls or (
                low <= max_key and high >= min_key
            )
        return lambda low, high, has_nulls: has_nulls or bisect_left(
            key_values, low
        ) < bisect_right(key_values, high)

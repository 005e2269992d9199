"""Apply the enrollment, account, access and billing change data capture (CDC) logs to the warehouse snapshot.

A change replaces all rows for its key, or removes them if it is a delete. The change with the latest
effective time wins for each key, regardless of load order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.operators.ranking import last_per_group
from studypulse.session import run_concurrently
from studypulse.sources.schemas import CHANGE_LOG_TARGETS, SCHEMAS
from studypulse.sources.warehouse import LoadPeriod, Warehouse, get_latest_load_time
from studypulse.storage.keyed_table import KeyedTable

CHANGE_KEYS = {
    "enrollment_changes": ("enrollment_id",),
    "person_changes": ("person_id",),
    "access_changes": ("enrollment_id",),
    "billing_changes": ("enrollment_id", "code"),
}


def get_unprocessed_changes(
    log_df: DataFrame, note: Mapping[str, str], until: datetime | None
) -> tuple[DataFrame, dict]:
    """Return the log rows from the checkpoint in ``note`` up to ``until``, and the next checkpoint.

    Commit that checkpoint together with the processed result. The latest load is reread on the next
    call because more of its rows may still arrive.
    """
    since = datetime.fromisoformat(note["since"]) if note else None
    unprocessed_df = log_df.filter(LoadPeriod(since, until).holds_row())
    latest_load_time = get_latest_load_time(unprocessed_df)
    return unprocessed_df, (
        {"since": latest_load_time.isoformat()} if latest_load_time else dict(note)
    )


class LatestChangeStore:
    """Store each log's latest change per key. Deletes are kept as tombstones so older changes cannot restore rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.tables = {
            log: KeyedTable(spark, f"{base_dir}/{log}", SCHEMAS[log], keys)
            for log, keys in CHANGE_KEYS.items()
        }

    def merge(
        self, batches: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Merge batches of changes, keyed by log name. The merge is idempotent."""
        run_concurrently(
            self._spark,
            *[partial(self._merge, log, df, version) for log, df in batches.items()],
        )

    def catch_up(self, warehouse: Warehouse, until: datetime | None = None) -> None:
        """Merge the warehouse's change log rows loaded since the last checkpoint and before ``until``."""

        def merge_new_changes(log: str) -> None:
            batch_df, note = get_unprocessed_changes(
                warehouse[log], self.tables[log].note(), until
            )
            self._merge(log, batch_df, note=note)

        run_concurrently(
            self._spark, *[partial(merge_new_changes, log) for log in CHANGE_KEYS]
        )

    def altered(self, warehouse: Warehouse, before: int | None = None) -> Warehouse:
        """Return the warehouse with stored changes applied, optionally only those preceding version ``before``."""
        tables = {}
        for log, target in CHANGE_LOG_TARGETS.items():
            changes = self.tables[log].read(before)
            key = F.struct(*CHANGE_KEYS[log])
            unchanged = warehouse[target].join(
                changes.select(key.alias("_key")), key == F.col("_key"), "left_anti"
            )
            tables[target] = unchanged.unionByName(
                changes.filter("NOT deleted").select(unchanged.columns)
            )
        return warehouse.replacing(**tables)

    def _merge(
        self,
        log: str,
        batch_df: DataFrame,
        version: int | None = None,
        note: dict | None = None,
    ) -> None:
        table = self.tables[log]
        candidates = batch_df.unionByName(table.lookup(batch_df, before=version))
        table.upsert(
            last_per_group(candidates, table.keys, F.struct("changed_at", "change_id")),
            version,
            note=note,
        )

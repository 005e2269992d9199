"""Track enrollment versions and their validity periods as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.incremental.change_logs import get_unprocessed_changes
from studypulse.operators.ranking import last_per_group
from studypulse.operators.timeline import (
    last_preceding,
    with_window_measures,
    sum_preceding,
)
from studypulse.sources.schemas import SCHEMAS
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize, new_scratch_path
from studypulse.storage.keyed_table import KeyedTable

DEFAULT_LOAD_ENDS = (datetime(2025, 5, 8), None)
_VALUE_COLUMNS = [
    name for name in SCHEMAS["enrollments"].names if name != "enrollment_id"
]


def build_validity_periods(events: DataFrame) -> DataFrame:
    """Collapse consecutive events with identical values into validity periods.

    Expects one event per enrollment and ``changed_at``. A null ``changed_at`` marks the initial state.
    """
    state = F.struct(
        "deleted", F.when(~F.col("deleted"), F.struct(*_VALUE_COLUMNS)).alias("row")
    )
    states = events.select("enrollment_id", "changed_at", state.alias("state"))
    lagged_df = with_window_measures(
        states,
        ["enrollment_id"],
        ["changed_at"],
        earlier=last_preceding(F.col("state")),
    )
    transitions = (
        lagged_df.filter("state IS DISTINCT FROM earlier")
        .drop("earlier")
        .withColumn("is_end", F.lit(False))
    )
    # Each transition closes the previous period. A sentinel row per enrollment emits the final, open-ended one.
    sentinels = events.select("enrollment_id", F.lit(True).alias("is_end")).distinct()
    periods = with_window_measures(
        transitions.unionByName(sentinels, allowMissingColumns=True),
        ["enrollment_id"],
        ["is_end", "changed_at"],
        opened=last_preceding(F.struct("changed_at", "state")),
        version_no=sum_preceding(F.expr("int(NOT state.deleted)")),
    )
    return periods.filter("NOT opened.state.deleted").selectExpr(
        "enrollment_id",
        "version_no",
        "opened.changed_at AS valid_from",
        "changed_at AS valid_to",
        "opened.state.row.*",
    )


class EnrollmentHistory:
    """Store enrollment validity periods and their source events.

    No-op events are retained because a late-arriving earlier event can turn them into real changes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._events = KeyedTable(spark, f"{base_dir}/events", None, ["enrollment_id"])
        self.periods = KeyedTable(spark, f"{base_dir}/periods", None, ["enrollment_id"])

    def start(self, enrollments: DataFrame) -> None:
        """Initialise the history from an enrollment snapshot. Do nothing if it is already initialised."""
        null_ts = F.lit(None).cast("timestamp_ntz")
        initial_metadata = {
            "change_id": F.lit(0).cast("long"),
            "changed_at": null_ts,
            "deleted": F.lit(False),
        }
        self._events.upsert(enrollments.withColumns(initial_metadata), version=0)
        scd_cols = [
            F.lit(1).cast("long").alias("version_no"),
            null_ts.alias("valid_from"),
            null_ts.alias("valid_to"),
        ]
        self.periods.upsert(
            enrollments.select("enrollment_id", *scd_cols, *_VALUE_COLUMNS), version=0
        )

    def merge(self, batch_df: DataFrame, note: dict | None = None) -> None:
        """Rebuild the periods of the enrollments in a batch of changes. If interrupted, retry the same batch."""
        candidates = self._events.lookup(batch_df).unionByName(
            batch_df.drop("loaded_at")
        )
        events = materialize(
            last_per_group(
                candidates, ["enrollment_id", "changed_at"], F.col("change_id")
            ),
            "events",
        )
        self._events.upsert(events)
        self.periods.upsert(
            build_validity_periods(events),
            clear=batch_df.select("enrollment_id").distinct(),
            note=note,
        )

    def catch_up(self, log_df: DataFrame, until: datetime | None = None) -> None:
        """Merge the change log rows loaded since the last checkpoint and before ``until``."""
        self.merge(*get_unprocessed_changes(log_df, self.periods.note(), until))


def enrollment_history(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    load_ends: Sequence[datetime | None] = DEFAULT_LOAD_ENDS,
) -> DataFrame:
    """Return the history of each enrollment's status, product, class and dates.

    The stored history is updated to each cutoff in ``load_ends`` in order; ``None`` includes all loads.
    """
    warehouse = Warehouse.open(spark, data_dir)
    history = EnrollmentHistory(
        spark, table_dir or new_scratch_path(spark, "enrollment-history")
    )
    history.start(warehouse["enrollments"])
    for until in load_ends:
        history.catch_up(warehouse["enrollment_changes"], until)
    return history.periods.read()

"""Incrementally refresh a stored report, recomputing only the students whose inputs changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.incremental.change_logs import LatestChangeStore
from studypulse.incremental.enrollment_history import DEFAULT_LOAD_ENDS
from studypulse.operators.bounded import is_broadcastable
from studypulse.plans.cohort import Cohort
from studypulse.plans.extracts import completed_activities
from studypulse.plans.layout import ReportLayout
from studypulse.plans.report import build_report
from studypulse.plans.routing import with_destinations
from studypulse.rules import DASHBOARD_CATEGORIES
from studypulse.sources.inputs import Inputs
from studypulse.sources.schemas import ATTEMPT_KEY
from studypulse.sources.warehouse import LOADED_TABLES, LoadPeriod, get_latest_load_time
from studypulse.storage.folders import materialize, new_scratch_path
from studypulse.storage.keyed_table import KeyedTable

DEFAULT_FIRST_RUN = datetime(2025, 4, 1)
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def get_incremental_loads(
    cohort: Cohort, since: Mapping[str, datetime]
) -> dict[str, DataFrame]:
    """Return the keys affected by loads at or after ``since``, with their latest ``loaded_at``.

    For ``current_scores``, these are the attempts with a new scaled score. For ``activities``, they are the
    enrollments with a completed row that is new or belongs to one of those attempts. Each table is scanned once.
    """
    warehouse = cohort.warehouse
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    is_new = {
        table: LoadPeriod(since[table], None).holds_row() for table in LOADED_TABLES
    }
    is_scaled = F.col("score_name").isin(*cohort.inputs.rules.current_score_names)
    scores = warehouse["current_scores"].filter(is_new["current_scores"] & is_scaled)
    scores = materialize(scores.groupBy(*ATTEMPT_KEY).agg(max_loaded_at), "new-scores")
    count, min_id, max_id = scores.agg(
        F.count("*"), F.min("activity_id"), F.max("activity_id")
    ).first()

    activities = completed_activities(warehouse).filter(
        is_new["activities"] | F.col("activity_id").between(min_id, max_id)
    )
    rescored_df = scores.select(*ATTEMPT_KEY, F.lit(True).alias("rescored"))
    if is_broadcastable(count):
        flagged_df = activities.join(
            F.broadcast(rescored_df), list(ATTEMPT_KEY), "left"
        )
    else:
        flagged_df = warehouse.join_attempts(activities, rescored_df, "left")
    enrollments = (
        flagged_df.filter(is_new["activities"] | F.col("rescored"))
        .groupBy("enrollment_id")
        .agg(max_loaded_at)
    )
    return {"activities": materialize(enrollments, "touched"), "current_scores": scores}


def compute_fingerprints(cohort: Cohort) -> DataFrame:
    """Compute a per-student hash of the report inputs that have no load timestamp.

    The hash covers the student's scorable enrollments and their destinations, the lesson lists and the rules.
    """
    sheet = cohort.inputs.sheet
    row_json = F.to_json(F.struct("*"), {"timestampNTZFormat": "y-M-d H:m:s.SSSSSS"})
    lessons_hash = sheet["lesson_lists"].agg(F.bit_xor(F.xxhash64(row_json))).scalar()
    enrollment_hash = F.xxhash64(
        row_json, lessons_hash, F.lit(repr(cohort.inputs.rules))
    )
    routed_df = with_destinations(cohort.scorable, sheet, F.col("product_code"))
    hashed_df = routed_df.select("student_id", enrollment_hash.alias("hash"))
    return hashed_df.groupBy("student_id").agg(F.bit_xor("hash").alias("fingerprint"))


def _materialise_cohort_inputs(cohort: Cohort) -> Cohort:
    """Materialise a small cohort's activities and, if their keys can be broadcast, filter the scores to match."""
    tables = cohort.stored_work()
    attempts = tables["activities"].select(*ATTEMPT_KEY)
    if not is_broadcastable(attempts.count()):
        return cohort.reading(tables)
    score_tables = ("legacy_scores", "current_scores")
    scores = {
        name: tables[name].join(F.broadcast(attempts), list(ATTEMPT_KEY), "left_semi")
        for name in score_tables
    }
    return cohort.reading(tables.replacing(**scores))


class StoredReport:
    """The flat report, with each row's destinations and fingerprint, in a table keyed by student.

    Each input's high-water mark is committed together with the rows, so an interrupted refresh is safe
    to retry. The legacy score table is assumed to be immutable: if it changes, rebuild the report in a
    new table.
    """

    def __init__(self, cohort: Cohort, layout: ReportLayout, path: str):
        self._cohort = cohort
        self._layout = layout
        self._table = KeyedTable(cohort.spark, path, None, ["student_id"])

    @property
    def read_until(self) -> datetime | None:
        """The exclusive upper bound of the processed load times, or ``None`` before the first refresh."""
        checkpoint = self._table.note()
        return datetime.fromisoformat(checkpoint["until"]) if checkpoint else None

    def refresh(self, until: datetime | None = None) -> None:
        """Refresh the report for the current cohort, using all loads or only those before ``until``.

        Processed loads are never rolled back. Each table's latest load is reread on the next refresh
        because more of its rows may still arrive.
        """
        checkpoint, cohort, stale_df = self._table.note(), self._cohort, None
        since = {
            table: (
                datetime.fromisoformat(checkpoint[table])
                if checkpoint
                else datetime.min
            )
            for table in LOADED_TABLES
        }
        cutoff = max(until or datetime.min, self.read_until or datetime.min)
        if until is not None:
            cohort = cohort.reading(cohort.warehouse.before(cutoff))
        loads, fingerprints = {
            table: cohort.warehouse[table] for table in LOADED_TABLES
        }, compute_fingerprints(cohort)
        if checkpoint:
            loads = get_incremental_loads(cohort, since)
            fingerprints = stale_df = materialize(
                self._stale_students(cohort, fingerprints, loads["activities"]), "stale"
            )
            enrollments = materialize(
                cohort.restricted_to(stale_df.select("student_id")).scorable, "stale"
            )
            cohort = _materialise_cohort_inputs(replace(cohort, scorable=enrollments))
        report = build_report(cohort, self._layout)
        routed_df = with_destinations(
            report, cohort.inputs.sheet, F.col("tut_product_codes")[0]
        )
        since = {
            table: max(since[table], get_latest_load_time(loads[table]) or datetime.min)
            for table in LOADED_TABLES
        }
        high_water_marks = since | {
            "until": max(cutoff, max(since.values()) + _TIMESTAMP_RESOLUTION)
        }
        checkpoint = {
            name: timestamp.isoformat() for name, timestamp in high_water_marks.items()
        }
        self._table.upsert(
            routed_df.join(fingerprints, "student_id"), clear=stale_df, note=checkpoint
        )

    def read(self, destinations: bool = False) -> DataFrame:
        """Return a snapshot of the stored report that is unaffected by later refreshes."""
        return self._stored().select(
            *self._layout.headings, *["destinations"] * destinations
        )

    def _stored(self) -> DataFrame:
        df = self._table.read()
        if df.columns != [*self._layout.headings, "destinations", "fingerprint"]:
            raise ValueError(
                f"The report at {self._table.path} has other columns; start a new table."
            )
        return df

    def _stale_students(
        self, cohort: Cohort, fingerprints: DataFrame, updates: DataFrame
    ) -> DataFrame:
        """Return the current ``fingerprint`` of students with an enrollment in ``updates`` or a changed fingerprint."""
        affected = cohort.scorable.join(
            updates, "enrollment_id", "left_semi"
        ).selectExpr("student_id", "true AS touched")
        combined_df = fingerprints.unionByName(
            affected, allowMissingColumns=True
        ).unionByName(
            self._stored().selectExpr("student_id", "fingerprint AS stored"),
            allowMissingColumns=True,
        )
        students = combined_df.groupBy("student_id").agg(
            *[F.max(name).alias(name) for name in combined_df.columns[1:]]
        )
        return students.filter("touched OR fingerprint IS DISTINCT FROM stored").select(
            "student_id", "fingerprint"
        )


def classify_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return new values and a ``change`` (added, changed, unchanged or removed) for each student in either report."""
    current, previous = (
        df.select("student_id", F.struct("*").alias(side))
        for df, side in ((new_df, "now"), (old_df, "old"))
    )
    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
                     WHEN now <=> old THEN 'unchanged' ELSE 'changed' END AS change"""
    value_cols = [f"now.{name}" for name in new_df.columns if name != "student_id"]
    return current.join(previous, "student_id", "full").selectExpr(
        "student_id", *value_cols, change_expr
    )


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
) -> DataFrame:
    """Incrementally refresh a stored report and return it with the changed rows flagged.

    If the table does not exist, it is first built from the loads before ``first_run``.
    """
    cohort = Cohort.open(spark, data_dir)
    layout = ReportLayout.of(cohort.inputs, DASHBOARD_CATEGORIES)
    report = StoredReport(
        cohort, layout, table_dir or new_scratch_path(spark, "stored-report")
    )
    if report.read_until is None:
        report.refresh(first_run)
    previous_df = report.read()
    report.refresh()
    diff_df = classify_changes(
        layout.grouped(report.read()), layout.grouped(previous_df)
    ).filter("change <> 'removed'")
    return diff_df.withColumn("changed", F.col("change") != "unchanged").drop("change")


def report_refresh_after_enrollment_change(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    first_run: datetime = DEFAULT_FIRST_RUN,
    load_ends: Sequence[datetime | None] = DEFAULT_LOAD_ENDS,
) -> DataFrame:
    """Refresh a stored report from new loads and the change logs, and return each student's change type.

    If the report does not exist, it is first built from the loads before ``first_run`` without the change logs.
    It is then refreshed to each cutoff in ``load_ends`` in order; ``None`` includes all loads.
    """
    inputs = Inputs.open(spark, data_dir)
    base_dir = table_dir or new_scratch_path(spark, "changing-report")
    layout = ReportLayout.of(inputs, DASHBOARD_CATEGORIES)
    change_store = LatestChangeStore(spark, f"{base_dir}/changes")

    def open_current_report() -> StoredReport:
        cohort = Cohort.select(
            replace(inputs, warehouse=change_store.altered(inputs.warehouse))
        )
        return StoredReport(cohort, layout, f"{base_dir}/report")

    report = open_current_report()
    if report.read_until is None:
        report.refresh(first_run)
    previous_df = report.read(destinations=True)
    for until in load_ends:
        change_store.catch_up(inputs.warehouse, until)
        open_current_report().refresh(until)
    return classify_changes(
        layout.grouped(report.read(destinations=True)), layout.grouped(previous_df)
    )

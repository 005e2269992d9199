"""Maintain each destination's tutoring roster from enrollment, account, access and billing change streams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.text import parse_student_id
from studypulse.incremental.change_logs import CHANGE_KEYS, LatestChangeStore
from studypulse.operators.ranking import nulls_last
from studypulse.operators.stacking import union_all
from studypulse.plans.enrollments import select_eligible
from studypulse.plans.routing import route
from studypulse.sources.inputs import Inputs
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import IterationCheckpointer, new_scratch_path
from studypulse.storage.keyed_table import KeyedTable
from studypulse.streaming.job import StreamJob


def build_roster(inputs: Inputs) -> DataFrame:
    """Return one row per destination and student with an eligible enrollment in one of that destination's products."""
    eligible = select_eligible(inputs, repeats=False).dropna(subset=["student_id"])
    routed = route(
        eligible.withColumn("codes", F.array("product_code")), inputs.sheet, "codes"
    )
    return routed.groupBy("destination", "student_id").agg(
        F.min_by("email", nulls_last("enroll_start_date", "enrollment_id")).alias(
            "email"
        ),
        F.sort_array(F.collect_set("enrollment_id")).alias("enrollment_ids"),
        F.max("enroll_exp_date").alias("enroll_exp_date"),
    )


class DestinationRoster(StreamJob):
    """Maintain the roster from four change logs that may arrive out of order, recomputing affected students per batch.

    Table version 0 is the initial roster, before any changes are applied. Batch ``n`` writes version ``n + 1``.
    """

    tables = tuple(CHANGE_KEYS)

    def __init__(self, spark: SparkSession, job_dir: str, inputs: Inputs):
        super().__init__(spark, job_dir)
        self._inputs = inputs
        self._changes = LatestChangeStore(spark, f"{job_dir}/changes")
        self._students = IterationCheckpointer("students")
        self._persons = IterationCheckpointer("persons")
        self.roster = KeyedTable(spark, f"{job_dir}/roster", None, ["student_id"])

    def prepare(self) -> None:
        if self.roster.version() is None:
            self.roster.upsert(build_roster(self._inputs), version=0)

    def transform(self, *change_logs: DataFrame) -> DataFrame:
        combined, *others = (
            df.select(F.struct("*").alias(table))
            for table, df in zip(self.tables, change_logs, strict=True)
        )
        for df in others:
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._latest_batch.store(batch)
        changes = {
            table: batch.filter(F.isnotnull(table)).select(f"{table}.*")
            for table in self.tables
        }
        self._changes.merge(changes, batch_id)
        previous, current = (
            self._changes.altered(self._inputs.warehouse, before)
            for before in (batch_id, batch_id + 1)
        )
        if self._flips_general_bar(changes["billing_changes"], previous, current):
            students = (
                self.roster.read(before=batch_id + 1).select("student_id").distinct()
            )
        else:
            students = self._students.store(
                _find_affected_students(changes, previous)
                .union(_find_affected_students(changes, current))
                .dropna()
                .distinct()
            )
            join_condition = parse_student_id("student_id") == F.col("number")
            persons = self._persons.store(
                current["persons"].join(
                    students.toDF("number"), join_condition, "left_semi"
                )
            )
            current = current.replacing(
                persons=persons,
                enrollments=current["enrollments"].join(
                    persons, "person_id", "left_semi"
                ),
            )
        self.roster.upsert(
            build_roster(replace(self._inputs, warehouse=current)),
            batch_id + 1,
            clear=students,
        )

    def result(self) -> DataFrame:
        return self.roster.read()

    def keyed_tables(self) -> list[KeyedTable]:
        return [self.roster, *self._changes.tables.values()]

    def _flips_general_bar(
        self, billing_changes: DataFrame, previous: Warehouse, current: Warehouse
    ) -> bool:
        """Return whether a global billing block (a barring entry with a null enrollment ID) was set or lifted."""
        is_global_block = F.isnull("enrollment_id") & (
            F.col("code") == self._inputs.rules.barring_code
        )
        if billing_changes.filter(is_global_block).isEmpty():
            return False
        was_unblocked, is_unblocked = (
            snapshot["billing_transactions"].filter(is_global_block).isEmpty()
            for snapshot in (previous, current)
        )
        return was_unblocked != is_unblocked


def _find_affected_students(
    changes: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Return the student IDs for the changed enrollments and accounts in the given warehouse snapshot."""
    enrollment_ids = union_all(
        df.select("enrollment_id")
        for table, df in changes.items()
        if "enrollment_id" in CHANGE_KEYS[table]
    )
    enrolled_person_ids = (
        warehouse["enrollments"]
        .join(enrollment_ids.distinct(), "enrollment_id", "left_semi")
        .select("person_id")
    )
    person_ids = enrolled_person_ids.union(
        changes["person_changes"].select("person_id")
    ).distinct()
    accounts = warehouse["persons"].join(person_ids, "person_id", "left_semi")
    return accounts.select(parse_student_id("student_id").alias("student_id"))


def stream_destination_roster(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process all available changes and return the updated tutoring roster for each destination."""
    job = DestinationRoster(
        spark,
        job_dir or new_scratch_path(spark, "roster"),
        Inputs.open(spark, data_dir),
    )
    return job.catch_up(data_dir)

"""Remove students whose accounts were deleted from every archived run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studypulse.functions.text import parse_student_id
from studypulse.publishing.history import RunHistory
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize


def find_deleted_students(warehouse: Warehouse) -> DataFrame:
    """Return the ``student_id`` of each person whose latest change is a deletion, even if the id is shared."""
    is_deleted = F.max_by("deleted", F.struct("changed_at", "change_id")).alias(
        "deleted"
    )
    deletions = (
        warehouse["person_changes"]
        .groupBy("person_id")
        .agg(is_deleted)
        .filter("deleted")
    )
    deleted_persons = warehouse["persons"].join(deletions, "person_id", "left_semi")
    return (
        deleted_persons.select(parse_student_id("student_id").alias("student_id"))
        .dropna()
        .distinct()
    )


def erase_students(history: RunHistory, students: DataFrame) -> DataFrame:
    """Erase the students and return the remaining and erased counts per run, destination and output.

    Any interrupted erasure is completed first, and its rows are excluded from the counts.
    """
    history.finish_erasure()
    counts_before = materialize(history.contents(), "archive-contents")
    history.erase(materialize(students, "erased"))
    keys = ["run_stamp", "destination", "output"]
    counts = (
        counts_before.toDF(*keys, "rows_before", "students_before")
        .join(history.contents(), keys, "left")
        .fillna(0)
    )
    erased_exprs = [
        "rows_before - n_rows AS n_erased_rows",
        "students_before - n_students AS n_erased_students",
    ]
    return counts.selectExpr(*keys, "n_rows", "n_students", *erased_exprs)

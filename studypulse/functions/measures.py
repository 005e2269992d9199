"""Shared column expressions that keep activity and score logic consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studypulse.rules import COMPLETED, MAX_SCORE, MIN_SCORE

ANSWERED = "total_scored_items_answered"
CORRECT = "total_scored_items_answered_correct"
ELAPSED = "total_scored_items_time_elapsed"


def is_completed() -> Column:
    """Check whether the activity's status is exactly ``completed``."""
    return F.col("status") == COMPLETED


def is_graded() -> Column:
    """Check whether the activity has answers and a correct count between zero and the number answered."""
    return (F.col(ANSWERED) > 0) & F.col(CORRECT).between(0, F.col(ANSWERED))


def is_valid_score(col_name: str) -> Column:
    """Check whether the score is in the test's valid range, which excludes sentinel values such as 0, -1 and 999."""
    return F.col(col_name).between(MIN_SCORE, MAX_SCORE)


def count_or_null(condition: Column) -> Column:
    """Count the rows matching the condition. Return null if none match, which the report displays as blank."""
    return F.sum(F.when(condition, 1))

"""Column expressions for cleaning and parsing manually entered text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces. The result is never null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null, without trimming the other values."""
    return F.when(is_not_blank(col_name), F.col(col_name))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that the result does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_key(text: Column | str) -> Column:
    """Build a comparison key by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))


def parse_student_id(text: Column | str) -> Column:
    """Parse a student ID as ``bigint``. Return null unless the trimmed text is 1 to 18 ASCII digits."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))

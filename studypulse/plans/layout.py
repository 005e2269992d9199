"""The report schema in its three forms: nested structs, flat columns and display headings."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from studypulse.plans.scores import BLOCK_FIELDS
from studypulse.rules import CORE_LISTS, MILESTONES, Milestone
from studypulse.sources.inputs import Inputs

CATEGORY_COUNTS = "category_counts"

# Display headings shown to tutors for the report's non-nested columns.
_PROFILE_HEADINGS = {
    "student_id": "person_student_id",
    "first_name": "First Name",
    "last_name": "Last Name",
    "email": "Email",
    "enrollment_ids": "enrollment_id",
    "product_codes": "Product code",
    "class_codes": "Class code",
    "class_start_date": "Class start date",
    "n_enrollments": "# Enrollments",
    "n_products": "# Products",
    "enroll_start_date": "enroll_start_date",
    "enroll_exp_date": "enroll_exp_date",
}
_PROGRESS_HEADINGS = {
    "lol_class_date": "Last day of LoL class",
    "three_digit_pt_count": "Three_Digit_PT_Count",
}
_TUTORING_HEADINGS = {
    "tut_product_codes": "tut_product_code",
    "tut_enrollment_ids": "tut_enrollment_id",
}


class ReportColumn(NamedTuple):
    """A column of the flat report. ``group`` and ``field`` give its parent struct and field name, if nested."""

    name: str
    heading: str
    group: str | None = None
    field: str | None = None


class ReportLayout:
    """The order, names and headings of the report's columns for a given list of categories."""

    def __init__(
        self, categories: Sequence[str], milestones: Sequence[Milestone] = MILESTONES
    ):
        leading = [ReportColumn(*item) for item in _PROFILE_HEADINGS.items()]
        score_blocks = [(m.prefix, f"{m.heading} ") for m in milestones] + [
            ("first", "First_"),
            ("max", "Max_"),
        ]
        trailing = [
            *[ReportColumn(*item) for item in _PROGRESS_HEADINGS.items()],
            *[
                ReportColumn(
                    f"{prefix}_{field}", heading + field, f"{prefix}_block", field
                )
                for prefix, heading in score_blocks
                for field in BLOCK_FIELDS
            ],
            *[
                ReportColumn(core_list.count_column, core_list.heading)
                for core_list in CORE_LISTS
            ],
            *[ReportColumn(*item) for item in _TUTORING_HEADINGS.items()],
        ]
        category_columns = _build_count_columns(
            dict.fromkeys(categories), leading + trailing
        )
        self.count_columns = {
            category: column.name for category, column in category_columns.items()
        }
        self.cells = [*leading, *category_columns.values(), *trailing]

    @classmethod
    def of(
        cls, inputs: Inputs, categories: Sequence[str] | None = None
    ) -> ReportLayout:
        """Build the layout for a run. ``categories`` defaults to those in the lookup table, in sheet order."""
        return cls(
            inputs.sheet.categories if categories is None else categories,
            inputs.rules.milestones,
        )

    @property
    def headings(self) -> dict[str, str]:
        """The display heading of each flat column."""
        return {column.name: column.heading for column in self.cells}

    def arrange(self, metrics: DataFrame) -> DataFrame:
        """Select the flat report columns from a DataFrame with top-level counts and score blocks as structs."""
        nested_flags = [
            column.group not in (None, CATEGORY_COUNTS) for column in self.cells
        ]
        return metrics.selectExpr(
            *[
                (
                    f"{column.group}.{column.field} AS {column.name}"
                    if is_nested
                    else column.name
                )
                for column, is_nested in zip(self.cells, nested_flags, strict=True)
            ]
        )

    def grouped(self, flat_report: DataFrame) -> DataFrame:
        """Nest the category counts and each score block into structs. An all-null score block becomes null.

        Columns outside the layout, such as ``destination``, keep their position.
        """
        columns_by_name = {column.name: column for column in self.cells}
        columns = [
            columns_by_name.get(name, ReportColumn(name, name))
            for name in flat_report.columns
        ]
        exprs = []
        for group, members in itertools.groupby(
            columns, key=lambda column: column.group
        ):
            exprs += (
                [column.name for column in members]
                if group is None
                else [_build_struct_sql(group, list(members))]
            )
        return flat_report.selectExpr(*exprs)


def _build_struct_sql(group: str, columns: Sequence[ReportColumn]) -> str:
    struct_sql = (
        f"struct({', '.join(f'{column.name} AS {column.field}' for column in columns)})"
    )
    if group == CATEGORY_COUNTS:
        return f"{struct_sql} AS {group}"
    any_not_null = " OR ".join(f"{column.name} IS NOT NULL" for column in columns)
    return f"CASE WHEN {any_not_null} THEN {struct_sql} END AS {group}"


def _build_count_columns(
    categories: Iterable[str], existing_columns: Sequence[ReportColumn]
) -> dict[str, ReportColumn]:
    """Build a ``<category>_count`` column for each category.

    Categories are entered manually and may differ only in case or punctuation. When names collide,
    the later column gets a numeric suffix.
    """
    used_names = {column.name for column in existing_columns}
    columns = {}
    for category in categories:
        slug = re.sub(r"[^a-z0-9]+", "_", category.lower()).strip("_") or "category"
        suffixes = itertools.chain(
            [""], (f"_{number}" for number in itertools.count(2))
        )
        suffix = next(
            suffix for suffix in suffixes if f"{slug}_count{suffix}" not in used_names
        )
        name = f"{slug}_count{suffix}"
        used_names.add(name)
        columns[category] = ReportColumn(
            name, f"{category} Count{suffix}", CATEGORY_COUNTS, name
        )
    return columns

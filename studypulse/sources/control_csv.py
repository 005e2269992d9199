"""Read the control sheet from CSV exports of its five tabs, which use staff-facing headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.text import blank_to_null
from studypulse.operators.stacking import union_all
from studypulse.rules import CLASS_BASED, TUTORING
from studypulse.sources.readers import TableReader
from studypulse.sources.schemas import (
    CONTROL_SCHEMAS,
    SchemaMismatch,
    conform_to_schema,
)
from studypulse.storage.slices import CSV_DIALECT

# Header-to-column mapping for each tab. Headers are spelled exactly as they appear in the sheet.
TAB_HEADINGS = {
    "tut_products": {
        "Product Code": "product_code",
        "Active": "active",
        "Sheet Id": "destination",
    },
    "lol_products": {"Product Code": "product_code", "Active": "active"},
    "date_range": {
        "Enroll Start Date (start)": "range_start",
        "Enroll Start Date (end)": "range_end",
    },
    "activity_lookup": {
        "Assignment Name": "assignment_name",
        "Type for Dashboard": "category",
    },
    "core_lessons": {
        "Required Vidoes": "required_video",
        "Perform Quizzes": "perform_quiz",
        "Review Quizzes": "review_quiz",
    },
}

_COLUMN_TYPES = {
    field.name: field.dataType
    for schema in CONTROL_SCHEMAS.values()
    for field in schema
}


def read_tab(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """Read ``<folder>/<tab>.csv`` and add ``row_no``, the 1-based row number.

    Columns are matched by header, so staff may reorder them or add their own; a missing header raises
    ``SchemaMismatch``. Blank cells and non-numeric values in numeric columns become null.
    """

    def read_csv(schema: str | None = None) -> DataFrame:
        return spark.read.options(**CSV_DIALECT).csv(f"{folder}/{tab}.csv", schema)

    headers = read_csv().columns
    missing_headers = [header for header in TAB_HEADINGS[tab] if header not in headers]
    if missing_headers:
        raise SchemaMismatch(
            f"{tab}: missing heading {', '.join(map(repr, missing_headers))}"
        )
    raw_df = read_csv(
        ", ".join(f"cell_{index} string" for index in range(len(headers)))
    )
    if len(raw_df.inputFiles()) > 1:
        raise SchemaMismatch(
            f"{tab}: a tab must be one file, or its rows have no order"
        )

    # A single multiline CSV file is read as one partition, so these IDs are consecutive and in file order.
    row_no = F.monotonically_increasing_id() + 1
    columns = [
        blank_to_null(f"cell_{headers.index(header)}")
        .try_cast(_COLUMN_TYPES[name])
        .alias(name)
        for header, name in TAB_HEADINGS[tab].items()
    ]
    return raw_df.select(row_no.alias("row_no"), *columns)


def csv_tab_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader that builds the three control tables from the five tabs."""

    def read_product_lists() -> DataFrame:
        tutoring_df = read_tab(spark, folder, "tut_products").withColumn(
            "family", F.lit(TUTORING)
        )
        class_based_df = read_tab(spark, folder, "lol_products").withColumns(
            {
                "family": F.lit(CLASS_BASED),
                "row_no": F.col("row_no") + tutoring_df.count(),
            }
        )
        return tutoring_df.unionByName(class_based_df, allowMissingColumns=True)

    def read_lesson_lists() -> DataFrame:
        lookup_df = read_tab(spark, folder, "activity_lookup")
        return lookup_df.join(read_tab(spark, folder, "core_lessons"), "row_no", "full")

    def read_date_range() -> DataFrame:
        return read_tab(spark, folder, "date_range")

    readers = {
        "product_lists": read_product_lists,
        "lesson_lists": read_lesson_lists,
        "date_range": read_date_range,
    }
    return lambda table: conform_to_schema(readers[table](), table)


def list_non_blank_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-blank cell in the five tabs, showing the parsed values that a run will use."""
    tab_dfs = []
    for tab, column_mapping in TAB_HEADINGS.items():
        string_columns = [
            F.col(name).cast("string").alias(name) for name in column_mapping.values()
        ]
        cells_df = read_tab(spark, folder, tab).unpivot(
            "row_no", string_columns, "column_name", "cell"
        )
        tab_dfs.append(cells_df.dropna().select(F.lit(tab).alias("tab"), "*"))
    return union_all(tab_dfs)

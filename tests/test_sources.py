"""Tests for reading the warehouse and the control sheet."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from studypulse import ControlSheet, Warehouse
from studypulse.functions.text import parse_student_id
from studypulse.operators.bounded import create_local_df
from studypulse.sources.control_csv import (
    csv_tab_reader,
    list_non_blank_cells,
    read_tab,
)
from studypulse.sources.control_sheet import parse_date_bounds
from studypulse.sources.readers import catalog_reader, jdbc_reader
from studypulse.sources.schemas import (
    WAREHOUSE_SCHEMAS,
    SchemaMismatch,
    conform_to_schema,
)
from studypulse.sources.staging import warehouse_staging
from tests.compare import assert_same_rows, to_records
from tests.school import parse_timestamp

# Synthetic sheet with reordered and extra columns, a blank row, a multiline cell and text in a numeric column.
TABS = {
    "tut_products": 'Notes,Sheet Id,Product Code,Active\n"two\nlines",north, TUT-1 ,1\n,,,\nx,south,TUT-2,yes\n',
    "lol_products": "\ufeffProduct Code,Active\r\nLOL-1,1\r\nLOL-2,0\r\n",
    "date_range": "Enroll Start Date (start),Enroll Start Date (end)\n2/29/2020, \n2019-01-01,2019-12-31\n",
    "activity_lookup": "Assignment Name,Type for Dashboard\nquiz_a,Quiz\nvideo_a,Video\nquiz_b,Quiz\n",
    "core_lessons": "Required Vidoes,Perform Quizzes,Review Quizzes\nvideo_a,quiz_a,\n",
}


@pytest.fixture
def tabs(tmp_path) -> str:
    for tab, text in TABS.items():
        (tmp_path / f"{tab}.csv").write_bytes(text.encode())
    return str(tmp_path)


@pytest.mark.parametrize(
    ("typed", "expected"),
    [
        (("2/29/2020", "  "), (date(2020, 2, 29), date(2025, 2, 28))),
        (
            (" 2021-06-01 09:00:00", "01/02/2020 at noon"),
            (date(2021, 6, 1), date(2020, 1, 2)),
        ),
        (("2021-06-01", "2/30/2022"), (date(2021, 6, 1), None)),
        (("next term", None), (None, None)),
        (("2021-6-1", "1/2/22"), (None, None)),
        (("2021-06-01T09:00", "2021-06-01\n"), (None, None)),
        (("0000-01-01", "13/1/2022"), (None, None)),
    ],
)
def test_parses_manually_entered_dates(spark, typed, expected):
    assert (
        tuple(
            parse_date_bounds(
                create_local_df(spark, [typed], "range_start string, range_end string")
            ).first()
        )
        == expected
    )


def test_parses_student_ids(spark):
    cases = {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "", "-4", "4.0", "4\n", "\t4", "٤", None]
    )
    raw_df = create_local_df(spark, [(text,) for text in cases], "text string")
    assert dict(raw_df.select("text", parse_student_id("text")).collect()) == cases


def test_read_tab_maps_columns_by_header_and_preserves_row_order(spark, tabs):
    assert [tuple(row) for row in read_tab(spark, tabs, "tut_products").collect()] == [
        (1, " TUT-1 ", 1, "north"),
        (2, None, None, None),
        (3, "TUT-2", None, "south"),
    ]
    cells_df = list_non_blank_cells(spark, tabs).filter(
        "tab = 'tut_products' AND column_name = 'destination'"
    )
    assert {(row.row_no, row.cell) for row in cells_df.collect()} == {
        (1, "north"),
        (3, "south"),
    }


def test_control_sheet_loads_from_csv_tabs(spark, tabs):
    sheet = ControlSheet(csv_tab_reader(spark, tabs))
    assert sheet.window == ("2020-02-29", "2025-02-28")
    assert (sheet.active_codes("TUT"), sheet.active_codes("LoL")) == (
        [" TUT-1 "],
        ["LOL-1"],
    )
    assert sheet.first_codes == {"north": " TUT-1 "}
    assert sheet.categories == ("Quiz", "Video")
    assert sheet.core_lessons().count() == 2


def test_missing_header_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "lol_products.csv").write_text("Product,Active\nLOL-1,1\n")
    with pytest.raises(SchemaMismatch, match="Product Code"):
        read_tab(spark, str(tmp_path), "lol_products")


def test_conform_to_schema_widens_types_and_reports_all_mismatches(spark):
    narrow_df = spark.sql(
        "SELECT 'x' AS extra, 'TUT-1' AS PRODUCT_CODE, 1 AS product_id"
    )
    assert conform_to_schema(narrow_df, "products").dtypes == [
        ("product_id", "bigint"),
        ("product_code", "string"),
    ]
    with pytest.raises(
        SchemaMismatch,
        match="product_id is string, not bigint; column product_code is missing",
    ):
        conform_to_schema(spark.sql("SELECT '1' AS product_id"), "products")


def test_reads_catalog_tables(spark):
    spark.sql("SELECT 5 AS enrollment_id").createOrReplaceGlobalTempView(
        "course_access"
    )
    assert to_records(
        Warehouse(catalog_reader(spark, "global_temp"))["course_access"]
    ) == [{"enrollment_id": 5}]


def test_jdbc_reader_partitions_by_id_range(spark, monkeypatch):
    load_calls = []

    def fake_jdbc_load(reader, **options):
        load_calls.append(options)
        return spark.sql(
            "SELECT 10, 90" if "query" in options else "SELECT 10 AS ENROLLMENT_ID"
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_jdbc_load)
    assert to_records(
        jdbc_reader(spark, "jdbc:example", "school", 4)("course_access")
    ) == [{"enrollment_id": 10}]
    assert load_calls[-1] == {
        "dbtable": "school.course_access",
        "partitionColumn": "enrollment_id",
        "lowerBound": 10,
        "upperBound": 90,
        "numPartitions": "4",
    }


def test_warehouse_as_of_is_inclusive_and_before_is_exclusive(spark, school, tmp_path):
    school.score(school.enroll(1), "test", 150.0, "2024-02-01 10:00")
    warehouse = Warehouse.open(spark, school.write(tmp_path))
    at_cutoff = warehouse.as_of(parse_timestamp("2024-02-01 10:00"))
    before_cutoff = warehouse.before(parse_timestamp("2024-02-01 10:00"))
    tables = ("activities", "current_scores", "enrollments")
    assert [at_cutoff[table].count() for table in tables] == [1, 1, 1]
    assert [before_cutoff[table].count() for table in tables] == [0, 0, 1]


def test_staging_overwrites_tables_unless_validation_fails(
    spark, school, awkward_dir, tmp_path
):
    staging_dir = str(tmp_path / "staging")
    broken_dir = school.write(tmp_path / "broken")
    warehouse_staging(spark, broken_dir, staging_dir)
    warehouse_staging(spark, awkward_dir, staging_dir)

    (tmp_path / "broken" / "classes.parquet").unlink()
    spark.range(1).select(F.col("id").alias("class_id")).write.parquet(
        f"{broken_dir}/classes.parquet"
    )
    with pytest.raises(SchemaMismatch, match="class_code"):
        warehouse_staging(spark, broken_dir, staging_dir)
    with pytest.raises(ValueError, match="would overwrite"):
        warehouse_staging(spark, staging_dir, staging_dir)
    for table in WAREHOUSE_SCHEMAS:
        assert_same_rows(
            Warehouse.open(spark, staging_dir)[table],
            Warehouse.open(spark, awkward_dir)[table],
        )

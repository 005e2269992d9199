"""The hand-edited sheet that configures the report: products, destinations, lessons and the date window."""

from __future__ import annotations

from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import parse_date_string
from studypulse.functions.text import blank_to_null, is_not_blank
from studypulse.operators.bounded import create_local_df, pin
from studypulse.rules import CORE_LISTS, TUTORING
from studypulse.sources.readers import TableReader, parquet_reader
from studypulse.sources.schemas import CONTROL_SCHEMAS
from studypulse.storage.folders import materialize

OPEN_WINDOW_MONTHS = 60


class DateWindow(NamedTuple):
    """The enrollment window as ISO dates. A bound that could not be parsed is ``None``."""

    start: str | None
    end: str | None


class ControlSheet:
    """Access to the control tables by name, as in ``sheet["product_lists"]``, and to lookups derived from them.

    Each table is snapshotted on first access, so edits do not affect a running job. Small tables are inlined
    in the query plan; large ones are materialized to shared storage and joined like any other table.
    """

    def __init__(self, reader: TableReader):
        self._open = cache(reader)
        self._tables: dict[str, DataFrame] = {}
        self._is_small = True

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ControlSheet:
        """Open the control sheet from a folder of Parquet tables."""
        return cls(parquet_reader(spark, folder))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            snapshot_df = pin(self._open(table).orderBy("row_no"))
            if snapshot_df is None:
                self._is_small, snapshot_df = False, materialize(
                    self._open(table), table
                )
            self._tables.setdefault(table, snapshot_df)
        return self._tables[table]

    def verify(self) -> None:
        """Eagerly open all three tables so that a missing table or schema mismatch fails before any write."""
        for table in CONTROL_SCHEMAS:
            self._open(table)

    def for_join(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived only from the sheet, unless a loaded control table is large."""
        return F.broadcast(df) if self._is_small else df

    @cached_property
    def window(self) -> DateWindow:
        """The bounds on an enrollment's start date. Only the first row of the date range is used."""
        bounds_df = parse_date_bounds(
            self._open("date_range").orderBy("row_no").limit(1)
        )
        return DateWindow(
            *bounds_df.selectExpr("string(window_start)", "string(window_end)").first()
            or (None, None)
        )

    @cached_property
    def categories(self) -> tuple[str, ...]:
        """The distinct dashboard categories in the lookup, in order of first appearance."""
        return tuple(
            self._distinct_values(
                self["lesson_lists"].filter(is_not_blank("category")), "category"
            )
        )

    @cached_property
    def first_codes(self) -> dict[str, str]:
        """A mapping from each destination to its first product code, which is used to name its exports."""
        return dict(
            sorted(self.destinations().select("destination", "first_code").collect())
        )

    def active_codes(self, family: str) -> list[str]:
        """Return the distinct active product codes for a product family, sorted."""
        return sorted(self._distinct_values(self._active_rows(family), "product_code"))

    def destinations(self) -> DataFrame:
        """Return one row per destination with its active tutoring codes in sheet order, including duplicates."""
        sorted_products = F.sort_array(
            F.collect_list(F.struct("row_no", "product_code"))
        )
        return (
            self._active_rows(TUTORING)
            .filter(is_not_blank("destination"))
            .groupBy("destination")
            .agg(sorted_products["product_code"].alias("product_codes"))
            .withColumn("first_code", F.col("product_codes")[0])
        )

    def lookup(self) -> DataFrame:
        """Return the lookup rows with a non-blank ``assignment_name``. Names are not necessarily unique."""
        assignments_df = self["lesson_lists"].filter(is_not_blank("assignment_name"))
        return assignments_df.select(
            "row_no", blank_to_null("category").alias("category"), "assignment_name"
        )

    def category_by_name(self) -> DataFrame:
        """Return one row per ``activity_name`` with the ``category`` of its first lookup row, even if blank."""
        grouped_by_name = self.lookup().groupBy(
            F.col("assignment_name").alias("activity_name")
        )
        return grouped_by_name.agg(F.min_by("category", "row_no").alias("category"))

    def core_lessons(self) -> DataFrame:
        """Return the required lessons, deduplicated by ``list_name`` and ``lesson_name`` to the lowest ``row_no``."""
        list_columns = [core_list.sheet_column for core_list in CORE_LISTS]
        return (
            self["lesson_lists"]
            .unpivot("row_no", list_columns, "list_name", "lesson_name")
            .filter(is_not_blank("lesson_name"))
            .groupBy("list_name", "lesson_name")
            .agg(F.min("row_no").alias("row_no"))
        )

    def _distinct_values(self, df: DataFrame, column: str) -> list[str]:
        """Return distinct values in order of first appearance. Inlined tables are presorted and need no Spark job."""
        ordered_df = (
            df
            if self._is_small
            else df.groupBy(column)
            .agg(F.min("row_no").alias("row_no"))
            .orderBy("row_no")
        )
        return list(
            dict.fromkeys(row[0] for row in ordered_df.select(column).collect())
        )

    def _active_rows(self, family: str) -> DataFrame:
        is_active = (
            (F.col("family") == family)
            & (F.col("active") == 1)
            & is_not_blank("product_code")
        )
        return self["product_lists"].filter(is_active)


def parse_date_bounds(date_range_df: DataFrame) -> DataFrame:
    """Parse the start and end dates in each row. A blank end defaults to five years after the start."""
    start = parse_date_string("range_start")
    default_end = F.add_months(start, OPEN_WINDOW_MONTHS)
    end = F.when(is_not_blank("range_end"), parse_date_string("range_end")).otherwise(
        default_end
    )
    return date_range_df.select(start.alias("window_start"), end.alias("window_end"))


def enrollment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date window used to filter enrollments. A bound that cannot be parsed is null."""
    window_df = create_local_df(
        spark, [ControlSheet.open(spark, data_dir).window], "start string, end string"
    )
    return window_df.selectExpr(
        "date(start) AS window_start", "date(end) AS window_end"
    )


def destination_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing table that maps each destination to its active tutoring product codes."""
    return ControlSheet.open(spark, data_dir).destinations()

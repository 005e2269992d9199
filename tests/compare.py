"""Compare Spark results with SQL results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from studypulse.sources.schemas import SCHEMAS
from studypulse.sources.warehouse import LOADED_TABLES
from studypulse.sql_definitions import sql_definition


def run_sql(data_dir: str, sql: str, load_filter: str = "true") -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, filtering ``LOADED_TABLES`` by a ``loaded_at`` predicate."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            condition = load_filter if table in LOADED_TABLES else "true"
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}') WHERE {condition}"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str, load_filter: str = "true") -> pa.Table:
    """Run the SQL definition of the named query."""
    return run_sql(data_dir, sql_definition(name), load_filter)


def to_records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pylist() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Also compare DataFrame and Arrow table schemas."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert actual.dtypes == [
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ]
    actual_rows, expected_rows = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: dict) -> tuple[str, list[float]]:
    """Build a sort key with non-float values first, so floating-point rounding errors do not reorder rows."""
    values = [row[name] for name in sorted(row)]
    floats = [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]
    return (
        repr(
            [
                math.isnan(value) if isinstance(value, float) else value
                for value in values
            ]
        ),
        floats,
    )


def _is_close(a, b, tolerance: float) -> bool:
    if a == b:
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _is_close(a[name], b[name], tolerance) for name in a
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return False

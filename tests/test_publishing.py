"""Tests for a run's output files, read back without Spark wherever a user would read them that way."""

from __future__ import annotations

import csv
import string
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from studypulse.operators.bounded import create_local_df
from studypulse.publishing.history import run_archive
from studypulse.storage.slices import overwrite_partitioned_table, overwrite_table
from tests.compare import assert_same_rows, run_sql_definition, to_records
from tests.school import parse_timestamp


def format_export_value(value):
    """Format a value as it should appear in an export."""
    if isinstance(value, dict):
        return {name: format_export_value(field) for name, field in value.items()}
    if isinstance(value, list):
        return (
            "["
            + ", ".join(
                f"'{item}'" if isinstance(item, str) else str(item) for item in value
            )
            + "]"
        )
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return "" if value is None else str(value)


def read_export(export_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and rows of all CSV part files under a directory, in file name order."""
    headers, rows = set(), []
    for part_path in sorted(export_dir.rglob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file, strict=True)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def slices(table_dir: Path) -> dict[str, Path]:
    partitions = {
        unquote(path.name.removeprefix("destination=")): path
        for path in table_dir.glob("destination=*")
    }
    return {
        unquote_plus(value) if "%" in value else value: path
        for value, path in partitions.items()
    }


@pytest.fixture
def many_files(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_each_destination_gets_one_ascii_partition_directory(spark, tmp_path):
    destinations = [
        ("a+b c",),
        ("007",),
        ("%C3%B6",),
        ("ö",),
        ("🎓" + string.punctuation,),
        ("..",),
        ("x/y\n=[*]?",),
    ]
    stored_df = overwrite_partitioned_table(
        create_local_df(spark, destinations, "destination string").withColumn(
            "n", F.lit(1)
        ),
        str(tmp_path),
        ["destination"],
        [*destinations, ("nobödy",)],
    )
    assert sorted(stored_df.select("destination").collect()) == sorted(destinations)
    assert [path.name.isascii() for path in tmp_path.glob("destination=*")] == [
        True
    ] * (len(destinations) + 1)


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_archive_contains_point_in_time_snapshot_of_each_run(spark, awkward_dir):
    expected = []
    for run_stamp, run_time in {
        "20241231_2230": "2025-01-01 03:30",
        "20250430_2230": "2025-05-01 03:30",
    }.items():
        for row in to_records(
            run_sql_definition(
                awkward_dir, "run_manifest", f"loaded_at <= '{run_time}'"
            )
        ):
            if row["n_rows"]:
                expected.append(
                    {name: row[name] for name in row if name != "export_name"}
                    | {"run_stamp": run_stamp}
                )
    assert_same_rows(run_archive(spark, awkward_dir), expected)

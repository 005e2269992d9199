"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from studypulse.cli import main


@pytest.fixture
def run(spark, school, tmp_path):
    """Run a command on a school with one student and one completed video; return the exit status."""
    school.complete(school.enroll(7), "video_a")
    return lambda *args: main(
        [
            *args,
            "--input",
            school.write(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("student_report ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_publish_with_rules_file(run, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text(
        'report_name = "Weekly"\nstamp_offset_hours = 1\n'
    )
    assert (
        run(
            "publish",
            "--run-time",
            "2025-05-01T03:30",
            "--rules",
            str(tmp_path / "rules.toml"),
        )
        == 0
    )
    assert "Weekly_TUT-1_Activities__20250501_0430.csv" in capsys.readouterr().out


def test_publish_fails_on_missing_date_range(run, school, tmp_path):
    school.tables["date_range"].clear()
    assert run("publish") == 1
    assert not (tmp_path / "out").exists()


def test_stage_to_catalog(spark, school, tmp_path, namespace):
    school.complete(school.enroll(7), "video_a")
    assert (
        main(["stage", "--input", school.write(tmp_path), "--to-catalog", namespace])
        == 0
    )
    assert spark.table(f"{namespace}.activities").count() == 1


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("query student_profile", "out"),
        ("stage", "out/activities.parquet"),
        ("merge --since 2024-01-01", "out/0*-0*"),
        ("refresh", "out/0*-0*"),
        ("refresh --change-logs", "out/0*-0*"),
        ("track", "out/periods/*0-*0"),
        ("archive", "out/Activities/*/destination=north"),
        ("stream category-counts", "out/counts/0*-0*"),
        ("stream study-sessions --files-per-batch 1", "out/sessions/0*-0*"),
    ],
)
def test_command_writes_output_table(run, tmp_path, command, table):
    assert run(*command.split()) == 0
    (output_dir,) = tmp_path.glob(table)
    assert pq.read_table(output_dir).num_rows == 1

"""Student progress reporting on Spark."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from studypulse.catalog import find_queries, summary
from studypulse.incremental.change_logs import LatestChangeStore
from studypulse.incremental.enrollment_history import EnrollmentHistory
from studypulse.incremental.report_refresh import StoredReport
from studypulse.incremental.upsert import get_attempt_table, merge_load
from studypulse.plans.cohort import Cohort
from studypulse.plans.layout import ReportLayout
from studypulse.publishing.erasure import find_deleted_students, erase_students
from studypulse.publishing.history import RunHistory
from studypulse.publishing.run import UnreadableWindow, publish
from studypulse.rules import DEFAULT_RULES, Rules
from studypulse.session import build_session, shuffle_partitions
from studypulse.sources.control_csv import csv_tab_reader
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.inputs import Inputs, read_rules
from studypulse.sources.readers import (
    TableReader,
    catalog_reader,
    jdbc_reader,
    parquet_reader,
)
from studypulse.sources.schemas import SchemaMismatch
from studypulse.sources.staging import (
    profile_warehouse,
    stage_bucketed_warehouse,
    stage_warehouse,
)
from studypulse.sources.warehouse import LoadPeriod, Warehouse
from studypulse.streaming.alerts import ScoreMatch, StalledAttempts
from studypulse.streaming.daily_counts import DailyCompletions, UntimelyCompletions
from studypulse.streaming.ingest import ActivityIngest
from studypulse.streaming.live_report import CategoryCounts, DetailFeed, FirstAttempts
from studypulse.streaming.roster import DestinationRoster
from studypulse.streaming.sessions import StudySessions

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 100
_PLAIN_STREAMS = {
    "ingest": ActivityIngest,
    "daily-completions": DailyCompletions,
    "untimely-completions": UntimelyCompletions,
    "study-sessions": StudySessions,
    "score-match": ScoreMatch,
    "stalled-attempts": StalledAttempts,
}
_COHORT_STREAMS = {
    "category-counts": CategoryCounts,
    "first-attempts": FirstAttempts,
    "detail-feed": DetailFeed,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the inputs are invalid."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name:28} {summary(query)}")
        return 0
    try:
        args.run(build_session(f"studypulse {args.command}"), args)
    except (SchemaMismatch, UnreadableWindow) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the report and detail outputs, then publish, export and archive them for every destination."""
    _show(
        publish(spark, _inputs(spark, args), args.output, args.run_time).orderBy(
            "destination", "output"
        )
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a snapshot of both routed outputs, as of the run time, to the Parquet run history."""
    history = RunHistory(spark, args.output)
    cohort, work_tables = Cohort.select_with_work(spark, _inputs(spark, args))
    history.record(cohort, args.run_time, work_tables)
    print("\n".join(history.stamps()))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase students with deleted accounts from the run history."""
    erased = erase_students(
        RunHistory(spark, args.output),
        find_deleted_students(Warehouse(_create_reader(spark, args))),
    )
    _show(erased.orderBy("run_stamp", "destination", "output"))


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the enrollment history (SCD Type 2) from the enrollment change log."""
    reader = _create_reader(spark, args)
    history = EnrollmentHistory(spark, args.output)
    history.start(reader("enrollments"))
    history.catch_up(reader("enrollment_changes"), args.until)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh a stored report for students affected by new loads or enrollment changes."""
    inputs = _inputs(spark, args)
    if args.change_logs:
        change_store = LatestChangeStore(spark, f"{args.output}/changes")
        change_store.catch_up(inputs.warehouse, args.until)
        inputs = replace(inputs, warehouse=change_store.altered(inputs.warehouse))
    report = StoredReport(Cohort.select(inputs), ReportLayout.of(inputs), args.output)
    report.refresh(args.until)
    print(f"The report reflects the loads before {report.read_until}.")


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the nine warehouse tables to a staging directory or to bucketed catalog tables, and profile them."""
    source = Warehouse(_create_reader(spark, args))
    if args.to_catalog:
        staged = stage_bucketed_warehouse(
            spark, source, args.to_catalog, shuffle_partitions(spark)
        )
    else:
        staged = stage_warehouse(spark, source, args.output)
    _show(profile_warehouse(staged))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the activities loaded in a time range into the current attempts table."""
    batch_df = _create_reader(spark, args)("activities").filter(
        LoadPeriod(args.since, args.until).holds_row()
    )
    merge_load(get_attempt_table(spark, args.output), batch_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job that processes new files in the input directory."""
    if args.job in _COHORT_STREAMS:
        job = _COHORT_STREAMS[args.job](
            Cohort.select(_inputs(spark, args)), args.output
        )
    elif args.job == "score-match":
        job = ScoreMatch(spark, args.output, _rules(spark, args))
    elif args.job == "roster":
        job = DestinationRoster(spark, args.output, _inputs(spark, args))
    else:
        job = _PLAIN_STREAMS[args.job](spark, args.output)
    job.removes_obsolete = args.remove_obsolete
    job.run(*job.arrivals(args.input, args.files_per_batch), every=args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and either preview the result or write it in full to a new directory."""
    result_df = find_queries()[args.name](spark, args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=80)


def _create_reader(spark: SparkSession, args: argparse.Namespace) -> TableReader:
    if args.input:
        return parquet_reader(spark, args.input)
    if args.catalog:
        return catalog_reader(spark, args.catalog)
    return jdbc_reader(spark, **tomllib.loads(args.jdbc.read_text(encoding="utf-8")))


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    reader = _create_reader(spark, args)
    sheet = ControlSheet(
        csv_tab_reader(spark, args.control_tabs) if args.control_tabs else reader
    )
    return Inputs(Warehouse(reader), sheet, _rules(spark, args))


def _rules(spark: SparkSession, args: argparse.Namespace) -> Rules:
    if args.rules:
        return Rules.from_toml(args.rules.read_text(encoding="utf-8"))
    return read_rules(spark, args.input) if args.input else DEFAULT_RULES


def _build_parser() -> argparse.ArgumentParser:
    source, input_dir, config, output, run_time, until = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of <table>.parquet")
    source_group.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="read the tables from the session's catalog",
    )
    source_group.add_argument(
        "--jdbc",
        type=Path,
        metavar="TOML",
        help="file with url, namespace, connections, options",
    )
    input_dir.add_argument("--input", required=True, help="folder of <table>.parquet")
    config.add_argument(
        "--control-tabs",
        metavar="FOLDER",
        help="read the control sheet from five CSV tabs",
    )
    config.add_argument(
        "--rules",
        type=Path,
        metavar="TOML",
        help="business rules; default: <input>/rules.toml",
    )
    output.add_argument(
        "--output", required=True, help="folder that belongs to this job alone"
    )
    run_time.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    until.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="take only the loads before this time",
    )

    parser = argparse.ArgumentParser(prog="studypulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("publish", _publish, source, config, output, run_time)
    add_command("archive", _archive, source, config, output, run_time)
    add_command("erase", _erase, source, output)
    refresh = add_command("refresh", _refresh, source, config, output, until)
    refresh.add_argument(
        "--change-logs",
        action="store_true",
        help="apply the four change logs to their tables",
    )
    add_command("track", _track, source, output, until)
    target = add_command("stage", _stage, source).add_mutually_exclusive_group(
        required=True
    )
    target.add_argument("--output", help="folder that belongs to this job alone")
    target.add_argument(
        "--to-catalog",
        metavar="NAMESPACE",
        help="write new tables, a bucket per shuffle partition",
    )
    merge = add_command("merge", _merge, source, output, until)
    merge.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="take only the loads from this time on",
    )
    stream = add_command("stream", _stream, input_dir, config, output)
    stream.add_argument("job", choices=[*_PLAIN_STREAMS, *_COHORT_STREAMS, "roster"])
    stream.add_argument(
        "--every",
        help='keep running at an interval such as "10 minutes"; default: catch up once',
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--remove-obsolete",
        action="store_true",
        help="remove old table versions that this run wrote",
    )
    query = add_command("query", _query, input_dir)
    query.add_argument("name", choices=sorted(find_queries()), metavar="NAME")
    query.add_argument("--output", help="new folder for the result as Parquet")
    subparsers.add_parser("list", help="List the queries.")
    return parser

"""Archive each run's routed outputs as Parquet, to compare runs and audit what was published."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studypulse.operators.bounded import broadcast_if_small, create_empty_df
from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.plans.cohort import Cohort
from studypulse.plans.layout import ReportLayout
from studypulse.plans.routing import (
    RoutedPairs,
    build_routed_detail,
    build_routed_report,
)
from studypulse.publishing.names import DETAIL_OUTPUT, OUTPUTS, REPORT_OUTPUT, run_stamp
from studypulse.publishing.run import DEFAULT_RUN_TIME, output_sizes
from studypulse.session import run_concurrently
from studypulse.sources.inputs import Inputs
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import (
    list_child_names,
    is_write_complete,
    read_text,
    new_scratch_path,
    write_text,
)
from studypulse.storage.slices import PARQUET, FileFormat

DEFAULT_RUN_TIMES = (datetime(2025, 1, 1, 3, 30), DEFAULT_RUN_TIME, DEFAULT_RUN_TIME)
_RUN_PARTITION_PREFIX = "run_stamp="
# Archives are retained indefinitely and an erasure writes them twice more, so stronger compression pays off.
_ZSTD_PARQUET = FileFormat("parquet", {"compression": "zstd"})

# Staging directory for the retained rows while an erasure rewrites an output, and the staging states.
_ERASURE_STAGING_DIR = "erasure"
_IN_FLUX = "in flux"
_COPIED = "copied"
_EMPTIED = "emptied"
_EMPTY_OUTPUT_SCHEMA = "student_id bigint, destination string"


@dataclass(frozen=True)
class RunHistory:
    """The folders ``<path>/<output>/run_stamp=<stamp>/destination=<destination>/``."""

    spark: SparkSession
    path: str

    def record(
        self,
        cohort: Cohort,
        run_time: datetime,
        work: Warehouse | None = None,
        pairs: RoutedPairs | None = None,
    ) -> str:
        """Write both outputs as of ``run_time``, overwriting only that run's partitions, and return its stamp.

        Pass the cohort's ``stored_work`` and materialized ``pairs`` to reuse them across runs.
        """
        self.finish_erasure()
        stamp = run_stamp(run_time, cohort.inputs.rules)
        snapshot = cohort.reading(cohort.warehouse.as_of(run_time))
        work = (work or cohort.stored_work()).as_of(run_time)
        layout = ReportLayout.of(cohort.inputs)

        def write_output(output: str, df: DataFrame) -> None:
            _ZSTD_PARQUET.write(df, self._folder(output, stamp), ["destination"])

        run_concurrently(
            self.spark,
            lambda: write_output(
                REPORT_OUTPUT, build_routed_report(snapshot.reading(work), layout)
            ),
            lambda: write_output(
                DETAIL_OUTPUT,
                build_routed_detail(snapshot, work, pairs and pairs.as_of(run_time)),
            ),
        )
        return stamp

    def stamps(self) -> list[str]:
        """Return the stamps of runs with both outputs fully written, oldest first."""
        candidates = self._stamps_in(f"{self.path}/{REPORT_OUTPUT}")
        return [
            s
            for s in candidates
            if all(
                is_write_complete(self.spark, self._folder(out, s)) for out in OUTPUTS
            )
        ]

    def read(self, output: str, stamp: str) -> DataFrame:
        """Read one output of a run with the schema it was written with."""
        df = self._rows_in(self._folder(output, stamp))
        if df is None:
            raise LookupError(f"The run {stamp} has no rows of {output}.")
        return df

    def contents(self) -> DataFrame:
        """Return row and student counts per completed run, destination and output."""
        stamps = self.stamps()
        schema = StructType.fromDDL(
            "student_id bigint, run_stamp string, destination string"
        )

        def read_student_ids(output: str) -> DataFrame:
            if not stamps:
                return create_empty_df(self.spark, schema)
            df = PARQUET.read(
                self.spark, f"{self.path}/{output}", schema, ["destination"]
            )
            return df.filter(F.col("run_stamp").isin(stamps))

        return output_sizes(
            read_student_ids(REPORT_OUTPUT),
            read_student_ids(DETAIL_OUTPUT),
            "run_stamp",
            "destination",
        )

    def erase(self, students: DataFrame) -> None:
        """Delete all rows with the given ``student_id`` values. Outputs with no matches are not rewritten.

        Retained rows are staged first so that ``finish_erasure`` can recover from an interruption.
        Partially written files cannot be verified, so any incomplete run must be recorded again first.
        """
        self.finish_erasure()
        run_dirs = [
            self._folder(out, stamp)
            for out in OUTPUTS
            for stamp in self._stamps_in(f"{self.path}/{out}")
        ]
        if incomplete := [
            run_dir
            for run_dir in run_dirs
            if not is_write_complete(self.spark, run_dir)
        ]:
            raise RuntimeError(
                f"Nothing was erased, because these runs never finished: {', '.join(incomplete)}"
            )
        students = broadcast_if_small(students.select("student_id"))
        run_concurrently(
            self.spark,
            *[partial(self._erase_from, output, students) for output in OUTPUTS],
        )

    def finish_erasure(self) -> None:
        """Commit any rows staged by an interrupted erasure, then clear the staged data."""
        for output in OUTPUTS:
            for stamp in self._stamps_in(
                f"{self.path}/{_ERASURE_STAGING_DIR}/{output}"
            ):
                self._put_back(output, stamp)

    def _erase_from(self, output: str, students: DataFrame) -> None:
        for stamp in self._stamps_in(f"{self.path}/{output}"):
            run_dir = self._folder(output, stamp)
            staging_dir = self._folder(f"{_ERASURE_STAGING_DIR}/{output}", stamp)
            df = self._rows_in(run_dir)
            if (
                df is None
                or df.select("student_id")
                .distinct()
                .join(students, "student_id")
                .isEmpty()
            ):
                continue
            salt_columns = [
                name for name in df.columns if name in ("student_id", "sequence_id")
            ]
            retained_df = salted_join(
                df, students, find_hot_keys(df, "student_id"), salt_columns, "left_anti"
            )
            write_text(self.spark, f"{staging_dir}/state", _IN_FLUX)
            _ZSTD_PARQUET.write(
                retained_df.select(df.columns), f"{staging_dir}/rows", ["destination"]
            )
            write_text(self.spark, f"{staging_dir}/state", _COPIED)
            self._put_back(output, stamp)

    def _put_back(self, output: str, stamp: str) -> None:
        staging_dir = self._folder(f"{_ERASURE_STAGING_DIR}/{output}", stamp)
        empty_df = create_empty_df(self.spark, _EMPTY_OUTPUT_SCHEMA)
        state = read_text(self.spark, f"{staging_dir}/state")
        if state == _COPIED:
            staged = self._rows_in(f"{staging_dir}/rows")
            _ZSTD_PARQUET.write(
                empty_df if staged is None else staged,
                self._folder(output, stamp),
                ["destination"],
            )
            write_text(self.spark, f"{staging_dir}/state", _IN_FLUX)
        if state != _EMPTIED:
            _ZSTD_PARQUET.write(empty_df, f"{staging_dir}/rows", ["destination"])
            write_text(self.spark, f"{staging_dir}/state", _EMPTIED)

    def _rows_in(self, path: str) -> DataFrame | None:
        if not any(
            name.startswith("destination=")
            for name in list_child_names(self.spark, path)
        ):
            return None
        schema = (
            self.spark.read.parquet(path).withColumn("destination", F.lit("")).schema
        )
        return PARQUET.read(self.spark, path, schema, ["destination"])

    def _stamps_in(self, path: str) -> list[str]:
        names = list_child_names(self.spark, path)
        return [
            name.removeprefix(_RUN_PARTITION_PREFIX)
            for name in names
            if name.startswith(_RUN_PARTITION_PREFIX)
        ]

    def _folder(self, output: str, stamp: str) -> str:
        return f"{self.path}/{output}/{_RUN_PARTITION_PREFIX}{stamp}"


def run_archive(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Archive a run for each of ``run_times`` and return the archive's counts. Repeating a run is idempotent."""
    cohort, work = Cohort.select_with_work(spark, Inputs.open(spark, data_dir))
    history = RunHistory(spark, archive_dir or new_scratch_path(spark, "history"))
    pairs = RoutedPairs.of(cohort).stored() if len(run_times) > 1 else None
    for run_time in run_times:
        history.record(cohort, run_time, work, pairs)
    return history.contents()

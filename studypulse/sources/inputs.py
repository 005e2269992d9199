"""Load and validate the inputs of a reporting job."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from studypulse.rules import DEFAULT_RULES, Rules
from studypulse.session import run_concurrently
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.schemas import WAREHOUSE_SCHEMAS, SchemaMismatch
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import exists


@dataclass(frozen=True)
class Inputs:
    """The warehouse, control sheet and rules for a single run."""

    warehouse: Warehouse
    sheet: ControlSheet
    rules: Rules = DEFAULT_RULES

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, rules: Rules | None = None
    ) -> Inputs:
        """Open all inputs from one folder of Parquet tables. If ``rules`` is omitted, read them from the folder.

        Validating a table's schema triggers a small Spark job, so tables are opened concurrently. Errors for
        missing tables and schema mismatches are deferred until the table is used.
        """
        warehouse = Warehouse.open(spark, folder)
        sheet = ControlSheet.open(spark, folder)
        steps = [partial(warehouse.__getitem__, name) for name in WAREHOUSE_SCHEMAS]
        steps += [
            lambda: sheet["product_lists"],
            lambda: sheet["lesson_lists"],
            lambda: sheet.window,
        ]
        run_concurrently(
            spark,
            *[partial(_run_ignoring_input_errors, step) for step in reversed(steps)],
        )
        return cls(warehouse, sheet, rules or read_rules(spark, folder))

    def verify(self) -> None:
        """Eagerly open every input table so that a missing table or schema mismatch fails before any write."""
        self.warehouse.open_all()
        self.sheet.verify()


def _run_ignoring_input_errors(step: Callable[[], object]) -> None:
    with suppress(AnalysisException, SchemaMismatch):
        step()


def read_rules(spark: SparkSession, folder: str) -> Rules:
    """Read the rules from ``<folder>/rules.toml``, or return the defaults if the file does not exist."""
    path = f"{folder}/rules.toml"
    if not exists(spark, path):
        return DEFAULT_RULES
    return Rules.from_toml(
        "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    )

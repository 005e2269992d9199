"""Student progress reporting and analytics for a test-preparation school, on Apache Spark."""

from studypulse.plans.cohort import Cohort
from studypulse.plans.layout import ReportLayout
from studypulse.plans.report import build_report
from studypulse.rules import Rules
from studypulse.session import build_session
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.inputs import Inputs
from studypulse.sources.warehouse import Warehouse

__all__ = [
    "Cohort",
    "ControlSheet",
    "Inputs",
    "ReportLayout",
    "Rules",
    "Warehouse",
    "build_report",
    "build_session",
]

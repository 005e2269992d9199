"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from studypulse.session import build_session, setting
from tests.school import SchoolBuilder, make_edge_case_school

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "studypulse-tests",
        {
            # Use four cores and retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose unintended conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def namespace(spark, tmp_path_factory) -> str:
    """Create an empty namespace in the session catalog and return its name."""
    name = f"staged_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp('catalog')}'")
    return name


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 1,000 enrollments."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset of about 10,000 enrollments, enough to evaluate a model on held-out rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return make_edge_case_school().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return SchoolBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def school() -> SchoolBuilder:
    return SchoolBuilder.with_sheet()

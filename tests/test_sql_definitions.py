"""Each batch query matches its reference SQL definition on sample and edge-case data."""

from __future__ import annotations

import pytest

from studypulse.catalog import find_queries
from studypulse.sql_definitions import list_definition_names
from tests.compare import assert_same_rows, run_sql_definition

QUERIES = find_queries()
DEFINITIONS = {name: name for name in list_definition_names() if name in QUERIES} | {
    "activity_validation": "quarantined_activities",
    "warehouse_staging": "warehouse_profile",
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql_definition(input_dir, DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, input_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "enrollment_window",
        "warehouse_staging",
        "warehouse_link_audit",
        "score_trajectory",
    ],
)
def test_query_matches_sql_definition_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir),
        run_sql_definition(empty_dir, DEFINITIONS[name]),
    )

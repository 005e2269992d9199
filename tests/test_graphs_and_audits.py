"""Tests for queries whose results cannot be fully expressed in SQL."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from studypulse import Warehouse
from studypulse.analytics.content import activity_flow_rank
from studypulse.quality.identities import person_identity_clusters
from studypulse.quality.validation import validate_activities
from tests.brute_force import reference_components, reference_page_rank
from tests.compare import assert_same_rows, run_sql_definition, to_records


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    first_person_by_key = {}
    edges = []
    student_ids = {}
    for person in to_records(run_sql_definition(data_dir, "numbered_persons")):
        person_id, student_ids[person["person_id"]] = (
            person["person_id"],
            person["student_id"],
        )
        email = re.sub(
            "[A-Z]",
            lambda match: match.group().lower(),
            (person["email"] or "").strip(" "),
        )
        match_keys = [
            key for key in (student_ids[person_id], email) if key not in (None, "")
        ]
        edges += [
            (person_id, person_id),
            *[
                (person_id, first_person_by_key.setdefault(key, person_id))
                for key in match_keys
            ],
        ]
    clusters = defaultdict(list)
    for person_id, cluster_id in reference_components(edges).items():
        clusters[cluster_id].append(person_id)
    expected = [
        {
            "person_id": person_id,
            "cluster_id": cluster_id,
            "cluster_size": len(members),
            "n_student_ids": len({student_ids[member] for member in members} - {None}),
        }
        for cluster_id, members in clusters.items()
        for person_id in members
    ]
    assert_same_rows(person_identity_clusters(spark, data_dir), expected)


def test_flow_rank(spark, sample_dir, empty_dir):
    transitions = to_records(run_sql_definition(sample_dir, "activity_transitions"))
    expected = reference_page_rank(
        [(row["from_name"], row["to_name"], row["share"]) for row in transitions]
    )
    assert dict(activity_flow_rank(spark, sample_dir).collect()) == pytest.approx(
        expected, rel=1e-7
    )
    assert activity_flow_rank(spark, empty_dir).count() == 0


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    warehouse = Warehouse.open(spark, awkward_dir)
    valid_df, quarantined_df = validate_activities(warehouse, str(tmp_path))
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop("reasons")), warehouse["activities"]
    )

"""Identity resolution: find accounts of the same individual, whose progress the report would otherwise split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.text import normalise_key, parse_student_id
from studypulse.operators.graph import connected_components
from studypulse.operators.skew import find_hot_keys, salted_join, with_group_totals
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import materialize


def link_accounts(persons: DataFrame) -> DataFrame:
    """Build edges between persons who share a student id or email address.

    Each person is linked only to the smallest ``person_id`` with the same match key, which yields
    the same connected components as linking all pairs.
    """
    match_keys = persons.select(
        "person_id",
        F.posexplode(
            F.array(
                parse_student_id("student_id").cast("string"), normalise_key("email")
            )
        ).alias("kind", "clue"),
    ).filter("clue <> ''")
    edges = with_group_totals(
        match_keys, ["kind", "clue"], ["person_id"], peer=(F.min, "person_id")
    )
    return edges.selectExpr("person_id AS node", "peer")


def cluster_accounts(persons: DataFrame) -> DataFrame:
    """Return each person with their cluster's id (smallest ``person_id``), size and distinct student id count."""
    components = connected_components(link_accounts(persons)).withColumnRenamed(
        "node", "person_id"
    )
    members = materialize(
        persons.join(components, "person_id", "left").select(
            "person_id",
            F.coalesce("component", "person_id").alias("cluster_id"),
            parse_student_id("student_id").alias("number"),
        )
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_distinct("number").alias("n_student_ids"),
    )
    enriched = salted_join(
        members, cluster_stats, find_hot_keys(members, "cluster_id"), ["person_id"]
    )
    return enriched.select("person_id", "cluster_id", "cluster_size", "n_student_ids")


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by student id or email address."""
    return cluster_accounts(Warehouse.open(spark, data_dir)["persons"])

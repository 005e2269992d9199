"""Upsert activity loads into a table that holds the latest state of each attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import timestamp_ntz_literal
from studypulse.operators.ranking import last_per_group
from studypulse.operators.sieve import BloomFilter, find_duplicate_keys
from studypulse.sources.schemas import ATTEMPT_KEY, SCHEMAS
from studypulse.storage.folders import materialize
from studypulse.storage.keyed_table import KeyedTable


def get_attempt_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current attempts table at ``path``, which does not have to exist yet."""
    return KeyedTable(spark, path, SCHEMAS["activities"], ATTEMPT_KEY)


def merge_load(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch, inserting new attempts and updating those with a later ``loaded_at``.

    Only files that may contain the batch's keys are opened, and only existing rows at least as recent as
    the batch's earliest row can take precedence. That predicate is pushed down to the Parquet statistics,
    so an in-order batch reads very little of the table. Rows with no key conflict in the batch or the
    table skip deduplication and are upserted directly.
    """
    min_loaded_at = batch_df.agg(F.min("loaded_at").cast("string")).first()[0]
    recent_df = table.lookup(batch_df).filter(
        F.col("loaded_at") >= timestamp_ntz_literal(min_loaded_at)
    )
    existing_df = materialize(recent_df.select(*ATTEMPT_KEY, "loaded_at"), "rivals")
    candidates, unique_df = (
        BloomFilter.of(
            find_duplicate_keys(batch_df, ATTEMPT_KEY).union(
                existing_df.select(*ATTEMPT_KEY)
            )
        )
        .stored()
        .split(batch_df)
    )
    latest_df = last_per_group(candidates, ATTEMPT_KEY, F.col("loaded_at"))
    stored_df = existing_df.toDF(*[f"stored_{name}" for name in existing_df.columns])
    key_conditions = [F.col(name) == F.col(f"stored_{name}") for name in ATTEMPT_KEY]
    updates = latest_df.join(
        stored_df,
        [*key_conditions, F.expr("stored_loaded_at >= loaded_at")],
        "left_anti",
    )
    table.upsert(unique_df.unionByName(updates))

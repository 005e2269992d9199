"""Ingest activity files into a table partitioned by load month, writing each row exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from studypulse.functions.dates import truncate_to_period
from studypulse.operators.sieve import BloomFilter, find_duplicate_keys
from studypulse.sources.schemas import ATTEMPT_KEY, SCHEMAS
from studypulse.storage.folders import IterationCheckpointer, new_scratch_path
from studypulse.streaming.job import BatchLog, StreamJob, key_index

ROW_KEY = ("loaded_at", *ATTEMPT_KEY)


class ActivityIngest(StreamJob):
    """Append deduplicated activities to ``landed``, and rows without an enrollment to ``rejected``.

    Duplicates can arrive at any time, so streaming deduplication would need unbounded state. Seen keys
    are stored in a table instead, and each batch reads only the files covering its own load times.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        landed_schema = StructType(
            [*SCHEMAS["activities"], StructField("load_month", DateType())]
        )
        self.landed = BatchLog(spark, f"{folder}/landed", landed_schema, ["load_month"])
        self.rejected = BatchLog(spark, f"{folder}/rejected", SCHEMAS["activities"])
        self._seen = key_index(spark, f"{folder}/seen", ROW_KEY)
        self._repeats = IterationCheckpointer("repeats")

    def transform(self, activities_df: DataFrame) -> DataFrame:
        return activities_df.withColumn(
            "load_month", truncate_to_period("month", "loaded_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejected.append(
            batch_df.filter("enrollment_id IS NULL").drop("load_month"), batch_id
        )
        valid_df = batch_df.filter("enrollment_id IS NOT NULL")
        possible_duplicates_df, unique_df = BloomFilter.of(
            self._repeats.store(find_duplicate_keys(valid_df, ROW_KEY))
        ).split(valid_df)
        new_df = self.first_sightings(
            unique_df.unionByName(possible_duplicates_df.distinct()),
            self._seen,
            batch_id,
        )
        self.landed.append(new_df.hint("rebalance", "load_month"), batch_id)

    def result(self) -> DataFrame:
        return self.landed.read()


def stream_activity_ingest(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Ingest the available activity files and return the landing table."""
    job = ActivityIngest(spark, job_dir or new_scratch_path(spark, "activity-ingest"))
    return job.catch_up(data_dir)

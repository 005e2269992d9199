"""Copy the warehouse to a staging area that a run can restart from, and profile the staged tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from studypulse.operators.skew import find_hot_keys
from studypulse.operators.stacking import union_all
from studypulse.session import run_concurrently
from studypulse.sources.readers import catalog_reader, table_path
from studypulse.sources.schemas import ATTEMPT_KEY, WAREHOUSE_SCHEMAS
from studypulse.sources.warehouse import Warehouse
from studypulse.storage.folders import reads_from, new_scratch_path
from studypulse.storage.slices import PARQUET


def stage_warehouse(
    spark: SparkSession, warehouse: Warehouse, staging_dir: str
) -> Warehouse:
    """Overwrite the staged copy of every table and return the staged warehouse."""
    dfs_by_path = {
        table_path(staging_dir, name): df for name, df in warehouse.open_all().items()
    }
    if any(reads_from(df, path) for path, df in dfs_by_path.items()):
        raise ValueError(
            f"Staging into {staging_dir} would overwrite the tables that are being staged."
        )
    run_concurrently(
        spark, *[partial(PARQUET.write, df, path) for path, df in dfs_by_path.items()]
    )
    return Warehouse.open(spark, staging_dir)


def stage_bucketed_warehouse(
    spark: SparkSession, warehouse: Warehouse, namespace: str, n_buckets: int
) -> Warehouse:
    """Copy every table into a catalog namespace, bucketing activities and scores by the attempt key.

    Bucketing shuffles them once. Downstream jobs can then join scores to activities and find each attempt's
    latest state without shuffling the activities. The namespace must exist and contain none of the tables.
    """

    def save_table(name: str, df: DataFrame) -> None:
        writer = (
            _bucket_writer(df, n_buckets)
            if set(ATTEMPT_KEY) <= set(df.columns)
            else df.write
        )
        writer.saveAsTable(
            f"{namespace}.{name}", format="parquet", mode="errorifexists"
        )

    run_concurrently(
        spark,
        *[partial(save_table, name, df) for name, df in warehouse.open_all().items()],
    )
    return Warehouse(catalog_reader(spark, namespace))


def _bucket_writer(df: DataFrame, n_buckets: int) -> DataFrameWriter:
    """Return a writer with one task per bucket, except that hot-key rows are spread across tasks to avoid skew."""
    is_hot_key = F.col("activity_id").isin(*find_hot_keys(df, "activity_id").values)
    partition_key = F.when(is_hot_key, F.spark_partition_id()).otherwise(
        F.hash(*ATTEMPT_KEY)
    )
    partitioned_df = df.withColumn(
        "_task", F.pmod(partition_key, F.lit(n_buckets))
    ).repartitionById(n_buckets, "_task")
    return (
        partitioned_df.drop("_task")
        .write.bucketBy(n_buckets, *ATTEMPT_KEY)
        .sortBy(*ATTEMPT_KEY)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and blank (empty or all-space) strings for each column in a single pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(
                F.trim(name) == "" if type_name == "string" else F.lit(False)
            ).alias("n_blank"),
        )
        for name, type_name in df.dtypes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the column profiles of all nine warehouse tables."""
    profile_dfs = [
        profile_columns(warehouse[name]).select(F.lit(name).alias("table_name"), "*")
        for name in WAREHOUSE_SCHEMAS
    ]
    return union_all(profile_dfs)


def warehouse_staging(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Validate the warehouse schemas, stage the tables and profile the staged copies."""
    source = Warehouse.open(spark, data_dir)
    return profile_warehouse(
        stage_warehouse(
            spark, source, staging_dir or new_scratch_path(spark, "staging")
        )
    )

"""Parquet, catalog and JDBC readers. A reader maps a table name to a DataFrame with the declared schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from studypulse.sources.schemas import SCHEMAS, conform_to_schema

TableReader = Callable[[str], DataFrame]


def table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table under ``folder``. The table may be a single file or a folder of files."""
    return f"{folder}/{table}.parquet"


def parquet_reader(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader for ``<folder>/<table>.parquet``.

    Tables are read with their stored schema, because Spark would fill missing declared columns with nulls.
    """
    return lambda table: conform_to_schema(
        spark.read.parquet(table_path(folder, table)), table
    )


def catalog_reader(spark: SparkSession, namespace: str) -> TableReader:
    """Return a reader for tables or views named ``<namespace>.<table>`` in the session catalog."""
    return lambda table: conform_to_schema(spark.table(f"{namespace}.{table}"), table)


def jdbc_reader(
    spark: SparkSession,
    url: str,
    namespace: str,
    n_partitions: int,
    options: Mapping[str, str] | None = None,
) -> TableReader:
    """Return a parallel JDBC reader for ``<namespace>.<table>``, range-partitioned on the leading ID column.

    Every scan queries the database again, so stage the tables before reporting on them.
    """

    def load_jdbc(**source_options: str) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            url=url, preferTimestampNTZ="true", fetchsize="10000"
        )
        return reader.options(**(options or {})).load(**source_options)

    def read_table(table: str) -> DataFrame:
        relation = f"{namespace}.{table}"
        key = SCHEMAS[table].names[0]
        min_id, max_id = load_jdbc(
            query=f"SELECT MIN({key}) AS min_id, MAX({key}) AS max_id FROM {relation}"
        ).first()
        partitioning = {
            "partitionColumn": key,
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        return conform_to_schema(
            load_jdbc(
                dbtable=relation, numPartitions=str(n_partitions), **partitioning
            ),
            table,
        )

    return read_table

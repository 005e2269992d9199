"""Write Parquet or CSV tables, either unpartitioned or with one partition per audience."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from studypulse.operators.bounded import create_empty_df
from studypulse.session import recommended
from studypulse.storage.folders import list_child_names, exists
from studypulse.storage.partitions import (
    decode_partitions,
    encode_partitions,
    partition_folder,
)

# Entries that Spark writes to a table folder: data files, marker files and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|_|\.part-|\._|\w+=")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        order_by: Sequence[Column] = (),
    ) -> None:
        """Overwrite the table at ``path``, including its schema and all partitions.

        Raises ``FileExistsError`` if ``path`` contains anything that is not part of a table. With
        ``order_by`` the rows are range-partitioned and sorted, so a large partition spans multiple
        files whose names follow the sort order.
        """
        unexpected = [
            name
            for name in list_child_names(df.sparkSession, path)
            if not _TABLE_ENTRY_PATTERN.match(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} holds {unexpected[0]}, which is not part of a table, so it is not replaced."
            )
        encoded_df = encode_partitions(df, partition_by)
        self._overwrite(
            encoded_df.orderBy(*partition_by, *order_by) if order_by else encoded_df,
            path,
            partition_by,
            "static",
        )

    def write_partitions(
        self, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(
            encode_partitions(df, partition_by), path, partition_by, "dynamic"
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table with the column types and order of ``schema``, including its partition columns."""
        df = (
            spark.read.format(self.name)
            .options(**self.read_options)
            .schema(schema)
            .load(path)
        )
        quoted_cols = [f"`{name.replace('`', '``')}`" for name in schema.names]
        return decode_partitions(df, partition_by).selectExpr(*quoted_cols)

    def _overwrite(
        self, df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.format(self.name).options(
            **self.write_options, partitionOverwriteMode=overwrite_mode
        )
        # Without concurrent file writers, each task would first sort all its rows by partition.
        with recommended(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"):
            writer.partitionBy(*partition_by).mode("overwrite").save(path)


PARQUET = FileFormat("parquet")

# RFC 4180. Spark's defaults escape with a backslash, trim values and drop NUL characters.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV = FileFormat(
    "csv",
    # Cap the rows per file: multiline CSV is not splittable on read, and spreadsheets are limited
    # to about a million rows.
    write_options={
        **CSV_DIALECT,
        "lineSep": "\n",
        "emptyValue": "",
        "maxRecordsPerFile": "1000000",
    },
    read_options={**CSV_DIALECT, "lineSep": "\n", "mode": "FAILFAST"},
)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` and read it back."""
    PARQUET.write(df, path)
    return PARQUET.read(df.sparkSession, path, df.schema)


def overwrite_partitioned_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    expected_partitions: Iterable[Sequence[str]],
    order_by: Sequence[Column] = (),
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by ``partition_by``, and read it back.

    A single write produces all partitions, with large ones spread across multiple tasks. All existing
    data is removed. Each of the ``expected_partitions`` that received no rows gets a schema-only file,
    so that consumers find an empty table rather than a missing path.
    """
    spark = df.sparkSession
    file_format.write(df, path, partition_by, order_by)
    for partition_values in expected_partitions:
        folder = "/".join(
            [path, *map(partition_folder, partition_by, partition_values)]
        )
        if not exists(spark, folder):
            file_format.write(
                create_empty_df(spark, df.schema).drop(*partition_by), folder
            )
    return file_format.read(spark, path, df.schema, partition_by)

"""Corpus table access and DataFrame transformations shared across operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studypulse.operators.skew import find_hot_keys, salted_join
from studypulse.session import setting
from studypulse.storage.folders import materialize

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitised ``text``."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct so that temporary columns cannot collide with the caller's."""
    return documents.select(F.struct("*").alias("document"))


def wrapped_doc_id() -> Column:
    """Return the ID of a wrapped document."""
    return F.col("document.doc_id").cast("long")


def wrapped_text() -> Column:
    """Return the sanitised text of a wrapped document."""
    return sanitise_text("document.text")


def unwrap_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns. Where ``text`` is not null, replace the text and update ``n_chars`` if present."""
    columns = {
        name: F.col("document")[name] for name in df.schema["document"].dataType.names
    }
    if text is not None:
        columns["text"] = F.coalesce(text, columns["text"])
        if "n_chars" in columns:
            data_type = df.schema["document"].dataType["n_chars"].dataType
            columns["n_chars"] = F.coalesce(
                F.length(text).cast(data_type), columns["n_chars"]
            )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage and read it back, cleaning up its shuffle files immediately."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, label)


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, detecting hot keys and salting them by ``salt_col`` to reduce skew."""
    return salted_join(facts, dimension, find_hot_keys(facts, key), [salt_col], how)


def with_running_sums(
    df: DataFrame, partition_key: Column, order_by: Sequence[Column | str], *cols: str
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` and a grand total ``<col>_in_all`` for each of ``cols``.

    Rows are ordered by ``partition_key``, then ``order_by``. Each partition is summed independently, so only
    the partition totals are shuffled to a single task.
    """
    df = df.withColumn("_section", partition_key)
    preceding_window = Window.orderBy("_section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = Window.orderBy("_section").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = (
        df.groupBy("_section")
        .agg(*[F.sum(col).alias(col) for col in cols])
        .select(
            "_section",
            *[
                F.coalesce(F.sum(col).over(preceding_window), F.lit(0)).alias(
                    f"{col}_so_far"
                )
                for col in cols
            ],
            *[F.sum(col).over(global_window).alias(f"{col}_in_all") for col in cols],
        )
    )
    partition_window = (
        Window.partitionBy("_section")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{col}_so_far": F.col(f"{col}_so_far") + F.sum(col).over(partition_window)
        for col in cols
    }
    return (
        df.join(partition_offsets, "_section")
        .withColumns(running_sums)
        .drop("_section")
    )

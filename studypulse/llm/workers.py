"""Run Arrow functions on executors with a byte limit on batch size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text expands roughly 30x as NumPy arrays, so Spark's default of 64 MiB is far too large.
_BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add this library to ``PYTHONPATH`` for local workers."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of Arrow batches."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``function``, which returns a dict of output columns, to each Arrow batch."""
    return map_partitions(
        rows,
        lambda batches: (pa.record_batch(function(batch)) for batch in batches),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``function``, which returns a dict of output columns, to each group. Callers must bound group size."""
    prepare_workers(rows.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(function(group))

    return rows.groupBy(*keys).applyInArrow(apply, schema)

"""Shared streaming infrastructure: the file source, query start and recovery, and an exactly-once append sink."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from studypulse.operators.bounded import create_empty_df
from studypulse.session import setting, shuffle_partitions
from studypulse.sources.readers import parquet_reader, table_path
from studypulse.sources.schemas import SCHEMAS
from studypulse.storage.folders import IterationCheckpointer, list_child_names, exists
from studypulse.storage.keyed_table import KeyedTable
from studypulse.storage.slices import PARQUET

logger = logging.getLogger(__name__)

_BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024
_WATCH_SECONDS = 60


def batch_range_filter(batch_df: DataFrame, *columns: str) -> Column:
    """Build a predicate from the batch's min/max in ``columns``, so a lookup can skip most of a stored table."""
    ranges = batch_df.agg(
        *[F.array(F.min(name), F.max(name)).cast("array<string>") for name in columns]
    ).first()
    predicate = F.lit(True)
    for name, bounds in zip(columns, ranges, strict=True):
        predicate &= F.col(name).between(
            *[F.lit(bound).cast(batch_df.schema[name].dataType) for bound in bounds]
        )
    return predicate


def key_index(spark: SparkSession, path: str, keys: Sequence[str]) -> KeyedTable:
    """Return a table containing only the given activity key columns, clustered by the first."""
    return KeyedTable(
        spark, path, StructType([SCHEMAS["activities"][name] for name in keys]), keys
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and outputs in one folder.

    On restart, Spark replays the uncommitted micro-batch with the same ID, so ``store`` must be
    idempotent. Implementations achieve this by writing through ``BatchLog`` and ``KeyedTable`` and by
    reading their state from before the batch.
    """

    # Source tables, in the order their streams are passed to ``transform``.
    tables: tuple[str, ...] = ("activities",)
    output_mode = "append"
    # If true, a batch must not contain older loads than the previous batch.
    needs_load_order = False
    # If true, obsolete table versions written by this run of the job are deleted after each batch.
    removes_obsolete = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._latest_batch = IterationCheckpointer("batch")
        self._known_keys = IterationCheckpointer("known-keys")

    def prepare(self) -> None:
        """Initialize any state required before the first batch. Called on every start."""
        return

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def keyed_tables(self) -> list[KeyedTable]:
        """Return the tables that the job upserts into."""
        return [table for table in vars(self).values() if isinstance(table, KeyedTable)]

    def arrivals(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Read the source tables in ``data_dir`` as streams with their declared schemas, oldest file first.

        Batch size is capped at ``files_per_batch`` if given, and otherwise scales with the number of shuffle
        partitions. For a job that needs load order, file modification times must follow that order.
        """
        for table in self.tables:
            if any(
                not name.startswith(("_", "."))
                for name in list_child_names(self.spark, table_path(data_dir, table))
            ):
                # Validate the schema with the batch reader, as a stream would fill missing columns with nulls.
                parquet_reader(self.spark, data_dir)(table)
        # By default Spark would skip a late file whose timestamp is a week older than the newest.
        options: dict[str, str | int] = {"maxFileAge": "36500d"}
        if files_per_batch is not None:
            options["maxFilesPerTrigger"] = files_per_batch
        else:
            options["maxBytesPerTrigger"] = (
                _BATCH_BYTES_PER_PARTITION * shuffle_partitions(self.spark)
            )
        # A plain path must be a folder; a glob pattern also matches a single-file table.
        return [
            self.spark.readStream.load(
                table_path(data_dir, f"{{{table}}}"),
                "parquet",
                SCHEMAS[table],
                **options,
            )
            for table in self.tables
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is a trigger interval such as ``"10 minutes"``. Without it, the query processes the
        available data and stops.
        """
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination, logging a warning for each batch in which a watermark dropped rows."""
        query = self.start(*streams, every=every)
        terminated = False
        last_warned_batch_id = -1
        while not terminated:
            terminated = query.awaitTermination(_WATCH_SECONDS)
            for progress in query.recentProgress:
                has_dropped_rows = any(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if has_dropped_rows and progress.batchId > last_warned_batch_id:
                    logger.warning(
                        "Batch %d ignored rows that arrived out of load order.",
                        progress.batchId,
                    )
                    last_warned_batch_id = progress.batchId

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the available files in ``data_dir``, stop, and return the result."""
        self.run(*self.arrivals(data_dir, files_per_batch))
        return self.result()

    def first_sightings(
        self, df: DataFrame, seen_index: KeyedTable, batch_id: int
    ) -> DataFrame:
        """Return rows with keys not seen in earlier batches and add those keys to ``seen_index``. Call once per batch."""
        # Materialize the known keys (usually few) so that Spark knows their size before it shuffles the input.
        known_keys_df = self._known_keys.store(seen_index.lookup(df, before=batch_id))
        new_df = self._latest_batch.store(
            df.join(known_keys_df, list(seen_index.keys), "left_anti")
        )
        seen_index.upsert(new_df.select(*seen_index.keys), batch_id)
        return new_df.select(df.columns)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        if self.removes_obsolete:
            for table in self.keyed_tables():
                table.remove_obsolete()


class StatefulStreamJob(StreamJob):
    """Base class for jobs whose ``transform`` is stateful but emits no rows when only the watermark advances."""

    needs_load_order = True

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to what ``store`` needs, reading it only once. By default, return it unchanged."""
        return batch_df

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        # A no-data micro-batch would only evict old state, which the next batch with data does anyway.
        with setting(
            self.spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            return super().start(*streams, every=every)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators commit when their output is consumed, so materialize the batch once and in
        # full, whether ``store`` reads it several times or, on replay, not at all. Caching is not
        # enough: Spark misses the cache when the batch appears twice in one query plan.
        super()._handle(self._latest_batch.store(self.condense(batch_df)), batch_id)


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID, so a replay overwrites only its own partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        PARQUET.write_partitions(batch_df, self.path, [*self.partition_by, "batch_id"])

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._read(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the files of the others. Requires an empty ``partition_by``."""
        return self._read(f"{self.path}/batch_id={batch_id}")

    def _read(self, folder: str) -> DataFrame:
        if not exists(self.spark, folder):
            return create_empty_df(self.spark, self.schema)
        return PARQUET.read(self.spark, folder, self.schema, self.partition_by)

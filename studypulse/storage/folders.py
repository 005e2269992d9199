"""File and folder utilities for the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="studypulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/studypulse/{label}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job subfolder so that ``output_dir`` itself is never overwritten, or a scratch path if it is unset."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike caching, this survives executor loss and gives the planner accurate size statistics.
    The table's scratch folder is deleted when the application exits.
    """
    return _write_new_table(df, label)[0]


class ManagedFolders:
    """Tracks the folders written by its owner and restricts deletion to those folders."""

    def __init__(self):
        self._folders: set[str] = set()

    def add(self, folder: str) -> None:
        """Track a newly written folder."""
        self._folders.add(folder)

    def remove(
        self, spark: SparkSession, candidates: Iterable[str] | None = None
    ) -> None:
        """Delete all tracked folders, or only those also in ``candidates`` if given."""
        for folder in self._folders.intersection(
            self._folders if candidates is None else candidates
        ):
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
            self._folders.remove(folder)


class IterationCheckpointer:
    """Materializes each iteration's result and deletes the previous iteration's checkpoint."""

    def __init__(self, label: str):
        self._label = label
        self._own = ManagedFolders()

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next iteration. DataFrames returned by earlier calls can no longer be read."""
        checkpointed_df, folder = _write_new_table(df, self._label)
        self._own.remove(df.sparkSession)
        self._own.add(folder)
        return checkpointed_df


def write_text(spark: SparkSession, location: str, line: str) -> None:
    """Write a small single-line file. The trailing newline marks the write as complete."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(f"{line}\n".encode())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the line written by ``write_text``, or ``None`` if the file is missing or incomplete."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI. Paths without a scheme resolve to the default file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def reads_from(df: DataFrame, location: str) -> bool:
    """Return whether any input file of ``df`` is at or under ``location``."""
    prefix = qualify_path(df.sparkSession, location) + "/"
    return any(f"{file}/".startswith(prefix) for file in df.inputFiles())


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total input file size exceeds ``threshold_bytes``, short-circuiting once it does."""
    resolved_paths = (
        _resolve_hadoop_path(df.sparkSession, unquote(file)) for file in df.inputFiles()
    )
    file_sizes = (
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return any(total > threshold_bytes for total in accumulate(file_sizes))


def _write_new_table(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    folder = new_scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder), folder


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

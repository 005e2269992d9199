"""Spark session setup, temporary config overrides and helpers for running actions concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write several destination partitions concurrently instead of sorting the rows by destination.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # One report run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on local disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Reference count for each (session, setting) that ``recommended`` has temporarily applied.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    app_name: str = "studypulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings plus ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which jobs use as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A streaming query keeps the settings it started with."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def recommended(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily apply a recommended setting unless the session already sets it. Thread-safe."""
    with _setting_ref_counts_lock:
        if (
            is_managed := (spark, name) in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, RECOMMENDED_SETTINGS[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


def once(action: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``action`` so it runs on the first call; concurrent callers block until the result is ready."""
    lock, cached_action = Lock(), cache(action)

    def wrapper() -> T:
        with lock:
            return cached_action()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle.

    Returns the results in input order. If an action fails, its error is raised after the others finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Spark session helpers. The master is set by spark-submit, never by the library."""

import math
import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

Result = TypeVar("Result")

# Default config for sessions created by the library. None of these settings affect results.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries run in a cloned session. With a separate class loader per clone, every
    # restart would recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Target row count per sort or aggregation task, regardless of input size.
ROWS_PER_TASK = 500_000

_SETTINGS_LOCK = threading.RLock()
_MAX_CONCURRENT_ACTIONS = 8
_MAX_OPEN_FILES = 256


def get_session(app_name: str) -> SparkSession:
    """Get or create the Spark session for a command-line run."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings while holding a lock, and restore the previous values on exit."""
    with _SETTINGS_LOCK, _temporary_settings(spark, settings):
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size scan partitions for ``n_rows`` and disable shuffle partition coalescing.

    Spark sizes both by compressed bytes, which can put millions of station records in one task.
    These settings do not affect results, so the lock is skipped to avoid blocking other threads,
    such as streaming queries.
    """
    num_partitions = max(
        estimate_partitions(spark, n_rows), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        # Lower the open cost so that tiny files do not use up the splits meant for large ones.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _temporary_settings(spark, settings):
        yield


def side_by_side(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""

    def run_in_session(action: Callable[[], Result]) -> Result:
        # Connectors registered with a session only resolve on threads where it is active.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a file scan with too few splits for costly work. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    # A row's position in its split is stable across retries and, unlike round robin, needs no sort.
    return df.repartition(
        parallelism, *(partition_cols or [monotonically_increasing_id()])
    )


def estimate_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows`` that bounds task size and keeps the cores busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK))


def write_partitioned(
    df: DataFrame, path: str, *partition_cols: str, **options: str
) -> None:
    """Write ``df`` to ``path`` by ``partition_cols``, in files small enough for one task to read.

    Each task keeps one writer open per output partition to avoid sorting. Past the writer limit
    it sorts the remaining rows, so the scan is split by row count rather than compressed size.
    """
    spark = df.sparkSession
    num_partitions = max(
        estimate_partitions(spark, df.count()), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    }
    with session_settings(spark, settings):
        df.write.partitionBy(*partition_cols).save(
            path, maxRecordsPerFile=ROWS_PER_TASK, **options
        )


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Spark session setup and helpers for configuration, caching and concurrent execution."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Results do not depend on these settings, including the session time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every compiled plan looks up its classes over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Reference counts for temporary defaults, since threads share the session's configuration.
_DEFAULTS_IN_USE: Counter[tuple[SparkSession, str]] = Counter()
_DEFAULTS_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Set a SQL config until the last context using it exits, unless the user already set it."""
    with _DEFAULTS_LOCK:
        if (
            is_managed := (spark, key) in _DEFAULTS_IN_USE
            or spark.conf.get(key, None) is None
        ):
            _DEFAULTS_IN_USE[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            if is_managed:
                _DEFAULTS_IN_USE[spark, key] -= 1
                if not _DEFAULTS_IN_USE[spark, key]:
                    del _DEFAULTS_IN_USE[spark, key]
                    spark.conf.unset(key)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return a partition count for small, compute-heavy stages that AQE would over-coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def parallel_listing(spark: SparkSession) -> AbstractContextManager:
    """Run partition discovery with one task per core instead of one task per directory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, key, spark.sparkContext.defaultParallelism)


def parallel_writes(spark: SparkSession) -> AbstractContextManager:
    """Keep small writes parallel, since opening a file has a fixed cost regardless of row count."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k"
    )


def small_read_partitions(spark: SparkSession) -> AbstractContextManager:
    """Shrink read partitions for tasks that sort their input: rows take 10x their Parquet size."""
    return default_setting(spark, "spark.sql.files.maxPartitionBytes", "32m")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame reused across writes. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

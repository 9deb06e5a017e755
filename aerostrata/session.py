"""SparkSession creation, configuration and execution helpers."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only: these settings do not affect job results.
SQL_TUNING = {
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which a 60-column projection exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let stages with identical generated code, such as loop iterations, reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single refresh or iteration generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROWS_PER_PARTITION = 250_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``settings``."""
    options = {**_STARTUP_SETTINGS, **SQL_TUNING, **(settings or {})}
    return SparkSession.builder.appName("aerostrata").config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_conf(
    spark: SparkSession, defaults: Mapping[str, object] = SQL_TUNING
) -> AbstractContextManager[None]:
    """Within a ``with`` block, apply ``defaults`` for keys not already set in the session."""
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, missing_conf)


def limit_shuffle_partitions(
    df: DataFrame, least: int | None = None
) -> AbstractContextManager[None]:
    """Within a ``with`` block, cap shuffle partitions based on a materialized ``df``'s row count.

    Sessions are sized for their largest table, so repeated shuffles of a much smaller one would
    mostly process empty partitions. ``least`` is the minimum cap and defaults to the core count.
    """
    spark = df.sparkSession
    least = least or spark.sparkContext.defaultParallelism
    target_partitions = max(df.count() // _ROWS_PER_PARTITION, least)
    num_partitions = min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    return session_settings(spark, {_SHUFFLE_PARTITIONS: num_partitions})


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle.

    Returns the results in order. If any action fails, the first error is raised after all finish.
    """
    with default_conf(spark), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

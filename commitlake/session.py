"""Spark session setup and concurrent execution of independent actions."""

import contextvars
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
LOCAL_STARTUP_SETTINGS = {"spark.driver.memory": "4g"}

# None of the following settings affect results. Adaptive query execution splits skewed partitions
# in joins and writes. Storing timestamps as microseconds lets scans skip row groups.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

# Enough partitions for a shuffle of a few terabytes. AQE coalesces them for smaller shuffles.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
}

# In local mode, opening files and listing directories is cheap, and even a small result benefits
# from using all cores when it is written to many partitions.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.shuffle.partitions": str(2 * (os.cpu_count() or 1)),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

MAX_CONCURRENT_ACTIONS = 8

_settings_lock = threading.RLock()


def build_session(
    name: str = "commitlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    startup_conf = STARTUP_SETTINGS | (
        LOCAL_STARTUP_SETTINGS if is_local(master) else {}
    )
    builder = SparkSession.builder.appName(name).config(
        map={**startup_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_recommended_settings(spark)
    return spark


def apply_recommended_settings(spark: SparkSession) -> None:
    """Apply the recommended settings to a running session without overriding explicit values."""
    mode_settings = (
        LOCAL_SETTINGS if is_local(spark.sparkContext.master) else CLUSTER_SETTINGS
    )
    for key, value in (SETTINGS | mode_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(master: str | None) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master is not None and master.partition("[")[0] == "local"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block.

    Settings are shared across threads, so a lock serializes these blocks.
    """
    with _settings_lock:
        previous = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently so small final stages do not idle the cluster.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    for future in futures:
        future.result()

"""Helpers for running jobs on the caller's SparkSession and restoring its config afterwards."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# For a session dedicated to this library, whose jobs consist of many short queries. These avoid
# Python call-site capture per expression, session artifact lookups per generated class, and
# recompilation of recurring plans. Spark reads them at startup.
LAUNCH_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps (session id, config key) to the original value followed by the active overrides.
_layers: dict[tuple[int, str], list] = {}
_overrides_lock = threading.Lock()


@contextmanager
def override_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override settings. Contexts in different threads may overlap in any order."""
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def default_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Like ``override_settings``, but values set by the user or cluster take precedence."""
    resolved = {
        key: spark.conf.get(key, None) or value for key, value in values.items()
    }
    with override_settings(spark, resolved):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in order.

    This keeps stages with few tasks from leaving the cluster idle.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def file_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism to avoid one task per input path."""
    parallelism = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


@contextmanager
def _override_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    with _overrides_lock:
        value_stack = _layers.setdefault((id(spark), key), [spark.conf.get(key, None)])
        spark.conf.set(key, value)
        value_stack.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del value_stack[value_stack.index(value, 1)]
            if value_stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value_stack[-1])
            if len(value_stack) == 1:
                del _layers[id(spark), key]

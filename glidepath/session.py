"""SparkSession setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs require no specific configuration, so any other session also works."""
    builder = (
        SparkSession.builder.appName("glidepath")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every expression takes longer than running a small batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A refresh exceeds the default codegen cache size of 100 classes, which would force recompilation every batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Opening a file costs more than writing a low-volume hour to it, so small writes should also use all cores.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")
        .config(map=dict(options or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order.

    All actions finish before the first exception is raised, so no write outlives the call.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Create a Spark session and share it between jobs. Library functions work with any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "orderlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, connectors and credentials come from the Spark config."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks share the driver's local filesystem."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that a small job does not leave the cluster idle.

    Jobs inherit the caller's job group. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

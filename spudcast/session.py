"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "spudcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to ``spark-submit``."""
    conf = SparkConf().setAll(list({**_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run functions that submit Spark jobs in a thread pool and return their results in order.

    This lets the short stages of one job use executors that another job leaves idle.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        wrapped_jobs = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
        return [future.result() for future in futures]

"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, and return the results in input order.

    A single month or mart rarely saturates a cluster. The threads inherit the caller's job group
    and tags, so that cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

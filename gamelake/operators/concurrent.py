"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``jobs`` in a thread pool and return their results in input order.

    All jobs finish before the first error, if any, is raised. Each job inherits the caller's job
    group, tags and scheduler pool.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

"""Submit independent Spark jobs concurrently to keep the cluster fully utilised."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(*tasks: Callable[[], Result]) -> list[Result]:
    """Run the tasks concurrently in the caller's job group and return their results in order.

    Exceptions are raised only after all tasks finish, so a retry cannot race with a running task.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]

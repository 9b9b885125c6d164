"""Run a job's independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps in a thread pool to use otherwise idle cores, and return their results in order.

    Steps inherit the caller's job group and scratch scope. All steps finish before any error is raised.
    """
    # Wrap each step separately to copy the job properties, which threads must not share.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]

"""Submit independent Spark jobs concurrently so that stragglers do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run each step in a thread that inherits the caller's job group; return results in order."""
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(
        max_workers=max_workers or max(len(thread_targets), 1)
    ) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]

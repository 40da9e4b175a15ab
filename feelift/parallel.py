"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently to use otherwise idle cores, and return their results in order.

    Each action inherits the caller's job group and scheduler pool. All actions finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

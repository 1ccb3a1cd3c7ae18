"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    max_workers: int = MAX_THREADS,
) -> list[Result]:
    """Run the tasks concurrently in the caller's job group, submitting them in the given order.

    All tasks run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def together(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Call ``run_in_parallel`` on tasks passed as arguments, whose return types may differ."""
    return run_in_parallel(spark, tasks)

"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

_run_sequentially = ContextVar("in_turn", default=False)


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``action`` over ``items`` in a thread pool, preserving order. Errors are raised after all actions finish."""
    sequential = _run_sequentially.get()
    with ThreadPoolExecutor(
        1 if sequential else CONCURRENT_ACTIONS,
        initializer=lambda: _run_sequentially.set(sequential),
    ) as pool:
        # Each action gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Like :func:`parallel_map`, but for whole jobs. Jobs run concurrently; each runs its own actions sequentially.

    Concurrent jobs already keep the cluster busy. Parallelizing their actions too would only multiply
    the plans, broadcasts and threads that the application holds in memory at the same time.
    """

    def run_job(item: Item) -> Result:
        _run_sequentially.set(True)
        return job(item)

    return parallel_map(spark, run_job, items)

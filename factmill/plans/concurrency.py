"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 8


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently and return their results in order.

    This keeps the cluster busy while one action waits on straggler tasks. The actions inherit the caller's job group,
    so stopping a streaming query also cancels them.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

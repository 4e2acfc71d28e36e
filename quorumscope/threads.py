"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")


def parallel_for_each(
    spark: SparkSession,
    action: Callable[[Item], object],
    items: Iterable[Item],
    threads: int,
) -> None:
    """Call ``action`` on every item, up to ``threads`` at a time, and raise the first failure.

    Small Spark jobs spend most of their time in planning, so a few run well concurrently. Jobs
    inherit the caller's job group. With one thread, they run sequentially in the calling thread.
    """
    if threads == 1:
        for item in items:
            action(item)
        return
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    for future in futures:
        future.result()

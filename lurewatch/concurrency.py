"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def job_pool(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(func, *args)`` function. On exit, wait for all submitted calls and propagate any failure.

    Submitted calls inherit the caller's job group and tags, so cancelling by group or tag cancels them too.
    """
    futures = []

    def submit(func: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
        return futures[-1]

    with ThreadPoolExecutor(threads) as pool:
        yield submit
    for future in futures:
        future.result()

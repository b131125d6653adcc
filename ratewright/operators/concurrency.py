"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Call the steps at the same time and return their results in order.

    One step's tasks fill the cores that another leaves idle. The steps keep the caller's job
    group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, keys: Collection, fn: Callable) -> dict:
    """Call ``fn`` concurrently for each key and return ``{key: fn(key)}``."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(fn, key) for key in keys)),
            strict=True,
        )
    )

"""Helpers for submitting independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Interim = TypeVar("Interim")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 10


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Return ``[action(item) for item in items]``, running up to ``parallelism`` actions at a time.

    The submitted Spark jobs inherit the caller's job group, scheduler pool and tags.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_pipelined(
    spark: SparkSession,
    first_step: Callable[[Item], Interim],
    second_step: Callable[[Item, Interim], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Run ``second_step(item, first_step(item))`` concurrently per item. ``parallelism`` limits only ``first_step``."""
    pool = ThreadPoolExecutor(DEFAULT_PARALLELISM)

    def start_pipeline(item: Item) -> Future[Result]:
        return pool.submit(
            inheritable_thread_target(spark)(second_step), item, first_step(item)
        )

    try:
        return [
            future.result()
            for future in map_concurrently(spark, start_pipeline, items, parallelism)
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

"""Helpers for submitting independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> dict[Item, Result]:
    """Apply `func` to each item concurrently and return the results keyed by item, in input order.

    All calls run to completion even if one fails; the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: steps[index](), range(len(steps))
        ).values()
    )

"""Helpers for running Spark jobs concurrently and shipping Python code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def shipped[Function: Callable](function: Function) -> Function:
    """Register a function's module for pickling by value, so executors do not need this package installed.

    The function may use its own module's helpers and constants, but nothing else from this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function

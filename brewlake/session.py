"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; every job also runs on an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. The master defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("brewlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent callables concurrently so that their Spark jobs share the cluster.

    Each inherits the caller's context, and all finish before this function returns or raises.
    ``at_once`` sets the maximum concurrency.
    """
    if len(funcs) <= 1:
        return [func() for func in funcs]
    with ThreadPoolExecutor(at_once or len(funcs)) as pool:
        targets = (inheritable_thread_target(spark)(func) for func in funcs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    at_once: int | None = None,
) -> dict[Item, Result]:
    """Apply ``func`` to a few items (e.g. categories) via ``run_concurrently``, keyed by item."""
    items = list(items)
    funcs = (partial(func, item) for item in items)
    return dict(zip(items, run_concurrently(spark, *funcs, at_once=at_once)))

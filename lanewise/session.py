"""SparkSession setup, library configuration and concurrent execution of independent actions."""

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import (
    FIRST_COMPLETED,
    FIRST_EXCEPTION,
    ThreadPoolExecutor,
    wait,
)
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

BROADCAST_BYTES = "spark.lanewise.broadcastBytes"
RANGE_BYTES = "spark.lanewise.rangeBytes"

_CANCEL_INTERVAL_SECONDS = 0.05
_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("lanewise").config(
        map={**_RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(16 << 20)))


def range_bytes(spark: SparkSession) -> int:
    """Return the target on-disk size, in bytes, of a range partition for running totals."""
    return int(spark.conf.get(RANGE_BYTES, str(4 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action's straggler tasks overlap with the next action's tasks. Actions inherit
    the caller's job group and tags, so cancelling the caller cancels them too.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_with_timeout(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    timeout: float,
    max_workers: int,
) -> list[Result]:
    """Like `run_concurrently`, but return only the results completed within `timeout` seconds.

    If none has completed by then, wait for the first result. The first action always runs; no
    other starts after the deadline. Spark jobs of actions still running are cancelled.
    """
    sc = spark.sparkContext
    tag = f"lanewise-{uuid.uuid4().hex}"
    deadline, skipped = time.monotonic() + timeout, object()

    def run_tagged(index: int, action: Callable[[], Result]) -> Result | object:
        sc.addJobTag(tag)
        return skipped if index and time.monotonic() >= deadline else action()

    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inherit_properties(run_tagged), index, action
            )
            for index, action in enumerate(actions)
        ]
        try:
            done, pending = wait(futures, timeout, FIRST_EXCEPTION)
            while all(future.result() is skipped for future in done):
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
            results = [future.result() for future in futures if future in done]
            return [result for result in results if result is not skipped]
        finally:
            deadline = time.monotonic()
            while wait(futures, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(tag)

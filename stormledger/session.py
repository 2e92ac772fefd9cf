"""Spark session creation, configuration and concurrent job submission."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("stormledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session-wide SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class _SettingLease:
    value: str
    users: int = 0
    restore: ExitStack = field(default_factory=ExitStack)


class SharedSetting:
    """Coordinates overrides of a SQL setting between concurrent jobs in the same session.

    Jobs that need the same value run concurrently, while the others block. The original value is
    restored when the last job releases the setting.
    """

    def __init__(self, key: str) -> None:
        self._key = key
        self._turn = threading.Condition()
        self._holds: dict[SparkSession, _SettingLease] = {}

    @contextmanager
    def held_at(self, spark: SparkSession, value: str) -> Iterator[None]:
        with self._turn:
            self._turn.wait_for(
                lambda: spark not in self._holds or self._holds[spark].value == value
            )
            lease = self._holds.get(spark, _SettingLease(value))
            if lease.users == 0:
                lease.restore.enter_context(session_settings(spark, {self._key: value}))
                self._holds[spark] = lease
            lease.users += 1
        try:
            yield
        finally:
            with self._turn:
                lease.users -= 1
                if lease.users == 0:
                    self._turn.notify_all()
                    self._holds.pop(spark).restore.close()


# Unless this is set, Spark sizes file splits based on the number of cores currently available.
_min_partitions_setting = SharedSetting("spark.sql.files.minPartitionNum")


def override_min_scan_partitions(
    spark: SparkSession, min_partitions: int = 1
) -> AbstractContextManager[None]:
    """Temporarily pin the minimum scan partition count to the larger of `min_partitions` and the session's value."""
    current = (
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    return _min_partitions_setting.held_at(
        spark, str(max(int(current), min_partitions))
    )


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed to keep each within `max_per_task` and use every core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

"""SparkSession configuration and job submission helpers."""

from __future__ import annotations

import contextvars
import operator
import sys
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorts by using a shuffled hash join when every shuffle partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job overflows the default codegen cache, and iterative jobs reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, Unix domain sockets save a few TCP round trips per Python task. Socket paths have
# a length limit, which the launcher's temporary directory may exceed.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower(),
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def build_session(
    app_name: str = "starcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults, leaving master and resources to the launcher."""
    settings = settings or {}
    local_settings = (
        LOCAL_SETTINGS if settings.get("spark.master", "").startswith("local[") else {}
    )
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | local_settings | settings)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for queries executed inside the block."""
    originals = {
        key: spark.conf.get(key)
        for key in settings
        if spark.conf.get(key) != settings[key]
    }
    for key in originals:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in originals.items():
            spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few items, one thread each, so their Spark jobs run concurrently."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, steps)


class SharedResultCache:
    """Thread-safe result cache. The first caller for a key computes it while the others block."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}
        self._guard = threading.Lock()

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for ``key``, calling ``compute`` on a cache miss."""
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as settings or summary statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

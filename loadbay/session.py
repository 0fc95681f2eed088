"""Spark session defaults and the size thresholds that operators read from the session config."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load runs many short queries with similar plans, so planning and codegen are a significant part of its runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM does not JIT-compile methods above this size, which the code generated to flatten a wide record exceeds.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_BYTES = 8000


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size at which an operator switches execution strategy. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


HOT_KEY_ROWS = SizeThreshold("spark.loadbay.hotKeyRows", 10_000)
BROADCAST_BYTES = SizeThreshold("spark.loadbay.broadcastBytes", 32 << 20)
SHORT_LISTING_PAGES = SizeThreshold("spark.loadbay.shortListingPages", 256)


def build_session(
    app_name: str = "loadbay",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default settings. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_runtime_defaults(spark)
    return spark


def _apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply runtime performance settings without overriding values already set on the session."""
    defaults = {
        # The default timestamp encoding has no statistics, so watermark filters could not skip any files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        _METHOD_LIMIT: _COMPILED_BYTES,
        # By default, listing 10,000 input files launches 10,000 tasks.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    for setting, value in defaults.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap generated method size to allow JIT compilation, unless the session already sets a limit."""
    if is_unset := spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, _COMPILED_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_METHOD_LIMIT)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

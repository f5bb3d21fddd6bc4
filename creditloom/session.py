"""SparkSession defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from statistics import median_low
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.conf import RuntimeConfig

Result = TypeVar("Result")

WIDE_ROW_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which generated code for wide rows easily exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Writes with few partition values keep one file open per partition to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Stay under half the smallest G1 heap region, so blocks are ordinary short-lived objects, not humongous allocations.
_BROADCAST_SETTINGS = {"spark.broadcast.blockSize": "256k"}

# Garbage collection pauses the JVM, so the cleanup interval is a large multiple of the last GC's duration.
_MIN_CLEANUP_INTERVAL_SECONDS = 3.0
_CLEANUP_INTERVAL_FACTOR = 40

_defaults_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession | SparkContext, str]] = Counter()


def build_session(
    app_name: str = "creditloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    conf.setIfMissing("spark.sql.session.timeZone", "UTC")
    conf.setIfMissing("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in WIDE_ROW_SETTINGS.items():
        conf.setIfMissing(key, value)
    # Recording the Python call site of every expression dominates planning time on wide tables.
    conf.setIfMissing("spark.python.sql.dataFrameDebugging.enabled", "false")
    return SparkSession.builder.config(conf=conf).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_bytes(spark: SparkSession) -> int:
    """Return the total executor storage memory, in bytes, that is protected from eviction by sorts and joins."""
    sc = spark.sparkContext
    memory_sizes = [
        executor.totalOnHeapStorageMemory()
        for executor in sc._jsc.sc().statusTracker().getExecutorInfos()
    ]
    # The list includes the driver, which only runs tasks in local mode. All executors have the same memory size.
    total_bytes = median_low(memory_sizes or [0]) * max(1, len(memory_sizes) - 1)
    return int(
        total_bytes * float(sc.getConf().get("spark.memory.storageFraction", "0.5"))
    )


@contextmanager
def _scoped_defaults(
    owner: SparkSession | SparkContext,
    conf: RuntimeConfig | SparkConf,
    unset: Callable[[str], object],
    defaults: Mapping[str, str],
) -> Iterator[None]:
    with _defaults_lock:
        managed_keys = [
            key
            for key in defaults
            if _setting_ref_counts[owner, key] or conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[owner, key]:
                conf.set(key, defaults[key])
            _setting_ref_counts[owner, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _setting_ref_counts[owner, key] -= 1
                if not _setting_ref_counts[owner, key]:
                    del _setting_ref_counts[owner, key]
                    unset(key)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session.

    Settings are reference-counted and stay set until the last overlapping context exits, because a write
    fails if its config changes between planning and execution.
    """
    return _scoped_defaults(spark, spark.conf, spark.conf.unset, defaults)


def small_broadcast_blocks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the broadcast block size, unless the application has set it explicitly.

    Every stage broadcasts its task binary, and every broadcast allocates a full-block buffer (4 MB by default). Many
    short jobs allocate these faster than the JVM frees them, so the heap grows to several times the live data size.
    """
    # Broadcasts ignore the session config, and ``getConf`` only returns a copy of the SparkContext config.
    conf = spark.sparkContext._conf
    return _scoped_defaults(
        spark.sparkContext, conf, conf._jconf.remove, _BROADCAST_SETTINGS
    )


@contextmanager
def sweeping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Periodically trigger JVM garbage collection while the context is active, so Spark deletes unused shuffle files.

    Spark only deletes them once their handles are garbage collected, and by default triggers a GC every 30 minutes.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_duration = 0.0
        while not stop_event.wait(
            max(_MIN_CLEANUP_INTERVAL_SECONDS, _CLEANUP_INTERVAL_FACTOR * gc_duration)
        ):
            start_time = time.monotonic()
            spark.sparkContext._jvm.System.gc()
            gc_duration = time.monotonic() - start_time

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def run_together(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent jobs concurrently, so that straggler tasks in one job don't leave executors idle.

    Results are returned in the order of ``jobs``. Each job inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

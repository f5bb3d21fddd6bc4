"""Tests for scoped Spark settings and concurrent jobs."""

from __future__ import annotations

import gc
import time
from contextlib import ExitStack
from pathlib import Path

from creditloom.session import (
    cache_bytes,
    default_settings,
    run_together,
    small_broadcast_blocks,
    sweeping_shuffle_files,
)

MAX_RECORDS_SETTING = "spark.sql.files.maxRecordsPerFile"


def test_default_settings_do_not_override_session_config(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with default_settings(spark, {MAX_RECORDS_SETTING: "5"}):
            stack.enter_context(default_settings(spark, {MAX_RECORDS_SETTING: "5"}))
        assert spark.conf.get(MAX_RECORDS_SETTING, None) == "5"
    assert spark.conf.get(MAX_RECORDS_SETTING, None) is None


def test_small_broadcast_blocks_do_not_override_configured_block_size(
    spark, broadcast_buffer
):
    conf = spark.sparkContext._conf.set("spark.broadcast.blockSize", "2m")
    try:
        with small_broadcast_blocks(spark):
            assert broadcast_buffer() == 2 << 20
        assert broadcast_buffer() == 2 << 20
    finally:
        conf._jconf.remove("spark.broadcast.blockSize")


def test_cleanup_deletes_long_lived_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffled_rdd = spark.sparkContext.parallelize(range(10), 2).repartition(3)
    shuffled_rdd.count()
    spark._jvm.System.gc()
    new_files = list_shuffle_files() - existing_files
    del shuffled_rdd
    gc.collect()
    deadline = time.monotonic() + 120
    with sweeping_shuffle_files(spark):
        while new_files & list_shuffle_files() and time.monotonic() < deadline:
            time.sleep(0.2)
    assert new_files and not new_files & list_shuffle_files()


def test_concurrent_jobs_preserve_result_order_and_inherit_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert run_together(spark, [lambda: "first", lambda: set(sc.getJobTags())]) == [
            "first",
            {"nightly"},
        ]
    finally:
        sc.removeJobTag("nightly")


def test_local_mode_cache_size_is_fraction_of_driver_heap(spark):
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert 0.2 * heap_bytes < cache_bytes(spark) < 0.3 * heap_bytes

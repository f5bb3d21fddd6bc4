"""Test that the external shuffle is lossless, balanced, deterministic and well randomized."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, octet_length, spark_partition_id, when

from creditloom.llm.sharding import shuffle_into_shards, write_shards
from tests.brute_force import group_rows
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_colliding_columns


def assert_shards_balanced(rows, num_shards):
    rows_by_shard = group_rows(rows, lambda row: row.shard)
    sizes = [len(rows_by_shard.get(shard, [])) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in rows_by_shard.values()
    )


def ids_in_shard_order(ids_df, seed):
    rows = shuffle_into_shards(
        ids_df, "id", lit(8), 7, seed, bucket_bytes=20_000
    ).collect()
    assert_shards_balanced(rows, 7)
    return [row.id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_order_is_random_and_depends_only_on_records_and_seed(spark):
    order = ids_in_shard_order(spark.range(3001), seed=1)
    assert sorted(order) == list(range(3001))
    assert abs(np.corrcoef(order, range(3001))[0, 1]) < 0.06
    assert 0.47 < np.mean([a < b for a, b in pairwise(order)]) < 0.53
    assert (
        ids_in_shard_order(spark.range(3000, -1, -1, 3), seed=1)
        == order
        != ids_in_shard_order(spark.range(3001), seed=2)
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_edge_case_records_round_trip(spark, tmp_path, texts):
    docs = with_colliding_columns(
        documents(spark, texts),
        "bucket",
        "id",
        "record",
        "draw",
        "position",
        "first",
        "total",
    )
    sharded_df = shuffle_into_shards(
        with_colliding_columns(docs, "shard", "slot"), "doc_id", octet_length("text"), 8
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows_equal(written_df.drop("shard", "slot"), docs)
    assert_shards_balanced(written_df.collect(), 8)


def test_skewed_duplicate_rows_are_spread_across_partitions(spark):
    ids_df = spark.range(3000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    sharded_df = shuffle_into_shards(ids_df, "id", lit(8), 4, bucket_bytes=30_000)
    assert_rows_equal(sharded_df.select("id"), ids_df)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_shards_balanced(rows, 4)
    assert max(map(len, group_rows(rows, lambda row: row.task).values())) < 300


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_contiguous_with_many_sparse_buckets(spark):
    rows = shuffle_into_shards(
        spark.range(60), "id", lit(8), 7, bucket_bytes=100
    ).collect()
    assert sorted(row.id for row in rows) == list(range(60))
    assert_shards_balanced(rows, 7)


def test_order_is_deterministic_after_shuffle_file_loss(spark):
    sharded_df = shuffle_into_shards(
        spark.range(2000), "id", lit(8), 3, bucket_bytes=20_000
    )
    before = sharded_df.collect()
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert_rows_equal(sharded_df.collect(), before)


def test_files_are_sorted_by_slot_and_plan_is_jvm_only(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        spark.range(500), "id", lit(8), 2, bucket_bytes=10_000
    )
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(sharded_df))
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(250))

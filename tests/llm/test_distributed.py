"""Test the shared distributed aggregation helpers against locally computed counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from creditloom.llm.distributed import sum_over_rows, with_group_aggregates
from tests.brute_force import group_rows


@pytest.mark.parametrize("width", [5, 40_000, 300_000])
def test_sums_single_and_multi_chunk_arrays_across_tasks(spark, width):
    def accumulate_counts(acc, batch):
        ids = np.asarray(batch["id"])
        np.add.at(acc, (ids % 2, ids * 7919 % width), 1)

    accumulate_counts(expected := np.zeros((2, width)), {"id": np.arange(5000)})
    np.testing.assert_array_equal(
        sum_over_rows(spark.range(0, 5000, 1, 11), (2, width), accumulate_counts),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_aggregates_hot_key_without_shuffling_it_to_one_partition(spark):
    df = spark.range(3000).withColumn("key", greatest(col("id") - 1999, lit(0)))
    result_df = with_group_aggregates(
        df, "key", "id", {"rows": (F.sum, lit(1)), "last": (F.max, col("id"))}
    )
    actual = result_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (row_id, 2000, 1999) if row_id < 2000 else (row_id, 1, row_id)
        for row_id in range(3000)
    ]
    assert sorted((row.id, row.rows, row.last) for row in actual) == expected
    assert max(map(len, group_rows(actual, lambda row: row.task).values())) < 1500

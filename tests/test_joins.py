"""Tests that joins preserve rows, resolve column name collisions deterministically and salt skewed keys."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from creditloom.operators.joins import (
    BROADCAST_THRESHOLD_SETTING,
    LookupTable,
    attach_group_count,
    left_join,
    disable_broadcast_if_large,
    star_join,
)
from creditloom.session import default_settings
from creditloom.storage.workspace import materialize, create_local_df
from tests.comparison import assert_rows_equal, physical_plan


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_star_join_suffixes_duplicate_columns_in_join_order(spark):
    base_df = create_local_df(spark, [(1, 10), (2, 20)], "id int, amount int")
    first_df = create_local_df(
        spark, [(1, 11, 1), (3, 31, 3)], "id int, AMOUNT int, n int"
    )
    other_dfs = [
        create_local_df(spark, [(2, value)], "id int, n int") for value in (5, 6, 7)
    ]
    joined_df = star_join(base_df, [first_df, *other_dfs], "id")
    assert joined_df.columns == [
        "id",
        "amount_x",
        "AMOUNT_y",
        "n_x",
        "n_y",
        "n_x~2",
        "n_y~2",
    ]
    assert_rows_equal(
        joined_df, [(1, 10, 11, 1, None, None, None), (2, 20, None, None, 5, 6, 7)]
    )


def test_empty_suffix_preserves_column_names(spark):
    df = create_local_df(spark, [(1, 2)], "id int, n int")
    assert left_join(df, df, "id", suffixes=("", "_other")).columns == [
        "id",
        "n",
        "n_other",
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [("a", 1), ("a", 1), ("b", None), (None, 0)]),
        ("left_semi", [("a",), ("a",), (None,)]),
        ("left_anti", [("b",)]),
    ],
)
def test_lookup_join_result_is_independent_of_table_size(
    spark, either_size, how, expected
):
    lookup = LookupTable.of(
        create_local_df(
            spark, [("a", 1), ("z", 26), (None, 0)], "letter string, place int"
        ),
        ["letter"],
    )
    df = create_local_df(spark, zip(["a", "a", "b", None]), "initial string")
    assert_rows_equal(lookup.join(df, on=["initial"], how=how), expected)


def test_lookup_is_broadcast_only_within_threshold(spark):
    def uses_broadcast_join(text_length):
        df = spark.range(100).withColumn("text", repeat(lit("x"), text_length))
        return "ShuffledHashJoin" not in physical_plan(
            LookupTable.of(df, ["id"]).join(spark.range(10**6))
        )

    with default_settings(spark, {BROADCAST_THRESHOLD_SETTING: "64000"}):
        assert uses_broadcast_join(10)
        assert not uses_broadcast_join(1000)


@pytest.mark.parametrize("hot_key", [7, None])
def test_identical_rows_of_hot_key_are_spread_across_partitions(
    spark, as_if_large, hot_key
):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") + 10)
    skewed_df = spark.range(0, 40_000, numPartitions=16).select(
        key.alias("key"), lit(1).alias("one")
    )
    joined_df = attach_group_count(skewed_df, "key", "one", "copies")
    assert largest_partition_share(joined_df) < 0.4
    assert_rows_equal(
        joined_df.groupBy("copies").count(),
        [(1, 20_000), (None if hot_key is None else 20_000, 20_000)],
    )


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_large):
    df = spark.range(0, 1000, numPartitions=8).select(lit(7).alias("key"))
    lookup = LookupTable.of(
        create_local_df(spark, [(7, "found")], "key bigint, result string"), ["key"]
    )
    assert lookup.join(df).where(col("result") == "found").count() == 1000


def test_broadcast_threshold_uses_in_memory_size_for_compressible_table(spark):
    def uses_broadcast_join(num_rows):
        materialized_df = materialize(
            spark.range(num_rows).withColumns(
                {f"share_{i}": lit(0.0) for i in range(20)}
            )
        )
        return "Broadcast" in physical_plan(
            left_join(
                spark.range(10**6), disable_broadcast_if_large(materialized_df), "id"
            )
        )

    with default_settings(spark, {BROADCAST_THRESHOLD_SETTING: "500000"}):
        assert uses_broadcast_join(100)
        assert not uses_broadcast_join(10_000)

"""Tests that sliced scans match a sequential pass over each sorted group and that medians are exact."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from creditloom.operators.medians import exact_median, group_median
from creditloom.operators.ordering import SLICE, OrderedSlices, scan_in_order, top_k
from creditloom.storage.workspace import create_local_df
from tests.brute_force import group_rows
from tests.comparison import assert_rows_equal, physical_plan

SCHEMA = "key string, step int, amount bigint, note string"


def make_sample_rows(num_rows=600):
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{i}" for i in range(40)]
    return [
        (rng.choice(keys), step, rng.randint(-5, 9), rng.choice(["a", "b", None]))
        for step in range(num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_computes_running_sums_and_lag_values_across_slices(
    spark, either_size, keys
):
    rows, expected = make_sample_rows(), []
    for group in group_rows(
        reversed(rows), lambda row: row[0] if keys else None
    ).values():
        running_sums = list(accumulate(row[2] for row in group))
        lagged = [None] + [row[3] for row in group]
        expected += [
            (*row, i + 1, len(group), running_sums[i], running_sums[-1], lagged[i])
            for i, row in enumerate(group)
        ]

    df = create_local_df(spark, rows, SCHEMA)
    scanned_df = scan_in_order(
        df, keys, [desc("step")], sums=["amount"], previous=["note"]
    )
    added_cols = [
        "position",
        "group_rows",
        "amount_so_far",
        "amount_total",
        "note_previous",
    ]
    assert_rows_equal(scanned_df.select(*df.columns, *added_cols), expected)


def test_skewed_group_is_spread_across_slices(spark, as_if_large):
    slices = OrderedSlices.in_order(
        create_local_df(spark, make_sample_rows(), SCHEMA), ["key"], ["step"]
    )
    assert slices.count == 8
    assert slices.rows.where(col("key") == "hot").select(SLICE).distinct().count() >= 3
    assert slices.rows.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 600 / 5


def test_scan_returns_no_rows_for_empty_input(spark, either_size):
    assert (
        scan_in_order(
            create_local_df(spark, [], SCHEMA), ["key"], ["step"], sums=["amount"]
        ).count()
        == 0
    )


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(0, 1000, numPartitions=4), [desc("id")], 3)
    assert "TakeOrderedAndProject" in physical_plan(top_df)
    assert_rows_equal(top_df, [(999, 1), (998, 2), (997, 3)])


@pytest.mark.parametrize("max_values", [10**6, 1000, 1])
def test_median_is_exact_for_any_number_of_refinement_passes(
    spark, either_size, max_values
):
    rng = random.Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 8) for _ in range(30_000)],
        "odd count": [rng.gauss(0, 1) for _ in range(5001)],
        "two heaps": [1.0] * 2000 + [9.0] * 2000,
        "heap below the middle": [0.0] * 3000 + [rng.random() + 1 for _ in range(3000)],
        "heap above the middle": [rng.random() for _ in range(2999)] + [7.0] * 3001,
        "constant": [4.0] * 500,
        "pair": [1.0, 2.0],
        "single": [-3.0],
        "no values": [],
        None: [5.0, 6.0, 100.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, "key string, value double").repartition(5)
    medians_df = exact_median(
        df, ["key"], "value", {"known": count("value")}, max_values=max_values
    )
    assert {row.key: (row.known, row.median_value) for row in medians_df.collect()} == {
        key: (len(values), statistics.median(values) if values else None)
        for key, values in groups.items()
    }


def test_group_median_supports_integer_columns(spark):
    df = create_local_df(
        spark,
        [("a", 1, 0.5), ("a", 2, None), (None, None, 1.0)],
        "key string, n bigint, x double",
    )
    assert_rows_equal(
        group_median(df, ["key"], ["n", "x"]), [("a", 1.5, 0.5), (None, None, 1.0)]
    )

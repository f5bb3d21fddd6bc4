"""Tests for the shared null handling, division and column naming functions."""

from __future__ import annotations

from math import inf

import pytest
from pyspark.sql.functions import col, lit

from creditloom.functions.aggregates import mean_gap, nonzero_count, percent_of, total
from creditloom.functions.names import column, make_unique_names
from creditloom.functions.scalars import (
    array_literal,
    bin_start,
    in_range,
    not_below,
    ratio,
    row_mean,
    row_sum,
    to_whole_units,
)
from creditloom.session import default_settings
from creditloom.storage.workspace import materialize, create_local_df
from tests.awkward_tables import CATEGORIES


def evaluate(spark, rows, schema, *expressions):
    return [
        tuple(row)
        for row in create_local_df(spark, rows, schema).select(*expressions).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_returns_signed_infinity_or_null(spark, ansi):
    operands = [
        (6, 4),
        (5, 0),
        (-5, 0),
        (5, -0.0),
        (0, 0),
        (None, 0),
        (5, None),
        (-inf, 0),
        (inf, inf),
    ]
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(
            spark,
            operands,
            "a double, b double",
            ratio("a", "b"),
            ratio("a", "b", on_zero="null"),
        )
    assert [row[0] for row in results] == [
        1.5,
        inf,
        -inf,
        inf,
        None,
        None,
        None,
        -inf,
        None,
    ]
    assert [row[1] for row in results] == [1.5] + [None] * 8


def test_ratio_rejects_invalid_on_zero_mode(spark):
    with pytest.raises(ValueError, match="on_zero"):
        ratio("a", "b", on_zero="zero")


def test_row_wise_aggregates_propagate_or_skip_nulls(spark):
    cols = ["a", "b", "c"]
    exprs = (
        row_sum(cols, skip_nulls=False),
        row_sum(cols, skip_nulls=True),
        row_mean(cols),
    )
    rows = [(1, 2, 3), (1, None, 3), (None, None, None)]
    assert evaluate(spark, rows, "a double, b double, c double", *exprs) == [
        (6, 6, 2),
        (None, 4, 2),
        (None, 0, None),
    ]


def test_to_whole_units_truncates_and_bin_start_floors(spark):
    exprs = (
        to_whole_units("day", 365),
        to_whole_units("day", 365, absolute=True),
        bin_start("day", 100),
    )
    assert evaluate(
        spark, zip([-9489, -9490, -1, 400, None]), "day bigint", *exprs
    ) == [
        (-25, 25, -9500),
        (-26, 26, -9500),
        (0, 0, -100),
        (1, 1, 400),
        (None, None, None),
    ]


def test_flags_are_never_null(spark):
    flags = evaluate(
        spark, zip([-1, 0, 2, 3, None]), "x bigint", not_below("x"), in_range("x", 0, 2)
    )
    assert flags == [(0, 0), (1, 1), (1, 1), (1, 0), (1, 0)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0, 6, None, 2], (8, 3, 25.0, 1.5)), ([None, None], (0, 2, 0.0, 0.0))],
)
def test_aggregates_handle_nulls(spark, values, expected):
    aggregates = (
        total("x"),
        nonzero_count("x"),
        percent_of(col("x") > 2),
        mean_gap("x"),
    )
    assert evaluate(spark, zip(values), "x bigint", *aggregates) == [expected]


def test_make_unique_names_suffixes_empty_names_and_case_insensitive_duplicates():
    requested_names = ["Open", "open", "OPEN", "open~2", "", "target", "other"]
    names = make_unique_names(requested_names, taken=["TARGET"])
    assert names == ["Open", "open~2", "OPEN~3", "open~2~2", "~2", "target~2", "other"]


def test_category_column_names_round_trip_through_storage(spark):
    names = make_unique_names(
        [*CATEGORIES, "I", "i", "\N{LATIN SMALL LETTER DOTLESS I}", "*"]
    )
    df = spark.range(1).select(*[lit(i) for i in range(len(names))]).toDF(*names)
    assert list(materialize(df).select(*map(column, names)).first()) == list(
        range(len(names))
    )


def test_array_literal_preserves_special_characters_and_precision(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    row = (
        spark.range(1)
        .select(array_literal(CATEGORIES, "string"), array_literal(numbers, "double"))
        .first()
    )
    assert list(row) == [CATEGORIES, numbers]

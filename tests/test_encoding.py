"""Test one-hot encoding, category shares, label encoding and fold assignment."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, format_string, lit, md5

from creditloom.features.bureau import balance_features, bureau_features
from creditloom.features.previous import previous_features
from creditloom.features.snapshots import card_features, pos_cash_features
from creditloom.operators.encoding import (
    LabelEncoder,
    category_shares,
    fit_label_codes,
    one_hot,
)
from creditloom.operators.folds import assign_folds, fold_split
from creditloom.plans.catalog import reports
from creditloom.sources.schemas import COLUMN_TYPES
from creditloom.sources.tables import SourceTables
from creditloom.storage.workspace import materialize, create_local_df
from tests.brute_force import known, load
from tests.comparison import assert_rows_equal


def test_one_hot_sorts_columns_and_encodes_null_as_all_zeros(spark):
    df = create_local_df(
        spark, enumerate(["b", "B", None, "a.1"]), "id int, state string"
    )
    encoded = one_hot(df, "state", "is_", drop=True)
    assert encoded.columns == ["id", "is_B", "is_a.1", "is_b~2"]
    assert_rows_equal(encoded, [(0, 0, 0, 1), (1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 1, 0)])


def test_every_status_has_an_indicator_column(spark, awkward_dir):
    rows = load(awkward_dir, "bureau_balance")
    statuses = sorted(set(known(rows, "status")))
    expected = [
        (*row.values(), *(int(row["status"] == status) for status in statuses))
        for row in rows
    ]
    assert_rows_equal(
        reports()["monthly_status_indicators"](spark, awkward_dir), expected
    )


def test_reports_support_high_cardinality_categories(spark, tmp_path):
    count = 10_050
    category = format_string("c%05d", "id")
    parity = col("id") % 2
    overrides = {"sk_id_bureau": parity, "sk_id_curr": parity, "sk_id_prev": col("id")}
    overrides |= {"status": category, "channel_type": category}
    for name in ("bureau_balance", "previous_application"):
        cols = [
            overrides.get(column, lit(None)).cast(dtype).alias(column)
            for column, dtype in COLUMN_TYPES[name].items()
        ]
        spark.range(count).select(cols).write.parquet(str(tmp_path / f"{name}.parquet"))

    shares = reports()["bureau_balance_features"](spark, str(tmp_path)).where(
        col("feature").contains("status")
    )
    pairs = product((0, 1), range(count))
    assert_rows_equal(
        shares,
        [
            (key, f"avg_buro_buro_bal_status_c{n:05d}", (n % 2 == key) * 2 / count)
            for key, n in pairs
        ],
    )
    assert_rows_equal(
        reports()["prev_diversity"](spark, str(tmp_path)).select("channel_kinds"),
        [(count // 2,)] * 2,
    )
    encoded = reports()["one_hot_previous_applications"](spark, str(tmp_path)).where(
        "sk_id_prev % 1004 = 9"
    )
    assert_rows_equal(
        encoded,
        [
            (n, n % 2, [int(index == n) for index in range(count)])
            for n in range(9, count, 1004)
        ],
    )


def test_wide_shares_match_between_counter_and_row_based_aggregation(
    spark, awkward_dir, monkeypatch, either_size
):
    def compute_features():
        tables = SourceTables(spark, awkward_dir)
        return [
            bureau_features(
                tables["bureau"], balance_features(tables["bureau_balance"])
            ),
            previous_features(
                tables["previous_application"], {"channel_type": ["Open", "vanished"]}
            ),
            pos_cash_features(tables["pos_cash_balance"]),
            card_features(tables["credit_card_balance"]),
        ]

    counter_based_dfs = compute_features()
    monkeypatch.setattr("creditloom.operators.shares.MAX_COUNTERS", 0)
    for row_based_df, expected in zip(compute_features(), counter_based_dfs):
        assert row_based_df.dtypes == expected.dtypes
        assert_rows_equal(row_based_df, expected)


@pytest.mark.parametrize("max_counters", [90, 1])
def test_category_shares_include_nulls_in_denominator(spark, max_counters):
    rows = [
        (1, "x", None),
        (1, "x", "x"),
        (1, "y", None),
        (1, None, None),
        (2, None, None),
        (None, "z", "z"),
    ]
    df = create_local_df(spark, rows, "id int, a string, b string")
    shares = category_shares(df, "id", {"a": "a_", "b": "b_"}, max_counters)
    assert_rows_equal(shares, [(1, "a_x", 0.5), (1, "a_y", 0.25), (1, "b_x", 0.25)])


def test_label_codes_follow_first_appearance_and_unseen_values_are_minus_one(
    spark, either_size
):
    train_df = create_local_df(
        spark, [(4, "b"), (2, "a"), (3, None), (1, "b")], "id int, text string"
    )
    new_df = create_local_df(
        spark, [(5, "a"), (6, "c"), (7, None)], "id int, text string"
    )
    encoder = LabelEncoder(materialize(fit_label_codes(train_df, ["text"], "id")))
    assert_rows_equal(
        encoder.encode(train_df.union(new_df)),
        zip(range(1, 8), [0, 1, -1, 0, 1, -1, -1]),
    )


def test_label_encoder_handles_all_null_column_with_non_string_type(spark):
    train_df = create_local_df(spark, [(1, "a")], "id int, text string")
    encoder = LabelEncoder(materialize(fit_label_codes(train_df, ["text"], "id")))
    assert_rows_equal(
        encoder.encode(create_local_df(spark, [(2, None)], "id int, text double")),
        [(2, -1)],
    )


def test_label_encoder_supports_high_cardinality(spark, as_if_large):
    train_df = spark.range(0, 30_000, numPartitions=6).withColumn(
        "text", md5(col("id").cast("string"))
    )
    encoded = LabelEncoder(
        materialize(fit_label_codes(train_df, ["text"], "id"))
    ).encode(train_df)
    assert encoded.where(col("text") == col("id")).count() == 30_000


def collect_fold_assignments(ids_df, **options):
    return dict(assign_folds(ids_df, "id", **options).collect())


@pytest.mark.parametrize("rows", [3, 2003])
def test_remainder_rows_are_assigned_to_first_folds(spark, rows):
    sizes = Counter(collect_fold_assignments(spark.range(rows)).values())
    assert [sizes[fold] for fold in range(1, 6)] == [
        rows // 5 + (fold <= rows % 5) for fold in range(1, 6)
    ]


def test_folds_are_random_and_depend_only_on_keys_and_seed(spark):
    ids_df = spark.range(2**33, 2**33 + 4000)
    folds = collect_fold_assignments(ids_df)
    assert (
        0.17
        < sum(a == b for a, b in pairwise(fold for _, fold in sorted(folds.items())))
        / 3999
        < 0.23
    )
    assert collect_fold_assignments(ids_df, seed=1) != folds

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "300")
    assert (
        collect_fold_assignments(other_session.range(2**33 + 3999, 2**33 - 1, -1, 3))
        == folds
    )


def test_fold_split_divides_rows_into_train_and_validation(spark):
    train_df, validation_df = fold_split(assign_folds(spark.range(11), "id"), 1)
    assert validation_df.count() == 3
    assert sorted(row.id for row in train_df.union(validation_df).collect()) == list(
        range(11)
    )

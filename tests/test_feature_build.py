"""Test that the stored feature matrices are complete across input formats and build restarts."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error

from creditloom.features import build
from creditloom.features.build import FeatureBuilder, FeatureStore, build_features
from creditloom.features.matrix import (
    APPLICATION,
    assemble_matrix_with_layout,
    assemble_matrix,
    feature_names,
    get_features_by_source,
    replace_history_features,
)
from creditloom.model.examples import MAX_FEATURE_VALUE, MISSING_VALUE
from creditloom.operators.folds import fold_split
from creditloom.plans.catalog import reports, sql_for
from creditloom.plans.modelling import matrices
from creditloom.sources.csv_files import write_csv
from creditloom.sources.schemas import HISTORY_TABLES, SOURCE_TABLES
from creditloom.sources.tables import SourceTables
from creditloom.storage.versioned import VersionedFolder
from tests import awkward_tables
from tests.brute_force import group_rows, known, load
from tests.comparison import assert_rows_equal, connect_duckdb, physical_plan


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("build"))


@pytest.fixture(scope="module")
def store(spark, awkward_dir, out_dir):
    return build_features(spark, awkward_dir, out_dir)


@pytest.fixture(scope="module")
def rows(store):
    return store.matrix.toArrow().to_pylist()


def run_reference_sql(report, folder):
    with connect_duckdb(folder) as connection:
        result = connection.execute(sql_for(reports()[report]))
        return [
            dict(zip((name for name, *_ in result.description), row))
            for row in result.fetchall()
        ]


def test_splits_share_numeric_features_and_exclude_label(store, awkward_dir):
    assert store.split("train").count() == len(awkward_tables.TRAIN_IDS)
    assert store.split("test").count() == len(awkward_tables.TEST_IDS)
    assert {dtype for _, dtype in store.split("train").dtypes} == {
        "int",
        "bigint",
        "double",
    }
    assert "target" not in store.matrix.columns
    assert_rows_equal(
        store.labels,
        [
            (row["sk_id_curr"], row["target"])
            for row in load(awkward_dir, "application_train")
        ],
    )


def test_long_format_reports_match_wide_tables(
    spark, store, rows, awkward_dir, out_dir
):
    def unpivot(wide_rows, keys):
        return [
            (*(row[key] for key in keys), *cell)
            for row in wide_rows
            for cell in row.items()
            if cell[0] not in keys
        ]

    assert_rows_equal(
        matrices.feature_values(spark, awkward_dir, out_dir),
        unpivot(rows, ["split", "sk_id_curr"]),
    )
    report_sources = {
        "previous_feature_values": "previous_application",
        "pos_feature_values": "pos_cash_balance",
    }
    for report, source in report_sources.items():
        wide_rows = store.table(source).toArrow().to_pylist()
        assert_rows_equal(
            reports()[report](spark, awkward_dir), unpivot(wide_rows, ["sk_id_curr"])
        )


def test_profile_reports_missing_infinite_and_constant_values(
    spark, store, rows, awkward_dir, out_dir
):
    rows_by_split = group_rows(rows, lambda row: row["split"])
    profile = matrices.feature_matrix_profile(spark, awkward_dir, out_dir).collect()
    assert len(profile) == 2 * len(feature_names(store.matrix))
    assert any(stats.infinite_count for stats in profile)
    for stats in profile:
        split_rows = rows_by_split[stats.split]
        values = known(split_rows, stats.feature)
        assert (stats.row_count, stats.missing_count) == (
            len(split_rows),
            len(split_rows) - len(values),
        )
        assert stats.infinite_count == sum(map(math.isinf, values))
        assert stats.is_constant == (
            len({row[stats.feature] for row in split_rows}) == 1
        )


def test_model_matrix_has_finite_feature_vector_for_every_row(
    spark, rows, awkward_dir, out_dir
):
    def impute_and_clip(value):
        return (
            MISSING_VALUE
            if value is None
            else max(-MAX_FEATURE_VALUE, min(MAX_FEATURE_VALUE, float(value)))
        )

    vectors_df = matrices.model_matrix(spark, awkward_dir, out_dir)
    names = vectors_df.schema["features"].metadata["names"]
    assert_rows_equal(
        vectors_df,
        [
            (
                row["split"],
                row["sk_id_curr"],
                [impute_and_clip(row[name]) for name in names],
            )
            for row in rows
        ],
    )


def test_train_only_build_preserves_test_matrix(spark, store, awkward_dir, out_dir):
    assert build_features(spark, awkward_dir, out_dir, ["train"]).split(
        "test"
    ).count() == len(awkward_tables.TEST_IDS)


def test_restart_rebuilds_only_incomplete_or_stale_stages(
    spark, store, tmp_path, monkeypatch
):
    def fail_aggregation(payments):
        return payments.select(
            raise_error("the executor is gone").cast("bigint").alias("sk_id_curr")
        )

    def run_and_get_rebuilt_stages():
        return {
            row.stage
            for row in matrices.complete_feature_build(
                spark, input_dir, build_dir
            ).collect()
            if not row.reused
        }

    tables = awkward_tables.build()
    build_dir = str(tmp_path / "out")
    input_dir = awkward_tables.write(tables, tmp_path / "in")
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="the executor is gone"
    ):
        patched.setitem(
            build._HISTORY_AGGREGATORS, "installments_payments", fail_aggregation
        )
        build_features(spark, input_dir, build_dir)
    assert run_and_get_rebuilt_stages() == {"installments_payments", "matrix"}
    assert_rows_equal(FeatureStore(spark, f"{build_dir}/features").matrix, store.matrix)
    assert run_and_get_rebuilt_stages() == set()

    awkward_tables.write(
        {"bureau_balance": tables["bureau_balance"].slice(100)}, tmp_path / "in"
    )
    assert run_and_get_rebuilt_stages() == {"bureau_balance", "bureau", "matrix"}


def test_extra_csv_columns_are_propagated_by_type(spark, store, tmp_path):
    for name, table in awkward_tables.build().items():
        if name in SOURCE_TABLES:
            text = None if name == "application_test" else "x"
            extra_cols = {
                "extra.number": lit(2.5),
                "extra text": lit(text).cast("string"),
            }
            extended_df = spark.createDataFrame(table).withColumns(extra_cols)
            write_csv(
                extended_df.toDF(*map(str.upper, extended_df.columns)),
                str(tmp_path / "csv" / f"{name}.csv"),
            )
    matrix = build_features(spark, str(tmp_path / "csv")).matrix

    hot_key_row = (
        matrix.where(col("sk_id_curr") == awkward_tables.HOT_APPLICANT_ID)
        .first()
        .asDict()
    )
    suffixes = ["_x", "_y", "_x~2", "_y~2"]
    assert {name: value for name, value in hot_key_row.items() if "extra" in name} == {
        **{f"extra.number{suffix}": 2.5 for suffix in suffixes},
        **{
            f"{prefix}extra.number": 2.5 for prefix in ("avg_buro_", "cc_bal_", "inst_")
        },
        "extra text": 0,
        "extra text_x": 1.0,
    }
    assert_rows_equal(
        matrix.where("split = 'test'").select("`extra text`").distinct(), [(-1,)]
    )
    compared_cols = [
        "split",
        "sk_id_curr",
        *get_features_by_source(store.matrix, "installments_payments").values(),
        "cost_income",
    ]
    assert_rows_equal(
        matrix.select(*compared_cols), store.matrix.select(*compared_cols)
    )


@pytest.mark.parametrize("empty", [HISTORY_TABLES, SOURCE_TABLES])
def test_build_handles_empty_tables(spark, tmp_path, empty):
    tables = awkward_tables.build()
    tables.update({name: tables[name].slice(0, 0) for name in empty})
    matrix_rows = matrices.build_feature_matrix(
        spark, awkward_tables.write(tables, tmp_path)
    ).collect()
    assert (
        len(matrix_rows)
        == tables["application_train"].num_rows + tables["application_test"].num_rows
    )
    count_cols = ("bureau_loans", "prev_rows", "pos_rows", "card_rows", "inst_rows")
    assert all(row[name] is None for row in matrix_rows for name in count_cols)


def test_existing_vocabulary_preserves_category_to_column_mapping(
    spark, store, tmp_path
):
    tables = awkward_tables.build()
    loans = tables["bureau"]
    tables["bureau"] = loans.set_column(
        2, "credit_active", pa.array(["OPEN"] * loans.num_rows)
    )
    new_sources = SourceTables(spark, awkward_tables.write(tables, tmp_path / "in"))
    features = FeatureBuilder(
        new_sources, str(tmp_path / "out"), store.table("vocabulary")
    ).histories(["bureau"])["bureau"]
    assert set(features.columns) == {*store.table("bureau").columns, "ca__OPEN~3"}
    assert_rows_equal(
        features.select("ca__Open", "ca__open~2", "ca__OPEN~3").distinct(),
        [(0.0, 0.0, 1.0)],
    )


def test_stored_fold_splits_match_summary_counts(spark, awkward_dir, tmp_path):
    summary = matrices.fold_split_summary(spark, awkward_dir, str(tmp_path)).collect()
    folder = VersionedFolder(spark, f"{tmp_path}/folds").current().path
    features = spark.read.parquet(f"{folder}/features")
    labels = spark.read.parquet(f"{folder}/labels")
    assert "target" not in features.columns
    for stored_df in (features, labels):
        assert_rows_equal(
            stored_df.select("sk_id_curr", "fold"),
            matrices.assign_folds(spark, awkward_dir),
        )
    assert [stats.valid_rows for stats in summary] == [19, 19, 19, 18, 18]
    for stats in summary:
        train_labels, valid_labels = (
            known(split_df.collect(), "target")
            for split_df in fold_split(labels, stats.fold)
        )
        assert tuple(stats)[1:] == (
            len(train_labels),
            len(valid_labels),
            sum(train_labels),
            sum(valid_labels),
        )


def test_small_history_feature_tables_are_not_broadcast(store):
    application_cols = get_features_by_source(store.matrix, APPLICATION)
    applications_df = store.matrix.select(
        "sk_id_curr", *application_cols.values()
    ).toDF("sk_id_curr", *application_cols)
    for matrix in assemble_matrix(
        applications_df, store.histories()
    ), assemble_matrix_with_layout(store.matrix, applications_df, store.histories()):
        assert "Broadcast" not in physical_plan(matrix)


def test_replacement_history_features_are_not_broadcast(store):
    assert "Broadcast" not in physical_plan(
        replace_history_features(store.matrix, "bureau", store.table("bureau"))
    )

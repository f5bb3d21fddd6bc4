"""End-to-end tests for the CLI scoring job and the downstream jobs that read its outputs."""

from __future__ import annotations

import shutil
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.features.build import FeatureStore
from creditloom.features.matrix import feature_names
from creditloom.model.settings import BoostingSettings
from creditloom.model.trees import TreeEnsemble
from creditloom.plans.histories.updates import bureau_upsert
from creditloom.plans.modelling import form_model
from creditloom.sources.predictions import read_predictions
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.storage.versioned import AppendTable, StoredTable
from tests import awkward_tables
from tests.brute_force import auc_from_rows, group_rows, load
from tests.comparison import assert_rows_equal

# Small leaves let the trees split on history features within a few rounds, even with only 2,000 applicants.
SETTINGS = BoostingSettings(max_rounds=6, min_leaf_hessian=10)
TWO_ROUND_SETTINGS = replace(SETTINGS, max_rounds=2)


@pytest.fixture(scope="module")
def run_dir(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    cli.main(
        [
            "score",
            "--input",
            data_dir,
            "--output",
            output_dir,
            "--max-rounds",
            "6",
            "--min-leaf-hessian",
            "10",
        ]
    )
    return output_dir


@pytest.fixture(scope="module")
def stored(spark, run_dir):
    report_names = (
        "oof_scores",
        "summary",
        "roc_curves",
        "top_features",
        "importances",
        "trace",
    )
    return {
        name: StoredTable(spark, f"{run_dir}/reports/{name}").read().collect()
        for name in report_names
    }


@pytest.fixture(scope="module")
def predicted(spark, run_dir):
    return dict(read_predictions(spark, f"{run_dir}/predictions").collect())


@pytest.fixture
def no_training(monkeypatch):
    monkeypatch.delattr(TreeEnsemble, "fit")


def assert_predictions_plausible(predictions, data_dir):
    external_scores = {
        row["sk_id_curr"]: row["ext_source_2"]
        for row in load(data_dir, "application_test")
    }
    assert predictions.keys() == external_scores.keys() and all(
        0 < value < 1 for value in predictions.values()
    )
    pairs = [
        (score, predictions[applicant_id])
        for applicant_id, score in external_scores.items()
        if score is not None
    ]
    assert np.corrcoef(*zip(*pairs))[0, 1] < -0.3


def test_predictions_cover_all_new_applicants_and_correlate_negatively_with_external_score(
    predicted, data_dir
):
    assert_predictions_plausible(predicted, data_dir)


def test_summary_matches_out_of_fold_scores(stored, data_dir):
    labels = [
        (row["sk_id_curr"], row["target"])
        for row in load(data_dir, "application_train")
    ]
    assert_rows_equal(
        [(row.sk_id_curr, row.label) for row in stored["oof_scores"]], labels
    )
    rows_by_fold = {
        0: stored["oof_scores"],
        **group_rows(stored["oof_scores"], lambda row: row.fold),
    }
    aucs = [auc_from_rows(rows_by_fold[fold]) for fold in range(1, 6)]
    assert 0.75 < np.mean(aucs) < 0.95
    expected = [
        (
            fold,
            len(rows),
            sum(row.label for row in rows),
            auc_from_rows(rows),
            None if fold else np.std(aucs),
        )
        for fold, rows in rows_by_fold.items()
    ]
    assert_rows_equal(
        [
            (row.fold, row.row_count, row.defaults, row.auc, row.auc_std)
            for row in stored["summary"]
        ],
        expected,
    )


def test_area_under_each_roc_curve_matches_reported_auc(stored):
    curves = group_rows(
        sorted(stored["roc_curves"], key=lambda row: row.point), lambda row: row.fold
    )
    assert sorted(curves) == [0, 1, 2, 3, 4, 5]
    for curve in curves.values():
        assert [row.point for row in curve] == list(range(len(curve)))
        assert all(
            previous.threshold > current.threshold
            for previous, current in pairwise(curve[1:])
        )
        assert curve[0].auc == pytest.approx(
            np.trapezoid([row.tpr for row in curve], [row.fpr for row in curve])
        )


def test_importances_cover_all_features_and_rank_external_scores_highly(
    spark, run_dir, stored
):
    features = feature_names(FeatureStore(spark, f"{run_dir}/features").matrix)
    assert sorted(row.feature for row in stored["importances"]) == sorted(features * 5)
    assert sorted(row.position for row in stored["top_features"]) == sorted(
        list(range(1, 51)) * 5
    )
    assert any(
        "ext" in row.feature for row in stored["top_features"] if row.position <= 5
    )


def test_streaming_scores_match_batch_scores(
    spark, data_dir, run_dir, no_training, tmp_path
):
    applications = pq.read_table(Path(data_dir) / "application_test.parquet")
    (tmp_path / "landing").mkdir()
    for index, chunk in enumerate([applications.slice(1), applications.slice(0, 1)]):
        pq.write_table(chunk, tmp_path / "landing" / f"{index}.parquet")
        cli.main(
            [
                "score-stream",
                "--input",
                f"{tmp_path}/landing",
                "--output",
                f"{tmp_path}/stream",
                "--run",
                run_dir,
            ]
        )
    cli.main(
        [
            "predict",
            "--input",
            data_dir,
            "--output",
            f"{tmp_path}/batch",
            "--run",
            run_dir,
        ]
    )

    batch_df = read_predictions(spark, f"{tmp_path}/batch/predictions")
    assert_predictions_plausible(dict(batch_df.collect()), data_dir)
    assert_rows_equal(AppendTable(spark, f"{tmp_path}/stream/table").read(), batch_df)


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    """Return a directory shared by all studies so that features are built only once."""
    return str(tmp_path_factory.mktemp("studies"))


@pytest.fixture(scope="module")
def forms_dir(data_dir, tmp_path_factory):
    """Return a directory containing the application tables but no history tables."""
    application_tables = {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet")
        for name in SOURCE_TABLES[:2]
    }
    return awkward_tables.write(application_tables, tmp_path_factory.mktemp("forms"))


def test_form_model_predictions_are_plausible(spark, data_dir, forms_dir):
    assert_predictions_plausible(
        dict(
            form_model.form_model_predictions(
                spark, forms_dir, TWO_ROUND_SETTINGS
            ).collect()
        ),
        data_dir,
    )


def test_form_model_aucs_match_out_of_fold_scores(spark, forms_dir):
    scores = form_model.form_model_oof_scores(
        spark, forms_dir, TWO_ROUND_SETTINGS
    ).collect()
    assert auc_from_rows(scores) > 0.7
    best_rounds = form_model.form_model_best_rounds(
        spark, forms_dir, TWO_ROUND_SETTINGS
    ).collect()
    rows_by_fold = group_rows(scores, lambda row: row.fold)
    assert_rows_equal(
        best_rounds,
        [
            (row.fold, row.best_round, auc_from_rows(rows_by_fold[row.fold]))
            for row in best_rounds
        ],
    )
    summary_df = form_model.form_model_summary(spark, forms_dir, TWO_ROUND_SETTINGS)
    assert_rows_equal(
        summary_df.where("fold > 0").select("fold", "best_round", "auc"), best_rounds
    )


def test_form_model_top_features_are_ranked_by_total_importance(spark, forms_dir):
    importances = group_rows(
        form_model.form_model_importances(
            spark, forms_dir, TWO_ROUND_SETTINGS
        ).collect(),
        lambda row: row.feature,
    )
    ranking = sorted(
        importances,
        key=lambda name: (-sum(row.importance for row in importances[name]), name),
    )
    top_df = (
        form_model.form_model_top_features(spark, forms_dir, TWO_ROUND_SETTINGS)
        .select("position", "feature")
        .distinct()
    )
    assert_rows_equal(top_df, enumerate(ranking[:50], start=1))

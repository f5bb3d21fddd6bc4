"""Tests for training and early stopping, using synthetic data whose label depends on two of three features."""

from __future__ import annotations

import math
import re
import threading
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from creditloom.model import reports, training
from creditloom.model.baseline import fit_logistic_baseline
from creditloom.model.early_stopping import RoundScore, best_iteration, extend_trace
from creditloom.model.examples import assemble_feature_vectors, build_training_set
from creditloom.model.scoring import ensemble_scores, oof_scores
from creditloom.model.settings import BoostingSettings
from creditloom.model.training import Trial, fit_fold_models, train
from creditloom.model.trees import TreeEnsemble
from creditloom.storage.workspace import materialize, create_local_df
from tests.brute_force import auc_from_rows, group_rows
from tests.comparison import assert_rows_equal, physical_plan

SETTINGS = BoostingSettings(
    learning_rate=0.2, max_leaves=4, min_leaf_hessian=2, max_rounds=6, train_auc_every=1
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(8)
    noise, strong, weak = rng.normal(size=(3, 600))
    weak_is_null = rng.random(600) < 0.3
    target = rng.random(600) < 1 / (1 + np.exp(1.5 - 2 * strong - 2 * weak_is_null))
    columns = [
        noise,
        np.where(strong > 2, math.inf, strong),
        np.where(weak_is_null, None, weak),
        target.astype(int),
    ]
    rows = zip(range(600), *(column.tolist() for column in columns))
    return create_local_df(
        spark,
        rows,
        "sk_id_curr bigint, noise double, `strong.one` double, weak double, target bigint",
    )


@pytest.fixture(scope="module")
def examples(labelled):
    return build_training_set(labelled, labelled)


@pytest.fixture(scope="module")
def models(examples):
    return fit_fold_models(examples, SETTINGS)


@pytest.mark.parametrize(
    ("aucs", "best"),
    [
        ([0.6, 0.7, 0.7, 0.65], 2),
        ([0.7, 0.6, 0.8, 0.5], 3),
        ([0.7, 0.6, 0.6, 0.9], 1),
        ([None, None], 1),
    ],
)
def test_best_iteration_returns_earliest_peak_within_patience(aucs, best):
    trace = [
        RoundScore(round_no, None, auc) for round_no, auc in enumerate(aucs, start=1)
    ]
    assert best_iteration(trace, patience=2) == best


def test_boosting_settings_derive_tree_limits_and_validate_rounds():
    settings = BoostingSettings()
    assert (settings.depth, settings.min_leaf_rows(0.1), settings.min_leaf_rows(0)) == (
        5,
        437,
        1,
    )
    assert replace(settings, max_leaves=1024).depth == 8
    with pytest.raises(ValueError, match="rounds"):
        BoostingSettings(max_rounds=0)


def test_features_exclude_key_and_label(examples):
    assert examples.features == ("noise", "strong.one", "weak")


def test_feature_vectors_are_shuffled_once_and_never_broadcast(labelled, monkeypatch):
    materialized_df = materialize(labelled)
    monkeypatch.setattr("creditloom.model.examples._MIN_PARTITION_ROWS", 200)
    monkeypatch.setattr(type(materialized_df), "checkpoint", lambda df: df)
    plan = physical_plan(build_training_set(materialized_df, materialized_df).rows)
    assert re.findall(r"\) (\w*Exchange)\nInput .*features#", plan) == ["Exchange"]


def test_full_ensemble_probability_matches_mllib(examples, models):
    ensemble = models[0].ensemble
    scored_df = ensemble.with_probability(examples, SETTINGS.max_rounds, "ours")
    vectors_df = replace(examples, rows=scored_df).with_vector(
        ensemble.features, ensemble.model.getFeaturesCol()
    )
    mllib_prob = vector_to_array(col(ensemble.model.getProbabilityCol()))[1]
    assert (
        ensemble.model.transform(vectors_df)
        .agg(F.max(F.abs(col("ours") - mllib_prob)))
        .first()[0]
        < 1e-12
    )


def test_routed_examples_score_identically_without_iterating_over_trees(
    examples, models
):
    ensemble = models[0].ensemble
    expected = dict(
        ensemble.with_probability(examples, 5, "score", 0.25)
        .select("sk_id_curr", "score")
        .collect()
    )
    with ensemble.routed(examples) as routed_examples:
        scores_df = ensemble.with_probability(routed_examples, 5, "score", 0.25).select(
            "sk_id_curr", "score"
        )
        log_odds_df = ensemble.log_odds_by_round(routed_examples, [2, 6])
        assert "zip_with" not in physical_plan(scores_df) + physical_plan(log_odds_df)
        assert dict(scores_df.collect()) == expected
        assert sorted(log_odds_df.collect()) == sorted(
            ensemble.log_odds_by_round(examples, [2, 6]).collect()
        )


def test_split_counts_match_mllib_trees(models):
    ensemble = models[0].ensemble
    trees = ensemble.model.trees[:4]
    counts = ensemble.split_counts(4)
    assert sum(counts.values()) == sum(tree.numNodes // 2 for tree in trees)
    used_features = {
        ensemble.features[i] for tree in trees for i in tree.featureImportances.indices
    }
    assert set(filter(counts.get, counts)) == used_features


def test_trace_records_exact_aucs_for_each_round(examples, models):
    model = models[2]
    assert [score.round_no for score in model.trace] == [1, 2, 3, 4, 5, 6]
    for score in model.trace:
        rows = model.ensemble.with_probability(
            examples, score.round_no, "score"
        ).collect()
        splits = group_rows(rows, lambda row: row.fold == model.fold)
        expected_aucs = [auc_from_rows(splits[False]), auc_from_rows(splits[True])]
        assert [score.train_auc, score.valid_auc] == pytest.approx(
            expected_aucs, abs=1e-12
        )


def test_periodic_train_aucs_match_full_trace(examples, models):
    model = models[0]
    trace = extend_trace(
        model.trace[:1], examples, model.ensemble, model.fold, train_every=4
    )
    assert trace == [
        score if score.round_no in (1, 4, 6) else score._replace(train_auc=None)
        for score in model.trace
    ]


def test_held_out_fold_labels_do_not_leak_into_training(
    labelled, examples, monkeypatch
):
    monkeypatch.setattr(training, "best_iteration", lambda trace, patience: 4)
    held_out_ids = [
        row.sk_id_curr
        for row in examples.rows.where("fold = 1").select("sk_id_curr").collect()
    ]
    flipped_target = when(
        col("sk_id_curr").isin(held_out_ids), 1 - col("target")
    ).otherwise(col("target"))
    datasets = examples, build_training_set(
        labelled, labelled.withColumn("target", flipped_target)
    )
    (model,), (flipped_model,) = (
        train(dataset, [Trial(1, examples.features, SETTINGS)]) for dataset in datasets
    )
    assert (flipped_model.ensemble.trees, flipped_model.offset) == (
        model.ensemble.trees,
        model.offset,
    )
    assert_rows_equal(
        ensemble_scores(labelled, [flipped_model]), ensemble_scores(labelled, [model])
    )


def test_early_stopping_respects_patience_and_evaluates_each_round_once(
    examples, monkeypatch, caplog
):
    def spy_extend_trace(trace, examples, ensemble, fold, train_every):
        eval_ranges.setdefault(fold, []).append((len(trace), len(ensemble.trees)))
        return extend_trace(trace, examples, ensemble, fold, train_every)

    settings = replace(
        SETTINGS, learning_rate=1.0, max_rounds=10_000, patience=3, train_auc_every=2
    )
    (reference_model,) = train(
        examples,
        [Trial(1, examples.features, replace(settings, first_attempt_rounds=30))],
    )
    eval_ranges = {}
    trials = [
        Trial(fold, examples.features, replace(settings, first_attempt_rounds=2))
        for fold in (1, 2)
    ]
    monkeypatch.setattr(training, "extend_trace", spy_extend_trace)
    caplog.clear()
    with caplog.at_level("INFO", "creditloom"):
        first_model, _ = train(examples, trials)
    assert (
        len(first_model.trace) == first_model.best_round + 3
        and len(first_model.ensemble.trees) < 30
    )
    assert [score.valid_auc for score in first_model.trace] == [
        score.valid_auc for score in reference_model.trace
    ]
    assert all(
        prev[1] == curr[0]
        for attempts in eval_ranges.values()
        for prev, curr in pairwise(attempts)
    )
    assert eval_ranges[2][1] == (2, math.ceil(1.25 * len(first_model.trace)))
    assert sorted(message[:15] for message in caplog.messages[:2]) == [
        "Fold 1, round 2",
        "Fold 2, round 2",
    ]


@pytest.mark.parametrize(
    ("peak", "known_length", "attempts"),
    [
        (10_000, 0, [300, 600, 1200, 2400, 4800, 10_000]),
        (9_000, 7_000, [10_000]),
        (7_000, 6_000, [7_500]),
    ],
)
def test_attempt_near_round_limit_is_extended_to_max_rounds(
    examples, models, monkeypatch, peak, known_length, attempts
):
    def fake_fit(examples, features, settings, rounds, base_rate):
        fitted_rounds.append(rounds)
        return models[0].ensemble

    # Synthetic AUCs that increase until the peak round, then plateau.
    def fake_extend_trace(*args):
        return [
            RoundScore(round_no, None, min(round_no, peak) / peak)
            for round_no in range(1, fitted_rounds[-1] + 1)
        ]

    fitted_rounds = []
    monkeypatch.setattr(TreeEnsemble, "fit", fake_fit)
    monkeypatch.setattr(training, "extend_trace", fake_extend_trace)
    (model,) = train(
        examples,
        [Trial(1, examples.features, BoostingSettings())],
        known_length=known_length,
    )
    assert (model.best_round, len(model.trace)) == (peak, min(peak + 100, 10_000))
    assert fitted_rounds == attempts


def test_fit_concurrency_is_limited_by_cache_capacity(examples, models, monkeypatch):
    def spy_fit(*args):
        active_calls.append(None)
        concurrency.append(len(active_calls))
        ensemble = original_fit(*args)
        active_calls.pop()
        return ensemble

    original_fit = TreeEnsemble.fit
    active_calls = []
    concurrency = []
    monkeypatch.setattr(TreeEnsemble, "fit", spy_fit)
    monkeypatch.setattr(training, "cache_bytes", lambda spark: 200_000)
    throttled_models = fit_fold_models(examples, SETTINGS)
    assert max(concurrency) == 2
    for actual, expected in zip(throttled_models, models, strict=True):
        assert (actual.ensemble.trees, actual.offset, actual.trace) == (
            expected.ensemble.trees,
            expected.offset,
            expected.trace,
        )


def test_evaluation_transforms_rows_only_once(spark, examples, monkeypatch):
    def spy_transform(model, df):
        input_dfs.append(df)
        return original_transform(model, df)

    original_transform = GBTClassificationModel.transform
    input_dfs = []
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(GBTClassificationModel, "transform", spy_transform)
    train(examples, [Trial(1, examples.features, SETTINGS)])
    assert [df.count() for df in input_dfs] == [600]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_fit_temporarily_reduces_broadcast_buffer_size(
    examples, broadcast_buffer, monkeypatch
):
    def spy_fit(*args):
        buffer_sizes.append(broadcast_buffer())
        return original_fit(*args)

    original_fit, buffer_sizes = TreeEnsemble.fit, []
    monkeypatch.setattr(TreeEnsemble, "fit", spy_fit)
    train(examples, [Trial(1, examples.features, replace(SETTINGS, max_rounds=1))])
    assert buffer_sizes == [256 << 10] and broadcast_buffer() == 4 << 20


def test_concurrently_fitted_models_are_evaluated_sequentially(
    examples, models, monkeypatch
):
    def fake_fit(*args):
        barrier.wait()
        return models[0].ensemble

    def spy_extend_trace(*args):
        active_calls.append(None)
        concurrency.append(len(active_calls))
        trace = extend_trace(*args)
        active_calls.pop()
        return trace

    barrier = threading.Barrier(2, timeout=60)
    active_calls = []
    concurrency = []
    monkeypatch.setattr(TreeEnsemble, "fit", fake_fit)
    monkeypatch.setattr(training, "extend_trace", spy_extend_trace)
    trained_models = train(examples, [Trial(1, examples.features, SETTINGS)] * 2)
    assert (
        concurrency == [1, 1]
        and [model.trace for model in trained_models] == [models[0].trace] * 2
    )


def test_exactly_one_other_model_routes_rows_during_evaluation(
    examples, models, monkeypatch
):
    def spy_routed(ensemble, dataset):
        routing_started.release()
        return original_routed(ensemble, dataset)

    def fake_extend_trace(*args):
        if not overlapped:
            overlapped.extend(
                routing_started.acquire(timeout=seconds) for seconds in (10, 10, 1)
            )
        return list(models[0].trace)

    original_routed = TreeEnsemble.routed
    routing_started = threading.Semaphore(0)
    overlapped = []
    monkeypatch.setattr(TreeEnsemble, "fit", lambda *args: models[0].ensemble)
    monkeypatch.setattr(TreeEnsemble, "routed", spy_routed)
    monkeypatch.setattr(training, "extend_trace", fake_extend_trace)
    trained_models = train(examples, [Trial(1, examples.features, SETTINGS)] * 3)
    assert overlapped == [True, True, False] and trained_models == [models[0]] * 3


def test_next_fit_overlaps_with_previous_evaluation(examples, models, monkeypatch):
    def fake_fit(*args):
        fit_started.release()
        return models[0].ensemble

    def fake_extend_trace(*args):
        if not overlapped:
            overlapped.extend(fit_started.acquire(timeout=10) for _ in range(2))
        return list(models[0].trace)

    fit_started = threading.Semaphore(0)
    overlapped = []
    monkeypatch.setattr(TreeEnsemble, "fit", fake_fit)
    monkeypatch.setattr(training, "extend_trace", fake_extend_trace)
    monkeypatch.setattr(training, "cache_bytes", lambda spark: 0)
    train(examples, [Trial(1, examples.features, SETTINGS)] * 2)
    assert overlapped == [True, True]


def test_each_row_is_scored_once_by_its_fold_model(examples, models):
    scores = oof_scores(examples, score=models).collect()
    assert sorted(row.sk_id_curr for row in scores) == list(range(600))
    for fold, rows in group_rows(scores, lambda row: row.fold).items():
        auc = auc_from_rows(rows)
        assert auc == pytest.approx(models[fold - 1].held_out_auc) and auc > 0.75


def test_oof_scores_scan_feature_vectors_once(examples, models):
    scores_df = oof_scores(examples, score=models)
    assert len(re.findall(r"\) Scan ", physical_plan(scores_df))) == 1
    fold_predictions = (
        model.predict(examples.where(col("fold") == model.fold)).collect()
        for model in models
    )
    expected = {row.sk_id_curr: row.score for rows in fold_predictions for row in rows}
    assert dict(scores_df.select("sk_id_curr", "score").collect()) == expected


def test_mean_prediction_matches_base_rate_after_one_round(examples):
    (model,) = train(
        examples, [Trial(1, examples.features, replace(SETTINGS, max_rounds=1))]
    )
    mean_score, base_rate = (
        model.predict(examples.outside(1)).agg(avg("score"), avg("label")).first()
    )
    assert mean_score == pytest.approx(base_rate, abs=0.02)


def test_scoring_matches_features_by_name_and_does_not_shuffle(labelled, models):
    scores_df = ensemble_scores(labelled, models)
    assert "Exchange" not in physical_plan(scores_df)
    reordered_df = labelled.select(
        "weak", lit(1).alias("newer"), "`strong.one`", "noise", "sk_id_curr"
    )
    assert_rows_equal(ensemble_scores(reordered_df, models), scores_df)


def test_scoring_prunes_columns_not_used_in_splits(labelled, examples):
    (stump,) = train(
        examples,
        [Trial(1, examples.features, replace(SETTINGS, max_leaves=2, max_rounds=1))],
    )
    scores_df = ensemble_scores(materialize(labelled), [stump])
    assert re.findall(r"ReadSchema: struct<(.*)>", physical_plan(scores_df)) == [
        "sk_id_curr:bigint,strong.one:double"
    ]
    expected_df = stump.predict(assemble_feature_vectors(labelled)).select(
        "sk_id_curr", "score"
    )
    assert dict(scores_df.collect()) == dict(expected_df.collect())


def test_top_features_are_ranked_by_mean_importance_and_then_by_name(spark):
    rows = [
        ("b", 1, 4),
        ("b", 2, 0),
        ("a", 1, 2),
        ("a", 2, 2),
        ("c", 1, 9),
        ("c", 2, 0),
    ]
    top_df = reports.top_features(
        create_local_df(spark, rows, "feature string, fold int, importance bigint"), k=2
    )
    assert_rows_equal(
        top_df,
        [
            ("c", 1, 9, 4.5, 1),
            ("c", 2, 0, 4.5, 1),
            ("a", 1, 2, 2.0, 2),
            ("a", 2, 2, 2.0, 2),
        ],
    )


def test_empty_or_single_class_folds_still_produce_scores(labelled):
    small_df = labelled.where("sk_id_curr < 3").withColumn(
        "target", lit(0).cast("bigint")
    )
    training_set = build_training_set(small_df, small_df)
    models = fit_fold_models(
        training_set, replace(SETTINGS, max_rounds=3, train_auc_every=100)
    )
    scores_df = oof_scores(training_set, score=models)
    assert all(0 <= row.score <= 1 for row in scores_df.collect())
    summary_df = reports.cv_summary(scores_df, models).select(
        "fold", "row_count", "auc", "best_round"
    )
    assert_rows_equal(
        summary_df,
        [
            (0, 3, None, None),
            *((fold, int(fold <= 3), None, 1) for fold in range(1, 6)),
        ],
    )
    assert fit_logistic_baseline(small_df, "target", ["noise"]).isEmpty()


def test_vector_assembly_limits_codegen_method_size_for_jit(
    labelled, method_limit, monkeypatch
):
    limits = []
    monkeypatch.setattr(
        type(labelled), "checkpoint", lambda df: limits.append(method_limit())
    )
    build_training_set(labelled, labelled)
    assert limits == ["8000"] and method_limit() is None

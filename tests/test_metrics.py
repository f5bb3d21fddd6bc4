"""Tests for ranking metrics against hand-computed and brute-force results, and for approximation error bounds."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from creditloom.operators import metrics
from creditloom.operators.summaries import correlations
from creditloom.plans.analysis.exploration import approx_amount_quantiles
from creditloom.plans.analysis.scores import approx_roc_curve, external_score_baseline
from creditloom.plans.applications.encoding import approx_imputation_medians
from creditloom.plans.histories.snapshots import approx_monthly_borrowers
from creditloom.sources.schemas import EXTERNAL_SCORES
from creditloom.storage.workspace import create_local_df
from tests.brute_force import group_rows, known, load, pairwise_auc
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_scored_df(spark, labels, scores):
    return create_local_df(spark, zip(labels, scores), "label int, score double")


def test_tied_scores_count_half_in_auc_and_share_one_roc_point(spark):
    df = make_scored_df(spark, [0, 0, 1, 1, 1], [0.1, 0.4, 0.4, 0.8, None])
    assert_rows_equal(metrics.roc_auc(df, "label", "score"), [(2, 2, 0.875)])
    expected = [
        (0, None, 0.0, 0.0),
        (1, 0.8, 0.0, 0.5),
        (2, 0.4, 0.5, 1.0),
        (3, 0.1, 1.0, 1.0),
    ]
    assert_rows_equal(metrics.roc_curve(df, "label", "score"), expected)


def test_roc_curve_drops_intermediate_collinear_points(spark, either_size):
    df = make_scored_df(spark, [0] * 50 + [1] * 50, map(float, range(100)))
    expected = [
        (0, None, 0.0, 0.0),
        (1, 99.0, 0.0, 0.02),
        (2, 50.0, 0.0, 1.0),
        (3, 0.0, 1.0, 1.0),
    ]
    assert_rows_equal(metrics.roc_curve(df, "label", "score"), expected)


@pytest.mark.parametrize("low_is_positive", [False, True])
def test_roc_auc_matches_pairwise_auc(spark, as_if_large, low_is_positive):
    rng = random.Random(9)
    sign = -1 if low_is_positive else 1
    rows = [
        (
            rng.choice(["a", "a", "a", "b", None]),
            rng.randint(0, 1),
            round(rng.random(), 2),
        )
        for _ in range(900)
    ]
    rows += [("one class", 1, 0.5), ("one class", 1, 0.6)]
    auc_df = metrics.roc_auc(
        create_local_df(spark, rows, "key string, label int, score double"),
        "label",
        "score",
        ["key"],
        low_is_positive,
    )
    expected = [
        (key, pairwise_auc([row[1] for row in group], [sign * row[2] for row in group]))
        for key, group in group_rows(rows, lambda row: row[0]).items()
    ]
    assert_rows_equal(auc_df.select("key", "auc"), expected)


def test_single_class_input_yields_no_curve_or_threshold(spark):
    df = make_scored_df(spark, [0, 0], [0.1, 0.2])
    for metric_fn in (
        metrics.roc_curve,
        metrics.best_threshold,
        metrics.precision_recall,
        metrics.approx_roc_curve,
    ):
        assert metric_fn(df, "label", "score", []).count() == 0


def test_best_threshold_picks_strictest_on_ties(spark):
    df = make_scored_df(spark, [1, 0] * 10, map(float, range(20, 0, -1)))
    assert_rows_equal(
        metrics.best_threshold(df, "label", "score"), [(20.0, 1, 0, 9, 10, 0.1, 0.0)]
    )


def test_constant_column_has_null_correlation_despite_rounding_error(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "0.1D AS flat", "id", "-2 * id AS falling"
    )
    expected = [
        ("flat", "id", 3000, None),
        ("flat", "falling", 3000, None),
        ("id", "falling", 3000, -1.0),
    ]
    assert_rows_equal(correlations(df, df.columns), expected)


def assert_close_to_exact_curve(curve, labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    curve = sorted(curve, key=lambda row: row.point)
    assert [row.point for row in curve] == list(range(len(curve))) and len(
        curve
    ) <= 1001
    assert (
        curve[0].threshold,
        curve[0].fpr,
        curve[0].tpr,
        curve[-1].fpr,
        curve[-1].tpr,
    ) == (None, 0, 0, 1, 1)
    assert all(
        a.threshold < b.threshold and a.fpr <= b.fpr and a.tpr <= b.tpr
        for a, b in pairwise(curve[1:])
    )
    for row in curve[1:]:
        assert row.fpr == pytest.approx(
            np.mean(scores[labels == 0] <= row.threshold), abs=0.0022
        )
        assert row.tpr == pytest.approx(
            np.mean(scores[labels == 1] <= row.threshold), abs=0.0022
        )
    area = np.trapezoid([row.tpr for row in curve], [row.fpr for row in curve])
    assert all(row.auc == pytest.approx(area, abs=1e-12) for row in curve)
    assert area == pytest.approx(pairwise_auc(labels, -scores), abs=0.0043)


def test_approx_roc_curves_are_close_to_exact_curves(spark, folder):
    curves = group_rows(
        approx_roc_curve(spark, folder).collect(), lambda row: row.score_name
    )
    for name in EXTERNAL_SCORES:
        rows = [
            row for row in load(folder, "application_train") if row[name] is not None
        ]
        assert_close_to_exact_curve(
            curves[name], [row["target"] for row in rows], [row[name] for row in rows]
        )


def test_approx_roc_curve_stays_within_error_bounds_after_sketch_compression(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(150_000) < 0.004).astype(int)
    scores = np.where(rng.random(150_000) < 0.3, 0.0, rng.normal(-labels))
    df = make_scored_df(spark, labels.tolist(), scores.tolist()).repartition(4)
    curve_df = metrics.approx_roc_curve(df, "label", "score", [], low_is_positive=True)
    assert_close_to_exact_curve(curve_df.collect(), labels, scores)


def assert_near_rank(estimate, sorted_values, quantile):
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(1, math.floor((quantile - 0.001) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.001) * len(sorted_values)) + 1
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_percentiles_are_within_rank_error(spark, folder):
    estimates = approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == 13 * 5
    for table_name, rows in group_rows(estimates, lambda row: row.table_name).items():
        source_rows = load(folder, table_name)
        for row in rows:
            values = known(source_rows, row.column_name)
            assert row.known_count == len(values)
            assert_near_rank(row.estimate, values, row.percentile / 100)


def test_approx_medians_are_within_rank_error(spark, folder):
    estimates = {
        (row.column_name, row.group_value): row
        for row in approx_imputation_medians(spark, folder).collect()
    }
    for name, by in {
        **dict.fromkeys(EXTERNAL_SCORES, "name_income_type"),
        "amt_annuity": "code_gender",
    }.items():
        for group, rows in group_rows(
            load(folder, "application_train"), lambda row, by=by: row[by]
        ).items():
            estimate = estimates.pop((name, group))
            assert estimate.known_count == len(known(rows, name))
            assert_near_rank(estimate.median_estimate, known(rows, name), 0.5)
    assert not estimates


def test_approx_borrower_counts_are_within_tolerance(spark, folder):
    snapshots = load(folder, "pos_cash_balance") + load(folder, "credit_card_balance")
    by_month = group_rows(
        (row for row in snapshots if row["months_balance"] is not None),
        lambda row: row["months_balance"],
    )
    for estimate in approx_monthly_borrowers(spark, folder).collect():
        rows = by_month.pop(estimate.months_balance)
        overdue_rows = [row for row in rows if (row["sk_dpd"] or 0) > 0]
        assert estimate.row_count == len(rows)
        assert estimate.applicants == pytest.approx(
            len(set(known(rows, "sk_id_curr"))), rel=0.03
        )
        assert estimate.overdue_applicants == pytest.approx(
            len(set(known(overdue_rows, "sk_id_curr"))), rel=0.03
        )
    assert not by_month


def test_baseline_coefficients_match_newtons_method(spark, folder):
    rows = load(folder, "application_train")
    labels = np.array([row["target"] for row in rows])
    design = np.array(
        [[1, *(row[name] for name in EXTERNAL_SCORES)] for row in rows], dtype=float
    )
    design = np.where(np.isnan(design), np.nanmean(design, axis=0), design)
    weights = np.zeros(4)
    penalty = np.diag([0, 1e-4, 1e-4, 1e-4])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(rows) + penalty @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(rows) + penalty, gradient
        )
    expected = dict(zip(["intercept", *EXTERNAL_SCORES], weights))
    assert dict(external_score_baseline(spark, folder).collect()) == pytest.approx(
        expected, abs=1e-5
    )

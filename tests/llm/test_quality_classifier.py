"""Test the quality classifier's held-out accuracy, and its solver against known solutions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from creditloom.llm import quality_classifier
from creditloom.llm.hinge_solver import fit_hinge, fit_sigmoid, sigmoid
from creditloom.llm.quality_classifier import (
    QualityModel,
    TrainingSettings,
    log_count_ratios,
)
from creditloom.storage.workspace import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_colliding_columns, words

LABEL_SCHEMA = "doc_id long, label int"


def score_documents(spark, model, docs_df):
    return [
        score
        for _, score in sorted(
            docs_df.select("doc_id", model.score(spark, col("text"))).collect()
        )
    ]


def test_hinge_solver_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value], np.float32)) for value in (2, 5, -2, -3)]
    weights, bias = fit_hinge(rows, np.array([True, True, False, False]), 1, cost=10)
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_log_count_ratios_and_calibration_match_known_values():
    assert log_count_ratios(np.array([[3.0, 0, 0], [0, 3, 0]]), 1) == pytest.approx(
        [-math.log(4), math.log(4), 0]
    )
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_model_fit_on_bounded_sample_classifies_held_out_documents(spark, monkeypatch):
    rng, training_sizes = random.Random(2), []

    def fit_hinge_spy(rows, *args):
        training_sizes.append(len(rows))
        return fit_hinge(rows, *args)

    # Synthetic low-quality text: navigation menus, all-caps text and repeated words.
    corruptions = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(sorted(tokens[:9] * 9)),
    ]
    texts = [
        (" ".join if i % 4 else rng.choice(corruptions))(
            words(rng, rng.randrange(30, 200))
        )
        for i in range(600)
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), "label", "draw", "score"
    )
    invalid_labels = [(None, 1), (500, None), (501, 7), (502, 0), (502, 1)]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in [*range(400), 0, 600]]
        + invalid_labels,
        LABEL_SCHEMA,
    )
    monkeypatch.setattr(quality_classifier, "fit_hinge", fit_hinge_spy)

    scores = score_documents(
        spark,
        QualityModel.fit(docs_df, labels_df, TrainingSettings(max_rows=200)),
        docs_df,
    )
    assert max(training_sizes) == 200 and all(0 <= score <= 1 for score in scores)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == (doc_id % 4 > 0) for doc_id in range(400, 600)]
        )
        > 0.97
    )
    assert (
        score_documents(
            spark,
            QualityModel.fit(
                docs_df.coalesce(1), labels_df, TrainingSettings(max_rows=200)
            ),
            docs_df,
        )
        == scores
    )


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [(0, 1)], 0.5), (["a b", None], [(0, 1), (1, 1)], 0.75)],
)
def test_falls_back_to_smoothed_base_rate_with_too_few_examples(
    spark, texts, labels, score
):
    model = QualityModel.fit(
        documents(spark, texts), create_local_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_documents(
        spark, model, documents(spark, ["c", None])
    ) == pytest.approx([score, score], abs=0.01)

"""Evaluation reports for a cross-validated model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, desc

from creditloom.model.examples import LABEL
from creditloom.model.training import FoldModel
from creditloom.operators.folds import FOLD
from creditloom.operators.metrics import (
    POOLED_FOLD,
    auc_by_fold,
    roc_curve,
    with_pooled_fold,
)
from creditloom.operators.ordering import POSITION, top_k
from creditloom.storage.workspace import create_local_df

TOP_FEATURES = 50


def training_trace(spark: SparkSession, models: Sequence[FoldModel]) -> DataFrame:
    """Return the AUCs per fold and round up to where training stopped, with the best round flagged."""
    rows = [
        (model.fold, *score, score.round_no == model.best_round)
        for model in models
        for score in model.trace
    ]
    return create_local_df(
        spark,
        rows,
        "fold int, round_no int, train_auc double, valid_auc double, is_best boolean",
    )


def fold_importances(spark: SparkSession, models: Sequence[FoldModel]) -> DataFrame:
    """Return each feature's ``importance`` per fold, measured as its split count up to the best round."""
    rows = [
        (name, model.fold, count)
        for model in models
        for name, count in model.importances().items()
    ]
    return create_local_df(spark, rows, "feature string, fold int, importance bigint")


def top_features(importances: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return the per-fold rows of the top ``k`` features by mean importance, breaking ties by name."""
    means_df = importances.groupBy("feature").agg(
        avg("importance").alias("mean_importance")
    )
    top_df = top_k(means_df, [desc("mean_importance"), "feature"], k)
    return importances.join(broadcast(top_df), "feature").select(
        *importances.columns, "mean_importance", POSITION
    )


def cv_summary(oof_df: DataFrame, models: Sequence[FoldModel]) -> DataFrame:
    """Return the row count, number of defaults, AUC and best round per fold.

    Fold 0 pools all rows and includes the standard deviation of the per-fold AUCs.
    """
    best_rounds = [
        (POOLED_FOLD, None),
        *((model.fold, model.best_round) for model in models),
    ]
    folds_df = create_local_df(
        oof_df.sparkSession, best_rounds, "fold int, best_round int"
    )
    return auc_by_fold(oof_df, LABEL, "score", folds_df).select(
        FOLD,
        "row_count",
        col("positives").alias("defaults"),
        "auc",
        "best_round",
        "auc_std",
    )


def roc_report(oof_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return the per-fold and pooled ROC curves, each joined with its AUC from ``cv_summary``."""
    curves_df = roc_curve(with_pooled_fold(oof_df), LABEL, "score", [FOLD])
    return curves_df.join(broadcast(summary_df.select(FOLD, "auc")), FOLD)

"""Ranking metrics for external credit scores as predictors of default. Lower scores mean higher risk."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.functions.aggregates import row_count
from creditloom.functions.scalars import row_mean
from creditloom.model.baseline import fit_logistic_baseline
from creditloom.operators import metrics
from creditloom.operators.columns import (
    columns_of_type,
    numeric_to_long,
    records,
    rename_columns,
    to_long,
)
from creditloom.operators.folds import FOLD, FOLD_COUNT, hash_fold
from creditloom.operators.summaries import global_aggregate
from creditloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, TARGET
from creditloom.sources.tables import read_table
from creditloom.storage.workspace import create_local_df

_SCORE_NAME = "score_name"
_SCORE = "score"


def _read_scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per training applicant and external score, so one job can evaluate all scores."""
    train_df = read_table(spark, data_dir, "application_train")
    return to_long(
        train_df,
        [APPLICANT_ID, TARGET, "name_income_type"],
        EXTERNAL_SCORES,
        _SCORE_NAME,
        _SCORE,
    )


def _read_with_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").withColumn(
        _SCORE, row_mean(EXTERNAL_SCORES)
    )


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact AUC, overall and by income type."""
    scopes = [
        {"scope": lit("all"), "name_income_type": lit(None)},
        {"scope": lit("income_type"), "name_income_type": "name_income_type"},
    ]
    scoped_df = _read_scores_long(spark, data_dir).select(
        _SCORE_NAME, records(scopes), TARGET, _SCORE
    )
    # Add a null placeholder per score so its overall row is still reported when there are no applicants.
    placeholders_df = create_local_df(
        spark,
        [(name, "all") for name in EXTERNAL_SCORES],
        "score_name string, scope string",
    )
    scores_df = scoped_df.unionByName(placeholders_df, allowMissingColumns=True)
    return metrics.roc_auc(
        scores_df,
        TARGET,
        _SCORE,
        [_SCORE_NAME, "scope", "name_income_type"],
        low_is_positive=True,
    )


def external_score_fold_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each score's AUC variation across five hash-based folds, which are stable as applicants are added."""
    folds_df = create_local_df(
        spark,
        product(EXTERNAL_SCORES, range(FOLD_COUNT + 1)),
        "score_name string, fold int",
    )
    scores_df = _read_scores_long(spark, data_dir).withColumn(
        FOLD, hash_fold(APPLICANT_ID)
    )
    auc_df = metrics.auc_by_fold(
        scores_df, TARGET, _SCORE, folds_df, [_SCORE_NAME], low_is_positive=True
    )
    return auc_df.select(_SCORE_NAME, FOLD, "row_count", "auc", "auc_std")


def external_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's exact ROC curve, dropping intermediate points that don't affect its shape."""
    return metrics.roc_curve(
        _read_scores_long(spark, data_dir),
        TARGET,
        _SCORE,
        [_SCORE_NAME],
        low_is_positive=True,
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's approximate ROC curve and AUC, with at most 1,001 points for plotting."""
    return metrics.approx_roc_curve(
        _read_scores_long(spark, data_dir),
        TARGET,
        _SCORE,
        [_SCORE_NAME],
        low_is_positive=True,
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each score that best separates defaulters from non-defaulters."""
    return metrics.best_threshold(
        _read_scores_long(spark, data_dir),
        TARGET,
        _SCORE,
        [_SCORE_NAME],
        low_is_positive=True,
    )


def external_score_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's precision-recall curve, which is more informative than ROC when defaults are rare."""
    return metrics.precision_recall(
        _read_scores_long(spark, data_dir),
        TARGET,
        _SCORE,
        [_SCORE_NAME],
        low_is_positive=True,
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table for each score, with default counts by risk decile."""
    gains_df = metrics.gains_table(
        _read_scores_long(spark, data_dir), TARGET, _SCORE, APPLICANT_ID, [_SCORE_NAME]
    )
    column_mapping = {
        "band": "decile",
        "row_count": "applicants",
        "positives": "defaults",
        "positive_rate": "default_rate",
    }
    return rename_columns(gains_df, column_mapping)


def mean_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the mean of the non-null scores for each contract type."""
    return metrics.roc_auc(
        _read_with_mean_score(spark, data_dir),
        TARGET,
        _SCORE,
        ["name_contract_type"],
        low_is_positive=True,
    )


def mean_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the mean of the non-null scores, with a point for every threshold."""
    scores_df = _read_with_mean_score(spark, data_dir)
    return metrics.roc_curve(
        scores_df, TARGET, _SCORE, low_is_positive=True, drop_intermediate=False
    )


def external_score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on only the three external scores as a baseline for the full model."""
    return fit_logistic_baseline(
        read_table(spark, data_dir, "application_train"), TARGET, EXTERNAL_SCORES
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric application column's univariate AUC; below 0.5, higher values mean lower risk."""
    train_df = read_table(spark, data_dir, "application_train")
    numeric_cols = columns_of_type(train_df, "numeric", exclude=[APPLICANT_ID, TARGET])
    auc_df = metrics.roc_auc(
        numeric_to_long(train_df, [TARGET], numeric_cols),
        TARGET,
        "value",
        ["column_name"],
    )
    all_columns_df = create_local_df(
        spark, zip(numeric_cols), "column_name string"
    ).join(auc_df, "column_name", "left")
    missing_count = (
        global_aggregate(train_df, row_count()) - col("positives") - col("negatives")
    )
    filled_df = all_columns_df.fillna(0, ["positives", "negatives"])
    return filled_df.select(
        "column_name",
        missing_count.alias("missing_count"),
        "positives",
        "negatives",
        "auc",
    )

"""Out-of-fold scoring for labelled applicants and ensemble scoring for new applicants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from creditloom.functions.scalars import row_sum
from creditloom.model.examples import (
    FEATURES,
    LABEL,
    Examples,
    assemble_feature_vectors,
)
from creditloom.model.training import FoldModel
from creditloom.operators.columns import records
from creditloom.operators.folds import FOLD
from creditloom.sources.schemas import APPLICANT_ID, TARGET


def oof_scores(examples: Examples, **model_sets: Sequence[FoldModel]) -> DataFrame:
    """Score each labelled row with the model that held out its fold.

    Each keyword argument maps an output column name to one model per fold. All model sets share a single scan
    of the feature vectors.
    """
    folds = [models[0].fold for models in zip(*model_sets.values(), strict=True)]
    examples = examples.where(col(FOLD).isin(folds))
    score_cols = []
    for name, models in model_sets.items():
        for fold, model in zip(folds, models):
            examples = replace(examples, rows=model.predict(examples, f"{name}_{fold}"))
        score_cols.append(
            coalesce(
                *[when(col(FOLD) == fold, col(f"{name}_{fold}")) for fold in folds]
            ).alias(name)
        )
    return examples.rows.select(APPLICANT_ID, FOLD, LABEL, *score_cols)


def _with_fold_scores(
    matrix: DataFrame,
    models: Sequence[FoldModel],
    keep_cols: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    feature_names = dict.fromkeys(
        name for model in models for name in model.ensemble.features
    )
    used_features = {
        name
        for model in models
        for name, split_count in model.importances().items()
        if split_count
    }
    examples = assemble_feature_vectors(
        matrix,
        list(feature_names),
        keep_cols,
        unused=feature_names.keys() - used_features,
    )
    for model in models:
        examples = replace(
            examples, rows=model.predict(examples, f"score_{model.fold}")
        )
    mean_score = row_sum(
        [f"score_{model.fold}" for model in models], skip_nulls=False
    ) / len(models)
    return examples.rows.withColumn(TARGET, mean_score).drop(FEATURES)


def ensemble_scores(
    matrix: DataFrame,
    models: Sequence[FoldModel],
    keep_cols: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Return each applicant's mean predicted probability as ``target``, using one scan and no shuffle."""
    return _with_fold_scores(matrix, models, keep_cols).select(*keep_cols, TARGET)


def scores_by_model(matrix: DataFrame, models: Sequence[FoldModel]) -> DataFrame:
    """Return one row per applicant and model, with ``fold``, ``score`` and the ensemble mean as ``target``."""
    fold_scores = records(
        [{FOLD: lit(model.fold), "score": f"score_{model.fold}"} for model in models]
    )
    return _with_fold_scores(matrix, models).select(APPLICANT_ID, fold_scores, TARGET)

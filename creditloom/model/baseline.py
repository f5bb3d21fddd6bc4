"""Logistic regression on a few columns, used as a baseline for the boosted trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from creditloom.operators.imputation import fill_constant, fill_mean
from creditloom.storage.workspace import create_local_df


def fit_logistic_baseline(
    df: DataFrame, label_col: str, cols: Sequence[str], reg_param: float = 1e-4
) -> DataFrame:
    """Fit the baseline and return a ``coefficient`` for the intercept and each column; no rows if the label is constant.

    Missing values are imputed with the column mean. The fit minimises the mean log loss plus ``reg_param`` / 2
    times the squared coefficients of the unscaled columns. This L2 penalty keeps them finite on separable data.
    """
    terms = []
    min_label, max_label = df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label != max_label:
        imputed = fill_constant(fill_mean(df.select(label_col, *cols), cols), cols)
        estimator = LogisticRegression(
            labelCol=label_col,
            regParam=reg_param,
            standardization=False,
            tol=1e-13,
            maxIter=500,
        )
        model = estimator.fit(
            imputed.select(label_col, array_to_vector(array(*cols)).alias("features"))
        )
        terms = [
            ("intercept", model.intercept),
            *zip(cols, model.coefficients.toArray().tolist()),
        ]
    return create_local_df(df.sparkSession, terms, "term string, coefficient double")

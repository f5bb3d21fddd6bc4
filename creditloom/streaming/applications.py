"""Streaming jobs that preprocess and score new applications.

They use only parameters fitted on the labelled applicants, so an application's result doesn't
depend on the other rows in its micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from creditloom.features.preparation import ApplicationPreprocessor
from creditloom.model.registry import SavedModels
from creditloom.operators.joins import LookupTable, star_join
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.streaming.runner import StreamJob, start_append_stream

# Maximum number of applicant IDs per batch to push down to the stored feature scans as an IN filter.
_NAMED_APPLICANTS = 2_000


def _filter_histories_to_batch(
    batch: DataFrame, histories: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter the stored features to a batch's applicants to avoid shuffling unrelated rows.

    Feature files are sorted by applicant and written with Bloom filters, so a small batch reads only the row
    groups containing its IDs, however scattered they are. A large batch scans its ID range. If it is too large
    to broadcast, the whole range is returned, since a semi join would add another shuffle of those rows.
    """
    ids = [
        row[0]
        for row in batch.select(APPLICANT_ID).dropna().take(_NAMED_APPLICANTS + 1)
    ]
    if len(ids) <= _NAMED_APPLICANTS:
        in_batch = (
            expr(f"{APPLICANT_ID} IN ({', '.join(f'{id_:d}L' for id_ in ids)})")
            if ids
            else lit(False)
        )
        return {name: features.where(in_batch) for name, features in histories.items()}
    applicants = LookupTable.of(batch.select(APPLICANT_ID), [APPLICANT_ID])
    in_range = col(APPLICANT_ID).between(
        *batch.agg(F.min(APPLICANT_ID), F.max(APPLICANT_ID)).first()
    )
    histories_in_range = {
        name: features.where(in_range) for name, features in histories.items()
    }
    if not applicants.is_broadcast:
        return histories_in_range
    return {
        name: applicants.join(features, how="left_semi")
        for name, features in histories_in_range.items()
    }


def prepare_applications(
    applications: DataFrame,
    preprocessor: ApplicationPreprocessor,
    histories: Mapping[str, DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Encode and impute each application, derive its application features and join any stored history features."""

    def prepare_batch(batch: DataFrame) -> DataFrame:
        feature_tables = list(_filter_histories_to_batch(batch, histories).values())
        return star_join(
            preprocessor.as_if_labelled(batch), feature_tables, APPLICANT_ID
        )

    return start_append_stream(applications, prepare_batch, folder, interval)


def score_applications(
    applications: DataFrame,
    models: SavedModels,
    histories: Mapping[str, DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Predict each application's probability of default using saved models and the five history feature tables."""

    def score_batch(batch: DataFrame) -> DataFrame:
        return models.score(batch, _filter_histories_to_batch(batch, histories))

    return start_append_stream(applications, score_batch, folder, interval)

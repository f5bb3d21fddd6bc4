"""Model registry that saves and loads fold models together with their feature encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.features.build import FeatureEncoding, InferenceFeatureBuilder
from creditloom.features.matrix import assemble_matrix_with_layout
from creditloom.features.preparation import ApplicationPreprocessor
from creditloom.model.early_stopping import RoundScore
from creditloom.model.scoring import ensemble_scores
from creditloom.model.training import FoldModel
from creditloom.model.trees import TreeEnsemble
from creditloom.session import run_together
from creditloom.sources.tables import SourceTables
from creditloom.storage.versioned import VersionedFolder
from creditloom.storage.workspace import create_local_df

_FOLDS_SCHEMA = (
    "fold int, best_round int, offset double, features array<string>, "
    "trace array<struct<round_no: int, train_auc: double, valid_auc: double>>"
)


def write_fold_models(
    spark: SparkSession, models: Sequence[FoldModel], folder: str
) -> None:
    """Write each model's trees and a metadata table of best rounds, offsets, feature names and AUC traces."""
    fold_rows = [
        (
            model.fold,
            model.best_round,
            model.offset,
            model.ensemble.features,
            [score._asdict() for score in model.trace],
        )
        for model in models
    ]
    writes = [
        partial(model.ensemble.model.save, f"{folder}/trees-{model.fold}")
        for model in models
    ]
    run_together(
        spark,
        [
            *writes,
            partial(
                create_local_df(spark, fold_rows, _FOLDS_SCHEMA).write.parquet,
                f"{folder}/folds",
            ),
        ],
    )


def read_fold_models(spark: SparkSession, folder: str) -> list[FoldModel]:
    """Load the models in ``folder``, ordered by fold. Their predictions match the original models' exactly."""

    def load_model(row: Row) -> FoldModel:
        ensemble = TreeEnsemble.load(spark, f"{folder}/trees-{row.fold}", row.features)
        return FoldModel(
            row.fold,
            ensemble,
            row.best_round,
            row.offset,
            tuple(map(RoundScore._make, row.trace)),
        )

    fold_rows = sorted(
        spark.read.parquet(f"{folder}/folds").collect(), key=lambda row: row.fold
    )
    return run_together(spark, [partial(load_model, row) for row in fold_rows])


def save_models(
    models: Sequence[FoldModel], encoding: FeatureEncoding, path: str, tag: str = ""
) -> None:
    """Save the models with the label codes, medians, vocabulary and column layout of their training matrix.

    The new version is published atomically, so readers never combine new trees with a stale encoding.
    """
    spark = encoding.layout.sparkSession
    with VersionedFolder(spark, path).new_version(tag) as folder:
        run_together(
            spark,
            [
                partial(write_fold_models, spark, models, folder),
                partial(encoding.write, folder),
            ],
        )


@dataclass
class SavedModels:
    """A saved version of the fold models."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> SavedModels:
        """Return the latest version committed by ``save_models``. Later saves don't affect it."""
        return cls(spark, VersionedFolder(spark, path).current().path)

    @property
    def version(self) -> str:
        """The unique identifier of this set of models."""
        return self.models[0].ensemble.model.uid

    @cached_property
    def models(self) -> list[FoldModel]:
        """One model per fold."""
        return read_fold_models(self.spark, self.folder)

    @cached_property
    def encoding(self) -> FeatureEncoding:
        """The feature encoding the models were trained with."""
        return FeatureEncoding.read(self.spark, self.folder)

    @cached_property
    def _preparation(self) -> ApplicationPreprocessor:
        return self.encoding.preparation()

    def build(self, tables: SourceTables, folder: str) -> InferenceFeatureBuilder:
        """Return a feature builder for ``tables`` that uses the encoding saved with these models."""
        return InferenceFeatureBuilder(
            tables, f"{folder}/{self.version}", self.encoding
        )

    def matrix(
        self, applications: DataFrame, histories: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Build the feature matrix from raw applications and history features, processing each row independently."""
        prepared_df = self._preparation.as_if_labelled(
            self.encoding.known_columns(applications)
        )
        return assemble_matrix_with_layout(self.encoding.layout, prepared_df, histories)

    def score(
        self, applications: DataFrame, histories: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the default probability for each row of ``matrix``, averaged over the fold models."""
        return ensemble_scores(self.matrix(applications, histories), self.models)

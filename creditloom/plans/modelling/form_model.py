"""A model trained only on application form features.

It reads no history tables, so it can score when a history feed is down. Comparing its AUC with the full
model's shows the combined lift from the history features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features.build import FeatureBuilder
from creditloom.model.cross_validation import CrossValidation
from creditloom.model.examples import build_training_set
from creditloom.model.scoring import ensemble_scores
from creditloom.model.settings import BoostingSettings
from creditloom.sources.schemas import TARGET
from creditloom.sources.tables import SourceTables
from creditloom.storage.workspace import new_shared_path


class _FormModel:
    def __init__(self, spark: SparkSession, data_dir: str, settings: BoostingSettings):
        self._tables = SourceTables(spark, data_dir)
        self._preparation = FeatureBuilder(
            self._tables, new_shared_path(spark, "features")
        ).preparation()
        train_df = self._tables["application_train"]
        self.run = CrossValidation.train(
            build_training_set(self.matrix("application_train"), train_df), settings
        )

    def matrix(self, table_name: str) -> DataFrame:
        return self._preparation.as_if_labelled(self._tables[table_name].drop(TARGET))


def form_model_summary(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Run five-fold cross-validation on application form features only and return the AUCs."""
    return _FormModel(spark, data_dir, settings).run.summary()


def form_model_best_rounds(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the best boosting round and its validation AUC for each fold of the form-only model."""
    eval_history = _FormModel(spark, data_dir, settings).run.trace()
    return eval_history.where("is_best").select(
        "fold", col("round_no").alias("best_round"), "valid_auc"
    )


def form_model_oof_scores(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the form-only model's out-of-fold score for each labelled applicant."""
    return _FormModel(spark, data_dir, settings).run.oof_scores()


def form_model_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Predict each test applicant's probability of default with the form-only model."""
    model = _FormModel(spark, data_dir, settings)
    return ensemble_scores(model.matrix("application_test"), model.run.models)


def form_model_importances(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the split-count importance of every form feature, to identify fields that no model uses."""
    return _FormModel(spark, data_dir, settings).run.importances()


def form_model_top_features(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the top 50 form features, ranked by importance."""
    return _FormModel(spark, data_dir, settings).run.top_features()

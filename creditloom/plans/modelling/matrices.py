"""Build and profile the feature matrices, and assign cross-validation folds to the training data."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from creditloom.features.build import STAGES, FeatureBuilder, build_features
from creditloom.features.matrix import feature_names, get_features_by_source
from creditloom.functions.aggregates import row_count
from creditloom.functions.names import alias_columns
from creditloom.model import examples
from creditloom.operators import folds
from creditloom.operators.columns import (
    features_to_long,
    records,
    split_label,
    union_tagged,
)
from creditloom.operators.summaries import column_profile
from creditloom.sources.schemas import APPLICANT_ID, SPLIT, TARGET, TEST, TRAIN
from creditloom.sources.tables import SourceTables, read_table
from creditloom.storage.versioned import VersionedFolder
from creditloom.storage.workspace import output_path

# A few features per history table for spot-checking a build: output alias -> (source table, feature name).
_SIGNAL_FEATURES = {
    "bureau_loans": ("bureau", "loan_count"),
    "prev_rows": ("previous_application", "row_count"),
    "pos_rows": ("pos_cash_balance", "row_count"),
    "card_rows": ("credit_card_balance", "cc_bal_row_count"),
    "inst_rows": ("installments_payments", "inst_row_count"),
    "debt_credit_ratio": ("bureau", "debt_credit_ratio"),
    "avg_buro_buro_count": ("bureau", "avg_buro_buro_count"),
    "diff_credit_applied": ("previous_application", "diff_credit_applied"),
    "avg_dpd": ("pos_cash_balance", "avg_dpd"),
    "cc_bal_income_ratio": ("credit_card_balance", "cc_bal_income_ratio"),
    "inst_diff_instalment_payment": (
        "installments_payments",
        "inst_diff_instalment_payment",
    ),
}


def build_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the train and test matrices and the labels, then read back a few features from each source."""
    store = build_features(spark, data_dir, out_dir)
    sample_features = {
        alias: get_features_by_source(store.matrix, source)[name]
        for alias, (source, name) in _SIGNAL_FEATURES.items()
    }
    splits = {
        TRAIN: store.split(TRAIN).join(store.labels, APPLICANT_ID),
        TEST: store.split(TEST).withColumn(TARGET, lit(None)),
    }
    output_cols = [
        APPLICANT_ID,
        TARGET,
        *alias_columns(sample_features),
        "income_credit_perc",
    ]
    return union_tagged(
        {split: df.select(*output_cols) for split, df in splits.items()}, SPLIT
    )


def complete_feature_build(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Run or resume the feature build; report each stage's row count and whether it was reused from an earlier run."""
    builder = FeatureBuilder(SourceTables(spark, data_dir), f"{out_dir}/features")
    store = builder.run()
    stage_stats = {
        name: store.table(name).agg(
            lit(name in builder.reused).alias("reused"), row_count().alias("row_count")
        )
        for name in STAGES
    }
    return union_tagged(stage_stats, "stage")


def feature_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the train and test matrices in long format, with one row per application and feature."""
    return features_to_long(
        build_features(spark, data_dir, out_dir).matrix, [SPLIT, APPLICANT_ID]
    )


def feature_matrix_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile both splits before training: missing and infinite values, min/max and constant features.

    A feature with one distinct value and some missing values is not constant, since a tree can split on missingness.
    """
    store = build_features(spark, data_dir, out_dir)
    feature_cols = feature_names(store.matrix)
    profile = union_tagged(
        {
            split: column_profile(store.split(split), feature_cols)
            for split in (TRAIN, TEST)
        },
        SPLIT,
    )
    has_single_value = (col("missing_count") == 0) & (
        col("min_value") == col("max_value")
    )
    flagged_df = profile.withColumn(
        "is_constant", (col("missing_count") == col("row_count")) | has_single_value
    )
    return flagged_df.drop("total").withColumnsRenamed(
        {"column_name": "feature", "column_count": "feature_count"}
    )


def model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each application's model input vector as an array of finite numbers.

    The column metadata lists the feature ``names`` in array order, which is the same for both splits.
    """
    assembled = examples.assemble_feature_vectors(
        build_features(spark, data_dir, out_dir).matrix, keep=[SPLIT, APPLICANT_ID]
    )
    features = vector_to_array(col(examples.FEATURES)).alias(
        examples.FEATURES, metadata={"names": assembled.features}
    )
    return assembled.rows.select(SPLIT, APPLICANT_ID, features)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applicants to five equal-sized random folds, reproducibly across runs."""
    return folds.assign_folds(
        read_table(spark, data_dir, "application_train").select(APPLICANT_ID),
        APPLICANT_ID,
    )


def fold_split_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training features and labels, and count rows and defaults in each fold's train and validation sets.

    Both tables are partitioned by fold, so ``fold_split`` can read any of these sets without storing a separate copy.
    """
    train_df = read_table(spark, data_dir, "application_train")
    features, labels = split_label(train_df, APPLICANT_ID, TARGET)
    labels = folds.assign_folds(labels, APPLICANT_ID)
    with VersionedFolder(
        spark, output_path(spark, out_dir, "folds")
    ).new_version() as version_dir:
        labels.write.partitionBy(folds.FOLD).parquet(f"{version_dir}/labels")
        labels = spark.read.schema(labels.schema).parquet(f"{version_dir}/labels")
        features.join(labels.drop(TARGET), APPLICANT_ID).write.partitionBy(
            folds.FOLD
        ).parquet(f"{version_dir}/features")

    def build_count_exprs(fold: int) -> dict:
        is_validation = col(folds.FOLD) == fold
        is_default = col(TARGET) == 1
        return {
            folds.FOLD: lit(fold),
            "train_rows": count_if(~is_validation),
            "valid_rows": count_if(is_validation),
            "train_defaults": count_if(~is_validation & is_default),
            "valid_defaults": count_if(is_validation & is_default),
        }

    return labels.select(records([build_count_exprs(fold) for fold in folds.FOLDS]))

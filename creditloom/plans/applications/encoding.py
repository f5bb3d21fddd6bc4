"""Label encoding and median imputation reports for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from creditloom.features.preparation import (
    IMPUTATION_GROUPS,
    nullify_unseen_categories,
    unpivot_for_imputation,
    fit_category_codes,
    compute_group_medians,
)
from creditloom.operators.columns import columns_of_type, project
from creditloom.operators.encoding import LabelEncoder
from creditloom.operators.summaries import SKETCH_ACCURACY
from creditloom.sources.schemas import APPLICANT_ID, SPLIT
from creditloom.sources.tables import SourceTables, read_table
from creditloom.storage.workspace import materialize


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign label codes to each string column's categories in order of first appearance in the training set."""
    return fit_category_codes(read_table(spark, data_dir, "application_train"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode string columns in both splits using training set codes; unseen categories map to -1."""
    tables = SourceTables(spark, data_dir)
    train_df = tables["application_train"]
    categorical_df = project(
        tables.applications(), [SPLIT, APPLICANT_ID, *columns_of_type(train_df, "text")]
    )
    return LabelEncoder(materialize(fit_category_codes(train_df))).encode(
        categorical_df, exclude=[SPLIT]
    )


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact imputation medians per split and the number of missing values each one fills."""
    tables = SourceTables(spark, data_dir)
    applications_df = tables.applications()
    cleaned_df = nullify_unseen_categories(
        applications_df, tables["application_train"], IMPUTATION_GROUPS.values()
    )
    return compute_group_medians(cleaned_df, applications_df.count()).drop(
        "known_total"
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training set's imputation medians in one scan, using a quantile sketch per group."""
    long_df = unpivot_for_imputation(
        read_table(spark, data_dir, "application_train"), IMPUTATION_GROUPS
    )
    return long_df.groupBy("column_name", "group_value").agg(
        count("value").alias("known_count"),
        percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("median_estimate"),
    )

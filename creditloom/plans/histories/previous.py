"""Reports on previous applications with this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.previous import (
    INSURED,
    DISTINCT_COUNT_FEATURES,
    amount_features,
    previous_features,
    distinct_count_features,
)
from creditloom.features.vocabulary import previous_prefixes
from creditloom.operators.columns import columns_of_type, features_to_long
from creditloom.operators.encoding import (
    category_shares,
    find_categories,
    indicator_array,
)
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID
from creditloom.sources.tables import read_table
from creditloom.storage.versioned import save_result


def _previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "previous_application")


def previous_application_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all previous application features per applicant and return them without the category shares."""
    features_df = previous_features(_previous(spark, data_dir))
    return save_result(features_df, "previous_application_features", out_dir).select(
        APPLICANT_ID,
        "row_count",
        "amt_application",
        "amt_credit",
        "amt_annuity",
        "amt_goods_price",
        INSURED,
        "days_decision",
        "diff_credit_applied",
        "diff_credit_annuity",
        "debt_income_ratio",
        *DISTINCT_COUNT_FEATURES,
    )


def previous_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all previous application features, including category shares, to one row per applicant and feature."""
    return features_to_long(
        previous_features(_previous(spark, data_dir)), [APPLICANT_ID]
    )


def prev_credit_vs_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's credit offered minus credit requested."""
    return amount_features(_previous(spark, data_dir)).select(
        APPLICANT_ID, "diff_credit_applied"
    )


def prev_credit_vs_annuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's total credit offered minus total annuities."""
    return amount_features(_previous(spark, data_dir)).select(
        APPLICANT_ID, "diff_credit_annuity"
    )


def prev_margin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's credit and annuities in excess of the goods price."""
    return amount_features(_previous(spark, data_dir)).select(
        APPLICANT_ID, "debt_income_ratio"
    )


def prev_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products, decisions and channels in each applicant's previous applications."""
    return distinct_count_features(_previous(spark, data_dir))


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's previous applications by observed category."""
    previous_df = _previous(spark, data_dir)
    return category_shares(previous_df, APPLICANT_ID, previous_prefixes(previous_df))


def one_hot_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each previous application's string columns into an array ordered by column, then category."""
    previous_df = _previous(spark, data_dir)
    categories = find_categories(previous_df, columns_of_type(previous_df, "text"))
    return previous_df.select(
        PREV_LOAN_ID, APPLICANT_ID, indicator_array(categories).alias("indicators")
    )

"""Application feature reports by topic. Each has one row per application across the train and test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from creditloom.features import application as form
from creditloom.features.preparation import (
    ANNUITY_GROUPS,
    SCORE_GROUPS,
    MedianImputer,
    nullify_unseen_categories,
    compute_group_medians,
)
from creditloom.features.snapshots import CARD_PREFIX
from creditloom.functions.names import alias_columns
from creditloom.operators.aggregates import mean_all_numeric
from creditloom.operators.joins import left_join
from creditloom.sources.schemas import (
    APPLICANT_ID,
    EXTERNAL_SCORES,
    PREV_LOAN_ID,
    SPLIT,
)
from creditloom.sources.tables import SourceTables
from creditloom.storage.workspace import materialize


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).applications()


def _impute_applications(
    spark: SparkSession, data_dir: str, groups: Mapping[str, str]
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    applications_df = tables.applications()
    cleaned_df = nullify_unseen_categories(
        applications_df, tables["application_train"], groups.values()
    )
    return MedianImputer(
        materialize(compute_group_medians(cleaned_df, applications_df.count(), groups)),
        groups,
    ).fill(cleaned_df)


def _select_report_columns(
    applications_df: DataFrame,
    features: Mapping[str, Column],
    shown: Sequence[str] = (),
) -> DataFrame:
    return applications_df.select(SPLIT, APPLICANT_ID, *shown, *alias_columns(features))


def app_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute external scores by income type and return them with their products and mean."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, SCORE_GROUPS),
        form.external_score_features(),
        shown=EXTERNAL_SCORES,
    )


def app_impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing external scores with the median for the applicant's split and income type."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, SCORE_GROUPS), {}, shown=EXTERNAL_SCORES
    )


def app_score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions of the imputed external scores, which are more informative together than alone."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, SCORE_GROUPS),
        form.external_score_features(),
    )


def app_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the annuity by gender and compute all loan affordability features."""
    features = {
        **form.purchase_features(),
        **form.credit_ratios(),
        **form.time_interaction_features(),
    }
    return _select_report_columns(
        _impute_applications(spark, data_dir, ANNUITY_GROUPS),
        features,
        shown=["amt_annuity"],
    ).drop("credit_employ_pdt")


def app_impute_annuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing annuities with the median for the applicant's split and gender."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, ANNUITY_GROUPS), {}, shown=["amt_annuity"]
    )


def app_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions of the credit amount and imputed annuity with age and employment length."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, ANNUITY_GROUPS),
        form.time_interaction_features(),
    )


def app_credit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios between income, credit amount and imputed annuity."""
    return _select_report_columns(
        _impute_applications(spark, data_dir, ANNUITY_GROUPS), form.credit_ratios()
    )


def app_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features relating current employment length to credit amount and applicant age."""
    features = {
        "credit_employ_pdt": form.time_interaction_features()["credit_employ_pdt"],
        **form.employment_features(),
    }
    return _select_report_columns(_applications(spark, data_dir), features)


def app_age_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age, age band, car age and household features."""
    return _select_report_columns(
        _applications(spark, data_dir),
        {**form.age_features(), **form.household_features()},
    )


def app_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age in whole years, overlapping age bands and car age relative to applicant age."""
    return _select_report_columns(_applications(spark, data_dir), form.age_features())


def app_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income and number of children per household member."""
    return _select_report_columns(
        _applications(spark, data_dir), form.household_features()
    )


def app_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise totals of the bureau enquiry, social circle and document columns."""
    applications_df = _applications(spark, data_dir)
    totals = {
        **form.enquiry_features(),
        **form.social_circle_features(),
        **form.document_features(applications_df),
    }
    return _select_report_columns(applications_df, totals)


def app_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the credit bureau enquiry counts for each applicant."""
    return _select_report_columns(
        _applications(spark, data_dir), form.enquiry_features()
    )


def app_social_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the observation and default counts for each applicant's social circle."""
    return _select_report_columns(
        _applications(spark, data_dir), form.social_circle_features()
    )


def app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents submitted by each applicant."""
    applications_df = _applications(spark, data_dir)
    return _select_report_columns(
        applications_df, form.document_features(applications_df)
    )


def app_card_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean card balance and mean cash withdrawals relative to income."""
    tables = SourceTables(spark, data_dir)
    card_means_df = mean_all_numeric(
        tables["credit_card_balance"], APPLICANT_ID, CARD_PREFIX, exclude=[PREV_LOAN_ID]
    )
    return _select_report_columns(
        left_join(tables.applications(), card_means_df, APPLICANT_ID),
        form.card_income_features(),
    )

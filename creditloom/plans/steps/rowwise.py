"""Row-wise transformations: selecting, renaming, encoding, imputing and deriving columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features.application import DAYS_PER_YEAR
from creditloom.features.bureau import ZERO_IF_MISSING
from creditloom.features.vocabulary import BALANCE_PREFIXES
from creditloom.functions.names import alias_columns
from creditloom.functions.scalars import (
    not_below,
    ratio,
    row_mean,
    row_sum,
    to_whole_units,
)
from creditloom.operators import columns, encoding, imputation
from creditloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    ENQUIRY_COUNTS,
    EXTERNAL_SCORES,
    PREV_LOAN_ID,
    TARGET,
)
from creditloom.sources.tables import read_table
from creditloom.storage.versioned import save_result

# Days-past-due ranges for collections escalation. Stages are cumulative: a loan in one is also in all earlier ones.
_ARREARS_STAGES = {
    "overdue": (1, math.inf),
    "in_collection": (30, math.inf),
    "in_default": (90, math.inf),
}


def loan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bureau loan's start and scheduled end, as day offsets."""
    output_cols = [BUREAU_LOAN_ID, APPLICANT_ID, "days_credit", "days_credit_enddate"]
    return columns.project(read_table(spark, data_dir, "bureau"), output_cols)


def prefixed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and prefix the non-key payment columns to avoid name collisions in joins."""
    payments = read_table(spark, data_dir, "installments_payments")
    return columns.rename_columns(
        payments,
        {"num_instalment_number": "number"},
        "inst_",
        keys=[PREV_LOAN_ID, APPLICANT_ID],
    )


def application_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training applications' string columns, which are used to fit the categorical encodings."""
    train_df = read_table(spark, data_dir, "application_train")
    return columns.project(
        train_df, [APPLICANT_ID, *columns.columns_of_type(train_df, "text")]
    )


def scores_and_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each labelled applicant's external scores and document flags."""
    train_df = read_table(spark, data_dir, "application_train")
    score_cols = columns.columns_matching(
        train_df, between=(EXTERNAL_SCORES[0], EXTERNAL_SCORES[-1])
    )
    return columns.project(
        train_df,
        [
            APPLICANT_ID,
            *score_cols,
            *columns.columns_matching(train_df, "flag_document"),
        ],
    )


def separated_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training applications without their labels, for blind scoring, and return the labels."""
    features, labels = columns.split_label(
        read_table(spark, data_dir, "application_train"), APPLICANT_ID, TARGET
    )
    save_result(features, "unlabelled_applications", out_dir)
    return labels


def monthly_status_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the monthly bureau status, adding a 0/1 column for every status in the table."""
    return encoding.one_hot(
        read_table(spark, data_dir, "bureau_balance"),
        "status",
        BALANCE_PREFIXES["status"],
    )


def loan_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each bureau loan's status, currency and credit type into a single array."""
    loans = read_table(spark, data_dir, "bureau")
    indicators = encoding.indicator_array(
        encoding.find_categories(loans, columns.columns_of_type(loans, "text"))
    )
    return loans.select(BUREAU_LOAN_ID, indicators.alias("indicators"))


def zero_filled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing bureau loan amounts and prolongation counts with 0, as the feature build does."""
    loans = read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, *ZERO_IF_MISSING
    )
    return imputation.fill_constant(loans, ZERO_IF_MISSING)


def amounts_filled_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing annuities and goods prices with the median for the applicant's ``organization_type``."""
    amount_cols = ["amt_annuity", "amt_goods_price"]
    train_df = read_table(spark, data_dir, "application_train")
    return imputation.fill_group_median(
        train_df, amount_cols, ["organization_type"]
    ).select(APPLICANT_ID, *amount_cols)


def mean_filled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing external scores with the column mean, as the logistic regression baseline does."""
    scores = read_table(spark, data_dir, "application_train").select(
        APPLICANT_ID, *EXTERNAL_SCORES
    )
    return imputation.fill_mean(scores, EXTERNAL_SCORES)


def payment_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's shortfall, days late, and amount due weighted by days late."""
    deviation_exprs = {
        "amt_short": col("amt_instalment") - col("amt_payment"),
        "days_late": col("days_entry_payment") - col("days_instalment"),
    }
    weighted_exprs = {"amt_days_late": col("amt_instalment") * col("days_late")}
    payments = columns.add_interactions(
        read_table(spark, data_dir, "installments_payments"),
        deviation_exprs,
        weighted_exprs,
    )
    return payments.select(
        PREV_LOAN_ID, "num_instalment_number", *deviation_exprs, *weighted_exprs
    )


def loan_debt_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau loan's debt-to-credit ratio for the model, and a variant without infinities for averaging."""
    amount_cols = ("amt_credit_sum_debt", "amt_credit_sum")
    ratio_exprs = {
        "debt_ratio": ratio(*amount_cols),
        "finite_debt_ratio": ratio(*amount_cols, on_zero="null"),
    }
    return read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, *alias_columns(ratio_exprs)
    )


def loan_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau loan's age and time to maturity in whole years."""
    year_exprs = {
        "years_old": to_whole_units("days_credit", DAYS_PER_YEAR, absolute=True),
        "years_to_end": to_whole_units("days_credit_enddate", DAYS_PER_YEAR),
    }
    return read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, *alias_columns(year_exprs)
    )


def loan_running_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bureau loans as running if their scheduled end date has not passed."""
    is_running = not_below("days_credit_enddate").alias("is_running")
    return read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, "credit_active", is_running
    )


def arrears_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every arrears stage reached in each monthly loan snapshot."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance").select(
        PREV_LOAN_ID, "months_balance", "sk_dpd"
    )
    return columns.add_range_flags(snapshots, "sk_dpd", _ARREARS_STAGES)


def enquiry_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each labelled applicant's credit enquiries, once propagating nulls and once skipping them."""
    total_exprs = {
        "all_enquiries": row_sum(ENQUIRY_COUNTS, skip_nulls=False),
        "known_enquiries": row_sum(ENQUIRY_COUNTS, skip_nulls=True),
    }
    return read_table(spark, data_dir, "application_train").select(
        APPLICANT_ID, *alias_columns(total_exprs)
    )


def known_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each labelled applicant's non-null external scores, before imputation."""
    mean_score = row_mean(EXTERNAL_SCORES).alias("mean_score")
    return read_table(spark, data_dir, "application_train").select(
        APPLICANT_ID, mean_score
    )

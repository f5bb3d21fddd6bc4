"""Aggregations that produce one row per loan, applicant or other grouping key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from creditloom.features.vocabulary import BALANCE_PREFIXES
from creditloom.functions.scalars import ratio
from creditloom.operators import aggregates
from creditloom.operators.encoding import category_shares
from creditloom.operators.medians import group_median
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, PREV_LOAN_ID
from creditloom.sources.tables import read_table


def reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null ``months_balance`` and ``status`` values per bureau loan."""
    balance = read_table(spark, data_dir, "bureau_balance")
    return aggregates.group_count(
        balance, [BUREAU_LOAN_ID], ["months_balance", "status"]
    )


def totals_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bureau credit and debt by applicant and currency."""
    loans = read_table(spark, data_dir, "bureau")
    return aggregates.group_sum(
        loans,
        [APPLICANT_ID, "credit_currency"],
        ["amt_credit_sum", "amt_credit_sum_debt"],
    )


def loan_mean_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days past due per point-of-sale or cash loan."""
    return aggregates.group_mean(
        read_table(spark, data_dir, "pos_cash_balance"),
        [PREV_LOAN_ID],
        ["sk_dpd", "sk_dpd_def"],
    )


def card_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit card's maximum balance and number of instalments paid."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    return aggregates.group_max(
        snapshots,
        [APPLICANT_ID, PREV_LOAN_ID],
        ["amt_balance", "cnt_instalment_mature_cum"],
    )


def loan_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct credit types and currencies among each applicant's bureau loans."""
    loans = read_table(spark, data_dir, "bureau")
    return aggregates.group_count_distinct(
        loans, [APPLICANT_ID], ["credit_type", "credit_currency"]
    )


def typical_loan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median bureau loan amount and debt per credit type."""
    loans = read_table(spark, data_dir, "bureau")
    return group_median(
        loans, ["credit_type"], ["amt_credit_sum", "amt_credit_sum_debt"]
    )


def loan_payment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every numeric payment column per loan, excluding IDs."""
    payments = read_table(spark, data_dir, "installments_payments")
    return aggregates.mean_all_numeric(
        payments, PREV_LOAN_ID, "mean_", exclude=[APPLICANT_ID]
    )


def loan_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of months each bureau loan spent in each of its observed statuses."""
    return category_shares(
        read_table(spark, data_dir, "bureau_balance"), BUREAU_LOAN_ID, BALANCE_PREFIXES
    )


def overdue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's loan months with non-zero or missing days past due, with and without small debts."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    return aggregates.count_nonzero(snapshots, [APPLICANT_ID], ["sk_dpd", "sk_dpd_def"])


def late_payment_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each applicant's payment rows that were paid after the due date."""
    is_late = col("days_entry_payment") > col("days_instalment")
    payments = read_table(spark, data_dir, "installments_payments")
    return aggregates.percent_where(
        payments, [APPLICANT_ID], is_late, "percentage_late"
    )


def mean_worst_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum days past due per loan, then average over each applicant's loans."""
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    loan_aggs = {"worst_dpd": F.max("sk_dpd")}
    applicant_aggs = {"mean_worst_dpd": avg("worst_dpd")}
    return aggregates.two_level_agg(
        snapshots, APPLICANT_ID, PREV_LOAN_ID, loan_aggs, applicant_aggs
    )


def loan_repayment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of total paid to total due for each loan."""
    payments = read_table(spark, data_dir, "installments_payments")
    return aggregates.combine_sums(
        payments,
        [PREV_LOAN_ID],
        ["amt_payment", "amt_instalment"],
        ratio,
        "repayment_ratio",
    )

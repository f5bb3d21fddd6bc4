"""Reports on monthly snapshots of this lender's point-of-sale (POS) loans, cash loans and credit cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from creditloom.features import snapshots
from creditloom.features.vocabulary import CARD_PREFIXES, POS_CASH_PREFIXES
from creditloom.functions.aggregates import (
    approx_distinct_count,
    nonzero_count,
    row_count,
)
from creditloom.operators.aggregates import roll_up
from creditloom.operators.columns import (
    columns_matching,
    features_to_long,
    union_tagged,
)
from creditloom.operators.encoding import category_shares
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID
from creditloom.sources.tables import SourceTables, read_table
from creditloom.storage.versioned import save_result

_POS_CASH_TABLE = "pos_cash_balance"
_CREDIT_CARD_TABLE = "credit_card_balance"


def pos_cash_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all POS and cash loan features per applicant and return them without the category shares."""
    features_df = snapshots.pos_cash_features(
        read_table(spark, data_dir, _POS_CASH_TABLE)
    )
    return save_result(features_df, "pos_cash_features", out_dir).select(
        APPLICANT_ID,
        "row_count",
        "months_balance",
        "cnt_instalment",
        "cnt_instalment_future",
        "sk_dpd",
        "sk_dpd_def",
        "ratio_pay_topay",
        "dpd_count",
        "avg_dpd",
        "avg_dpd_def",
    )


def pos_feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all POS and cash loan features, including category shares, to one row per applicant and feature."""
    return features_to_long(
        snapshots.pos_cash_features(read_table(spark, data_dir, _POS_CASH_TABLE)),
        [APPLICANT_ID],
    )


def _pos_cash_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> DataFrame:
    return snapshots.pos_cash_features(
        read_table(spark, data_dir, _POS_CASH_TABLE), categories={}
    ).select(APPLICANT_ID, *feature_names)


def pos_instalment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's ratio of total to remaining instalments."""
    return _pos_cash_features(spark, data_dir, "ratio_pay_topay")


def pos_overdue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's number of overdue months per loan."""
    return _pos_cash_features(spark, data_dir, "dpd_count")


def pos_overdue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean days past due, including and excluding small debts."""
    return _pos_cash_features(spark, data_dir, "avg_dpd", "avg_dpd_def")


def _card_columns(*feature_names: str) -> list[str]:
    return [APPLICANT_ID, *(snapshots.CARD_PREFIX + name for name in feature_names)]


def card_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all credit card features per cardholder and return them without the category shares."""
    features_df = snapshots.card_features(
        read_table(spark, data_dir, _CREDIT_CARD_TABLE)
    )
    output_cols = _card_columns(
        "row_count",
        "months_balance",
        "amt_balance",
        "amt_drawings_atm_current",
        "amt_drawings_current",
        "amt_inst_min_regularity",
        "amt_payment_current",
        "cnt_instalment_mature_cum",
        "sk_dpd",
        "installments_per_loan",
        "dpd_count",
        "avg_dpd",
        "percentage_missed_payments",
        "cash_card_ratio",
    )
    return save_result(features_df, "card_features", out_dir).select(output_cols)


def _card_feature(spark: SparkSession, data_dir: str, feature_name: str) -> DataFrame:
    return snapshots.card_features(
        read_table(spark, data_dir, _CREDIT_CARD_TABLE), categories={}
    ).select(_card_columns(feature_name))


def card_instalments_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's instalments paid per card, as a whole number."""
    return _card_feature(spark, data_dir, "installments_per_loan")


def card_overdue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's number of overdue months per card."""
    return _card_feature(spark, data_dir, "dpd_count")


def card_overdue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean days past due on credit cards."""
    return _card_feature(spark, data_dir, "avg_dpd")


def card_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each applicant's monthly card snapshots with a payment below the minimum."""
    return _card_feature(spark, data_dir, "percentage_missed_payments")


def card_cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash withdrawals as a percentage of each applicant's total card drawings."""
    return _card_feature(spark, data_dir, "cash_card_ratio")


def card_recency_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted means of each applicant's card amounts and days past due."""
    balances_df = read_table(spark, data_dir, _CREDIT_CARD_TABLE)
    return snapshots.recency_weighted_means(
        balances_df, [*columns_matching(balances_df, "^amt_"), "sk_dpd"]
    )


def contract_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's monthly snapshots by contract status, separately for loans and cards."""
    tables = SourceTables(spark, data_dir)
    card_prefixes = {
        name: snapshots.CARD_PREFIX + prefix for name, prefix in CARD_PREFIXES.items()
    }
    prefixes = {_POS_CASH_TABLE: POS_CASH_PREFIXES, _CREDIT_CARD_TABLE: card_prefixes}
    share_dfs = {
        name: category_shares(tables[name], APPLICANT_ID, prefixes[name])
        for name in prefixes
    }
    return union_tagged(share_dfs, "table_name")


def loan_overdue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months reported, months overdue, maximum days past due and instalments paid per loan or card."""
    tables = SourceTables(spark, data_dir)
    overdue_aggs = {
        "row_count": row_count(),
        "no_dpd": nonzero_count("sk_dpd"),
        "max_dpd": F.max("sk_dpd"),
    }
    instalments_paid = {
        _POS_CASH_TABLE: lit(None).cast("double"),
        _CREDIT_CARD_TABLE: F.max("cnt_instalment_mature_cum"),
    }
    summary_dfs = {
        name: roll_up(
            tables[name],
            [APPLICANT_ID, PREV_LOAN_ID],
            {**overdue_aggs, "no_instalments": paid_count},
        )
        for name, paid_count in instalments_paid.items()
    }
    return union_tagged(summary_dfs, "table_name")


def approx_monthly_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distinct counts of applicants with a loan or card and of overdue applicants."""
    tables = SourceTables(spark, data_dir)
    loans_df, cards_df = (
        tables[name].select("months_balance", APPLICANT_ID, "sk_dpd")
        for name in (_POS_CASH_TABLE, _CREDIT_CARD_TABLE)
    )
    monthly_aggs = {
        "row_count": row_count(),
        "applicants": approx_distinct_count(APPLICANT_ID),
        "overdue_applicants": approx_distinct_count(
            when(col("sk_dpd") > 0, col(APPLICANT_ID))
        ),
    }
    return roll_up(loans_df.union(cards_df), ["months_balance"], monthly_aggs)

"""Cross-row transformations: joins, unions, splits and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc_nulls_last

from creditloom.functions.aggregates import row_count
from creditloom.operators import joins, ordering
from creditloom.operators.aggregates import group_mean, roll_up, drop_null_keys
from creditloom.operators.columns import union_tagged
from creditloom.operators.folds import FOLD, fold_split, hash_fold
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU_LOAN_ID,
    PREV_LOAN_ID,
    SPLIT,
    TARGET,
)
from creditloom.sources.tables import SourceTables, read_table


def amounts_against_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application's amounts (``_x``) to their means over the applicant's previous applications (``_y``)."""
    tables = SourceTables(spark, data_dir)
    amount_cols = ["amt_credit", "amt_annuity", "amt_goods_price"]
    previous_means = group_mean(
        tables["previous_application"], [APPLICANT_ID], amount_cols
    )
    return joins.left_join(
        tables.applications().select(APPLICANT_ID, SPLIT, *amount_cols),
        previous_means,
        APPLICANT_ID,
    )


def balances_against_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cardholder's mean and maximum balance to each monthly credit card balance."""
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    monthly_balances = snapshots.select(
        PREV_LOAN_ID, APPLICANT_ID, "months_balance", "amt_balance"
    )
    balance_aggs = {
        "mean_balance": avg("amt_balance"),
        "peak_balance": F.max("amt_balance"),
    }
    return joins.attach_group_stats(monthly_balances, [APPLICANT_ID], balance_aggs)


def months_with_loan_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the loan's number of reported months to each monthly bureau status row."""
    balance = read_table(spark, data_dir, "bureau_balance")
    return joins.attach_group_count(
        balance, BUREAU_LOAN_ID, "months_balance", "buro_count"
    )


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's row count in every history table, or null where it has no rows."""
    tables = SourceTables(spark, data_dir)
    counts = [
        roll_up(tables[name], [APPLICANT_ID], {f"{name}_rows": row_count()})
        for name in APPLICANT_HISTORY_TABLES
    ]
    return joins.star_join(
        tables.applications().select(APPLICANT_ID, SPLIT), counts, APPLICANT_ID
    )


def new_applicant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter payments to applicants in the test set."""
    tables = SourceTables(spark, data_dir)
    return joins.semi_join(
        tables["installments_payments"], tables["application_test"], APPLICANT_ID
    )


def all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly loan and credit card snapshots into one table."""
    tables = SourceTables(spark, data_dir)
    common_cols = [
        PREV_LOAN_ID,
        APPLICANT_ID,
        "months_balance",
        "name_contract_status",
        "sk_dpd",
    ]
    snapshots_by_table = {
        name: tables[name].select(*common_cols)
        for name in ("pos_cash_balance", "credit_card_balance")
    }
    return union_tagged(snapshots_by_table, "table_name")


def lasting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of labelled applicants by ID hash, so assignments stay stable as applicants are added."""
    labels = read_table(spark, data_dir, "application_train").select(
        APPLICANT_ID, TARGET
    )
    train_df, valid_df = fold_split(labels.withColumn(FOLD, hash_fold(APPLICANT_ID)), 1)
    return union_tagged({"train": train_df, "valid": valid_df}, "role")


def application_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each applicant's consecutive previous applications, from oldest to newest."""
    previous_applications = drop_null_keys(
        read_table(spark, data_dir, "previous_application"), [APPLICANT_ID]
    )
    decisions = previous_applications.select(
        PREV_LOAN_ID, APPLICANT_ID, "days_decision"
    ).distinct()
    order_by = [asc_nulls_last("days_decision"), PREV_LOAN_ID]
    return ordering.lag_diff(
        decisions, [APPLICANT_ID], order_by, col("days_decision"), "days_since_last"
    )


def loans_ranked_in_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bureau loans by descending amount within each credit type."""
    loans = read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, "credit_type", "amt_credit_sum"
    )
    return ordering.add_group_position(
        loans, ["credit_type"], [desc_nulls_last("amt_credit_sum"), BUREAU_LOAN_ID]
    )


def largest_applications(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` test applications by credit amount, for further review."""
    amounts = read_table(spark, data_dir, "application_test").select(
        APPLICANT_ID, "amt_credit", "amt_income_total"
    )
    return ordering.top_k(amounts, [desc_nulls_last("amt_credit"), APPLICANT_ID], k)

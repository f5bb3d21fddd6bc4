"""Reports on credit bureau records of loans from other lenders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    when,
)

from creditloom.features import bureau
from creditloom.features.vocabulary import BUREAU_PREFIXES
from creditloom.functions.aggregates import row_count, total
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.columns import records
from creditloom.operators.encoding import category_shares
from creditloom.operators.imputation import fill_constant
from creditloom.operators.joins import LookupTable, attach_group_stats, left_join
from creditloom.operators.ordering import POSITION, lag_diff, top_k
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from creditloom.sources.tables import SourceTables, read_table
from creditloom.storage.versioned import save_result
from creditloom.storage.workspace import materialize


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's reported month count, mean month and status shares, with one row per feature."""
    return bureau.long_balance_features(read_table(spark, data_dir, "bureau_balance"))


def bureau_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all bureau features per applicant and return those whose names don't depend on the data."""
    tables = SourceTables(spark, data_dir)
    features_df = bureau.bureau_features(
        tables["bureau"], bureau.balance_features(tables["bureau_balance"])
    )
    return save_result(features_df, "bureau_features", out_dir).select(
        APPLICANT_ID,
        "loan_count",
        "days_credit",
        "days_credit_enddate",
        *bureau.ZERO_IF_MISSING,
        "days_diff",
        "credit_enddate_percentage",
        "debt_credit_ratio",
        "avg_creditdays_prolonged",
        "avg_buro_months_balance",
        "avg_buro_buro_count",
    )


def _portfolio_feature(
    spark: SparkSession, data_dir: str, feature_name: str
) -> DataFrame:
    return bureau.portfolio_features(read_table(spark, data_dir, "bureau")).select(
        APPLICANT_ID, feature_name
    )


def bureau_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of days between each applicant's loans."""
    return _portfolio_feature(spark, data_dir, "days_diff")


def bureau_open_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's loans whose scheduled end date is null or has not passed."""
    return _portfolio_feature(spark, data_dir, "credit_enddate_percentage")


def bureau_debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's debt-to-credit ratio across bureau loans."""
    return _portfolio_feature(spark, data_dir, "debt_credit_ratio")


def bureau_prolongations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean number of extensions per loan."""
    return _portfolio_feature(spark, data_dir, "avg_creditdays_prolonged")


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's loans by observed status, currency and credit type."""
    return category_shares(
        read_table(spark, data_dir, "bureau"), APPLICANT_ID, BUREAU_PREFIXES
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly status shares across each applicant's loans, weighting loans equally."""
    tables = SourceTables(spark, data_dir)
    return bureau.status_shares(tables["bureau"], tables["bureau_balance"])


def bureau_loan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each applicant's consecutive loans, going from newest to oldest."""
    loans_df = drop_null_keys(
        read_table(spark, data_dir, "bureau"), [APPLICANT_ID]
    ).select(BUREAU_LOAN_ID, APPLICANT_ID, "days_credit")
    newest_first = [desc_nulls_last("days_credit"), BUREAU_LOAN_ID]
    return lag_diff(
        loans_df, [APPLICANT_ID], newest_first, -col("days_credit"), "days_diff"
    )


def bureau_loans_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with applicant-level totals and its own monthly balance aggregates."""
    tables = SourceTables(spark, data_dir)
    amount_cols = ["amt_credit_sum", "amt_credit_sum_debt"]
    applicant_aggs = {
        "loan_count": row_count(),
        "total_customer_credit": total("amt_credit_sum"),
        "total_customer_debt": total("amt_credit_sum_debt"),
    }
    loans_df = fill_constant(
        tables["bureau"].select(BUREAU_LOAN_ID, APPLICANT_ID, *amount_cols), amount_cols
    )
    balance_features_df = bureau.balance_features(
        tables["bureau_balance"], categories={}
    )
    return left_join(
        attach_group_stats(loans_df, [APPLICANT_ID], applicant_aggs),
        balance_features_df.select(
            BUREAU_LOAN_ID, "avg_buro_buro_count", "avg_buro_months_balance"
        ),
        BUREAU_LOAN_ID,
    )


def top_debtor_loans(
    spark: SparkSession, data_dir: str, debtors: int = 50
) -> DataFrame:
    """Return all loans of the applicants with the highest total debt to other lenders."""
    debt = coalesce("amt_credit_sum_debt", lit(0)).alias("debt")
    loans_df = read_table(spark, data_dir, "bureau").select(
        BUREAU_LOAN_ID, APPLICANT_ID, debt
    )
    totals_df = roll_up(loans_df, [APPLICANT_ID], {"total_debt": F.sum("debt")})
    top_debtors_df = top_k(totals_df, [desc("total_debt"), APPLICANT_ID], debtors)
    return loans_df.join(broadcast(top_debtors_df), APPLICANT_ID).select(
        *loans_df.columns, "total_debt", POSITION
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates (roll rates) between loan statuses.

    Months with conflicting statuses are excluded, and transitions never span missing months. Each row is
    exploded to its two month boundaries, so one aggregation pairs adjacent months without a self-join or window.
    Statuses are encoded as integers so Spark can use hash aggregation; strings would force a sort aggregation.
    """
    balances_df = drop_null_keys(
        read_table(spark, data_dir, "bureau_balance"), ["months_balance", "status"]
    )
    status_codes_df = materialize(
        balances_df.select("status")
        .distinct()
        .withColumn("code", monotonically_increasing_id())
    )
    status_lookup = LookupTable.of(status_codes_df, ["status"])
    month = col("months_balance")
    null_code = lit(None).cast("bigint")
    boundaries = [
        {"month_end": month, "from_code": "code", "to_code": null_code},
        {"month_end": month - 1, "from_code": null_code, "to_code": "code"},
    ]
    exploded_df = status_lookup.join(
        balances_df.select(BUREAU_LOAN_ID, month, "status")
    ).select(BUREAU_LOAN_ID, records(boundaries))
    unique_code_aggs = {
        code_col: when(F.min(code_col) == F.max(code_col), F.min(code_col))
        for code_col in ("from_code", "to_code")
    }
    transitions_df = roll_up(
        roll_up(exploded_df, [BUREAU_LOAN_ID, "month_end"], unique_code_aggs),
        list(unique_code_aggs),
        {"moves": row_count()},
    )
    for prefix in ("from", "to"):
        transitions_df = (
            replace(status_lookup, keys=["code"])
            .join(transitions_df, [f"{prefix}_code"])
            .withColumnRenamed("status", f"{prefix}_status")
        )
    rate = col("moves") / F.sum("moves").over(Window.partitionBy("from_code"))
    return transitions_df.select(
        "from_status", "to_status", "moves", rate.alias("rate")
    )

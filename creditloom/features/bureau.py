"""Features from the credit bureau: loans with other lenders and their monthly statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, isnotnull, lit, rint

from creditloom.features.vocabulary import (
    BALANCE_PREFIXES,
    BUREAU_PREFIXES,
    share_features,
)
from creditloom.functions.aggregates import mean_gap, row_count, total
from creditloom.functions.scalars import not_below, ratio
from creditloom.operators.aggregates import numeric_means, roll_up, drop_null_keys
from creditloom.operators.columns import rename_columns
from creditloom.operators.encoding import Categories
from creditloom.operators.imputation import fill_constant
from creditloom.operators.joins import left_join
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID

BALANCE_PREFIX = "avg_buro_"

# In these bureau columns, a null means zero.
ZERO_IF_MISSING = ("amt_credit_sum", "amt_credit_sum_debt", "cnt_credit_prolong")


def _monthly_aggregates(balance: DataFrame) -> dict[str, Column]:
    return {
        **numeric_means(balance, exclude=[BUREAU_LOAN_ID]),
        "buro_count": count("months_balance"),
    }


def balance_features(
    balance: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Aggregate monthly balances per loan into numeric means, the number of months reported and status shares."""
    agg_exprs = _monthly_aggregates(balance)
    per_loan = share_features(
        balance, BUREAU_LOAN_ID, BALANCE_PREFIXES, categories, taken=agg_exprs
    ).roll_up(agg_exprs)
    return rename_columns(per_loan, prefix=BALANCE_PREFIX, keys=[BUREAU_LOAN_ID])


def long_balance_features(balance: DataFrame) -> DataFrame:
    """Return ``balance_features`` in long format, one row per loan and ``feature``, for any number of statuses."""
    agg_exprs = _monthly_aggregates(balance)
    long_df = share_features(
        balance, BUREAU_LOAN_ID, BALANCE_PREFIXES, None, taken=agg_exprs
    ).long_roll_up(agg_exprs)
    return long_df.withColumn("feature", concat(lit(BALANCE_PREFIX), "feature"))


def _portfolio_aggregates() -> dict[str, Column]:
    return {
        "loan_count": row_count(),
        "debt_credit_ratio": ratio(
            total("amt_credit_sum_debt"), total("amt_credit_sum")
        ),
        "credit_enddate_percentage": avg(not_below("days_credit_enddate")),
        "avg_creditdays_prolonged": total("cnt_credit_prolong") / row_count(),
        "days_diff": mean_gap("days_credit"),
    }


def portfolio_features(loans: DataFrame) -> DataFrame:
    """Compute the per-applicant features that need neither monthly statuses nor a vocabulary.

    These are the loan count, the debt-to-credit ratio, the share of loans not past their end date,
    the mean number of extensions per loan and the mean number of days between loans.
    """
    return roll_up(loans, [APPLICANT_ID], _portfolio_aggregates())


def bureau_features(
    loans: DataFrame, per_loan: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Aggregate bureau loans per applicant into portfolio features, numeric means and category shares.

    ``per_loan`` is the output of ``balance_features``. Its columns are averaged over the loans that
    have monthly rows, with each loan weighted equally regardless of its duration.
    """
    joined_df = left_join(
        fill_constant(loans, ZERO_IF_MISSING),
        per_loan,
        BUREAU_LOAN_ID,
        suffixes=("", "_bur_bal"),
    )
    agg_exprs = {
        **numeric_means(joined_df, exclude=[APPLICANT_ID, BUREAU_LOAN_ID]),
        **_portfolio_aggregates(),
    }
    return share_features(
        joined_df, APPLICANT_ID, BUREAU_PREFIXES, categories, taken=agg_exprs
    ).roll_up(agg_exprs)


def status_shares(loans: DataFrame, balance: DataFrame) -> DataFrame:
    """Return the status shares of ``bureau_features`` in long format, one row per applicant and observed status."""
    loan_window = Window.partitionBy(BUREAU_LOAN_ID)
    per_loan = (
        balance.groupBy(BUREAU_LOAN_ID, "status")
        .count()
        .select(
            BUREAU_LOAN_ID,
            "status",
            (col("count") / F.sum("count").over(loan_window)).alias("loan_share"),
        )
    )
    joined_df = per_loan.join(
        drop_null_keys(loans, [APPLICANT_ID]).select(BUREAU_LOAN_ID, APPLICANT_ID),
        BUREAU_LOAN_ID,
    )
    totals_df = joined_df.groupBy(APPLICANT_ID, "status").agg(
        F.sum("loan_share").alias("loan_shares")
    )
    # Each loan's shares sum to 1 when the null status is included, so their total equals the loan count.
    loan_count = rint(F.sum("loan_shares").over(Window.partitionBy(APPLICANT_ID)))
    feature_name = concat(lit(BALANCE_PREFIX + BALANCE_PREFIXES["status"]), "status")
    shares_df = totals_df.select(
        APPLICANT_ID,
        feature_name.alias("feature"),
        (col("loan_shares") / loan_count).alias("share"),
    )
    return shares_df.where(isnotnull("feature"))

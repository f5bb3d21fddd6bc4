"""Reports on instalment payments for this lender's loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features import instalments
from creditloom.functions.aggregates import row_count, total
from creditloom.operators.joins import attach_group_stats
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID
from creditloom.sources.tables import read_table


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "installments_payments")


def instalment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per applicant with count, mean, shortfall and timing features."""
    return instalments.instalment_features(_read_payments(spark, data_dir))


def instalment_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's payment shortfall (amount due minus amount paid)."""
    return instalment_features(spark, data_dir).select(
        APPLICANT_ID, "inst_diff_instalment_payment"
    )


def instalment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's total days paid early; late and missing payments reduce the total."""
    return instalment_features(spark, data_dir).select(
        APPLICANT_ID, "inst_diff_instalment_payment_date"
    )


def instalment_feature_backfill(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (0, -180, -360, -720)
) -> DataFrame:
    """Backfill each applicant's point-in-time amounts due and shortfall for backtesting without data leakage."""
    return instalments.shortfall_as_of(_read_payments(spark, data_dir), days)


def payments_with_applicant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the applicant's row count, total due, total paid and shortfall."""
    payment_cols = [
        PREV_LOAN_ID,
        APPLICANT_ID,
        "num_instalment_number",
        "amt_instalment",
        "amt_payment",
    ]
    payments_df = _read_payments(spark, data_dir).select(payment_cols)
    applicant_aggs = {
        "applicant_rows": row_count(),
        "amt_instalment_actual": total("amt_instalment"),
        "amt_payment_done": total("amt_payment"),
    }
    shortfall = col("amt_instalment_actual") - col("amt_payment_done")
    return attach_group_stats(payments_df, [APPLICANT_ID], applicant_aggs).withColumn(
        "shortfall", shortfall
    )

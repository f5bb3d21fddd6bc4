"""Incremental updates to stored bureau loans and portfolio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.updates import (
    merge_reports,
    refresh_portfolios,
    init_loan_table,
    init_portfolio_table,
)
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from creditloom.sources.tables import SourceTables
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.workspace import output_path


def bureau_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert bureau updates into the loan table, initialising it from the bureau table on the first run."""
    tables = SourceTables(spark, data_dir)
    loan_table = KeyedTable(
        spark, output_path(spark, out_dir, "bureau_loans"), [BUREAU_LOAN_ID]
    )
    if not loan_table.exists():
        init_loan_table(loan_table, tables["bureau"])
    merge_reports(loan_table, tables["bureau_updates"])
    return loan_table.read().drop("reported_at")


def bureau_feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute stored portfolio features only for applicants affected by the bureau updates."""
    tables = SourceTables(spark, data_dir)
    portfolio_table = KeyedTable(
        spark, output_path(spark, out_dir, "bureau_portfolios"), [APPLICANT_ID]
    )
    if not portfolio_table.exists():
        init_portfolio_table(portfolio_table, tables["bureau"])
    refresh_portfolios(portfolio_table, tables["bureau"], tables["bureau_updates"])
    return portfolio_table.read()

"""Incremental updates to loans and their features from new bureau reports.

Each report contains the full updated loan row. It may insert a new loan or reassign one to another applicant.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from creditloom.features.bureau import portfolio_features
from creditloom.functions.names import quoted
from creditloom.operators.columns import project
from creditloom.operators.joins import LookupTable
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.workspace import materialize


def _recency_sort_key() -> Column:
    """Return a sort key that orders reports by timestamp (nulls first), then by update id."""
    return struct("reported_at", "update_id")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per loan. Handles duplicate and late-arriving reports, and streaming input."""
    latest_report = max_by(struct(*map(quoted, reports.columns)), _recency_sort_key())
    return (
        reports.groupBy(BUREAU_LOAN_ID)
        .agg(latest_report.alias("report"))
        .select("report.*")
    )


def init_loan_table(table: KeyedTable, loans: DataFrame) -> None:
    """Initialize a loan table that ``merge_reports`` can update with any number of batches."""
    null_report_cols = {
        "reported_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    table.replace(loans.withColumns({**null_report_cols, "change_kind": lit("kept")}))


def merge_reports(table: KeyedTable, reports: DataFrame) -> None:
    """Upsert only the reports that are newer than the existing rows, so batches can arrive out of order.

    ``change_kind`` records each loan's status relative to the initial table: kept, updated or inserted.
    """
    existing = table.read()
    versions = existing.select(
        BUREAU_LOAN_ID,
        _recency_sort_key().alias("held_recency"),
        col("change_kind").alias("held_kind"),
    )
    incoming = latest_reports(reports).join(versions, BUREAU_LOAN_ID, "left")
    changes = incoming.where(
        isnull("held_kind") | (_recency_sort_key() > col("held_recency"))
    )
    change_kind = when(col("held_kind").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    table.upsert(
        project(changes.withColumn("change_kind", change_kind), existing.columns)
    )


def apply_reports(
    loans: DataFrame, reports: DataFrame, applicants: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the affected applicant ids and all of their loans after applying the reports.

    A report affects both the loan's previous and new applicant. If given, ``applicants`` filters both results.
    """
    updates = materialize(project(latest_reports(reports), loans.columns))
    holder_ids = (
        loans.join(updates, BUREAU_LOAN_ID, "left_semi")
        .select(APPLICANT_ID)
        .union(updates.select(APPLICANT_ID))
    )
    holder_ids = holder_ids.dropna().distinct()
    affected_ids = materialize(
        holder_ids
        if applicants is None
        else holder_ids.join(applicants, APPLICANT_ID, "left_semi")
    )
    filter_affected = partial(
        LookupTable.of(affected_ids, [APPLICANT_ID]).join, how="left_semi"
    )
    return affected_ids, filter_affected(loans).join(
        updates, BUREAU_LOAN_ID, "left_anti"
    ).unionByName(filter_affected(updates))


def init_portfolio_table(table: KeyedTable, loans: DataFrame) -> None:
    """Initialize the portfolio feature table that ``refresh_portfolios`` maintains."""
    table.replace(portfolio_features(loans).withColumn("refreshed", lit(False)))


def refresh_portfolios(table: KeyedTable, loans: DataFrame, reports: DataFrame) -> None:
    """Recompute features for affected applicants and delete applicants with no remaining loans.

    ``reports`` must contain every report since the ``loans`` snapshot, which makes the refresh idempotent.
    """
    affected_ids, affected_loans = apply_reports(loans, reports)
    features = affected_ids.join(
        portfolio_features(affected_loans), APPLICANT_ID, "left"
    ).withColumn("refreshed", lit(True))
    table.upsert(features, delete_where=isnull("loan_count"))

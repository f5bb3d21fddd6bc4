"""Profiling and data quality checks for source rows that the feature build would silently drop or double-count."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    map_from_arrays,
    try_divide,
    when,
    zeroifnull,
)

from creditloom.functions.names import alias_columns, quoted
from creditloom.operators.columns import columns_of_type, records, union_tagged
from creditloom.operators.encoding import count_categories
from creditloom.operators.integrity import check_referential_integrity, count_duplicates
from creditloom.operators.summaries import column_profile
from creditloom.session import run_together
from creditloom.sources.later import FIRST, LATER, LaterTables
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    BUREAU_LOAN_ID,
    PREV_LOAN_ID,
    SOURCE_TABLES,
)
from creditloom.sources.tables import SourceTables, ingest
from creditloom.storage.versioned import save_result
from creditloom.storage.workspace import output_path, create_local_df

PREVIEW_ROWS = 5

# Columns expected to uniquely identify a row in each history table.
NATURAL_KEYS = {
    "bureau_balance": (BUREAU_LOAN_ID, "months_balance"),
    "previous_application": (PREV_LOAN_ID,),
    "pos_cash_balance": (PREV_LOAN_ID, "months_balance"),
    "credit_card_balance": (PREV_LOAN_ID, "months_balance"),
    "installments_payments": (PREV_LOAN_ID, "num_instalment_number"),
}


def _profile_tables(tables: SourceTables, *metrics: str) -> DataFrame:
    profiles = {
        name: column_profile(df) for name, df in tables.several(SOURCE_TABLES).items()
    }
    return union_tagged(profiles, "table_name").select(
        "table_name", "column_name", *metrics
    )


def table_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each source table's shape, data types, missing counts and min/max values, and save a short preview."""
    tables = SourceTables(spark, data_dir)
    preview_dir = output_path(spark, out_dir, "previews")

    def save_preview(name: str) -> None:
        # take() stops at the first file, whereas writing a limit() would open every file.
        save_result(
            create_local_df(
                spark, tables[name].take(PREVIEW_ROWS), tables[name].schema
            ),
            name,
            preview_dir,
        )

    run_together(spark, [partial(save_preview, name) for name in SOURCE_TABLES])
    return _profile_tables(
        tables,
        "position",
        "data_type",
        "row_count",
        "column_count",
        "missing_count",
        "min_value",
        "max_value",
    )


def ingest_delivery(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Convert a delivery to typed Parquet tables and return per-column control totals to reconcile with the sender."""
    totals = _profile_tables(
        ingest(SourceTables(spark, data_dir), out_dir),
        "row_count",
        "missing_count",
        "total",
    )
    return totals.withColumnRenamed("missing_count", "null_count")


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned child rows and unreferenced parent rows for each foreign key relationship."""
    tables = SourceTables(spark, data_dir)
    internal_loan_tables = [
        "pos_cash_balance",
        "credit_card_balance",
        "installments_payments",
    ]
    relationships = {
        APPLICANT_ID: (tables.applications(), APPLICANT_HISTORY_TABLES),
        BUREAU_LOAN_ID: (tables["bureau"], ["bureau_balance"]),
        PREV_LOAN_ID: (tables["previous_application"], internal_loan_tables),
    }
    audits = [
        check_referential_integrity(
            parent, {name: tables[name] for name in children}, key
        )
        for key, (parent, children) in relationships.items()
    ]
    return reduce(DataFrame.union, audits)


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and keys with conflicting values in each history table."""
    tables = SourceTables(spark, data_dir)
    return union_tagged(
        {
            name: count_duplicates(tables[name], keys)
            for name, keys in NATURAL_KEYS.items()
        },
        "table_name",
    )


def _contents(df: DataFrame) -> DataFrame:
    """Return each column's non-null count (with a null ``category``) and each string column's category counts."""
    count_exprs = [
        {"column_name": lit(name), "row_count": F.count(quoted(name))}
        for name in df.columns
    ]
    non_null_counts = df.select(records(count_exprs)).withColumn(
        "category", lit(None).cast("string")
    )
    string_cols = columns_of_type(df, "text")
    return (
        non_null_counts.unionByName(count_categories(df, string_cols))
        if string_cols
        else non_null_counts
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and categories added, removed or kept between the two deliveries, with row counts."""
    deliveries = {
        FIRST: SourceTables(spark, data_dir),
        LATER: LaterTables(spark, data_dir),
    }
    tables_by_delivery = {
        delivery: source.several(SOURCE_TABLES)
        for delivery, source in deliveries.items()
    }
    profiles = {
        delivery: union_tagged(
            {name: _contents(df) for name, df in tables.items()}, "table_name"
        )
        for delivery, tables in tables_by_delivery.items()
    }
    row_counts = {
        delivery: F.sum(when(col("delivery") == delivery, col("row_count")))
        for delivery in deliveries
    }
    metrics = {
        "change": when(isnull(row_counts[FIRST]), "new")
        .when(isnull(row_counts[LATER]), "gone")
        .otherwise("kept")
    }
    metrics |= {
        f"{delivery}_rows": zeroifnull(count) for delivery, count in row_counts.items()
    }
    for delivery, tables in tables_by_delivery.items():
        table_sizes = map_from_arrays(
            lit(list(tables)),
            lit(run_together(spark, [df.count for df in tables.values()])),
        )
        metrics[f"{delivery}_share"] = try_divide(
            metrics[f"{delivery}_rows"], table_sizes[col("table_name")]
        )
    return (
        union_tagged(profiles, "delivery")
        .groupBy("table_name", "column_name", "category")
        .agg(*alias_columns(metrics))
    )

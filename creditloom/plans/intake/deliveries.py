"""Load, validate and export CSV data exchanged with the credit bureau."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.bureau import portfolio_features
from creditloom.sources.csv_files import read_csv, write_csv
from creditloom.sources.csv_lines import (
    count_validation_statuses,
    infer_column_types,
    load_lines,
)
from creditloom.sources.schemas import BUREAU_LOAN_ID, COLUMN_TYPES
from creditloom.sources.tables import read_table
from creditloom.storage.workspace import output_path

_BUREAU_COLUMN_TYPES = COLUMN_TYPES["bureau"]


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines, repartitioning if needed to use all cores: a few highly compressed files are costly to parse."""
    lines = read_table(spark, data_dir, "bureau_csv_lines")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "line_id")
        if 2 * lines.rdd.getNumPartitions() <= parallelism
        else lines
    )


def bureau_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse bureau loan CSV lines into typed rows, and quarantine invalid lines with their rejection reasons."""
    lines = _read_csv_lines(spark, data_dir)
    return load_lines(
        lines,
        _BUREAU_COLUMN_TYPES,
        BUREAU_LOAN_ID,
        output_path(spark, out_dir, "delivered_loans"),
    ).accepted


def bureau_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by validation status, to identify senders with data quality issues."""
    return count_validation_statuses(
        _read_csv_lines(spark, data_dir), _BUREAU_COLUMN_TYPES, BUREAU_LOAN_ID
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types, to detect drift from the agreed schema."""
    return infer_column_types(
        _read_csv_lines(spark, data_dir), len(_BUREAU_COLUMN_TYPES)
    )


def portfolio_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each applicant's bureau portfolio as CSV for non-Spark consumers, then read it back and return it."""
    portfolios = portfolio_features(read_table(spark, data_dir, "bureau"))
    export_dir = output_path(spark, out_dir, "portfolios")
    write_csv(portfolios, export_dir)
    return read_csv(spark, export_dir, dict(portfolios.dtypes))

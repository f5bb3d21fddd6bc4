"""Exploratory reports on applicant characteristics, default rates and train/test distribution shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, try_divide

from creditloom.features.application import age_in_years
from creditloom.functions.aggregates import row_count, total
from creditloom.functions.names import alias_columns
from creditloom.functions.scalars import integer_divide
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.columns import (
    columns_matching,
    columns_of_type,
    to_long,
    union_tagged,
)
from creditloom.operators.integrity import key_counts
from creditloom.operators.summaries import (
    approx_percentiles,
    category_frequency,
    compare_distributions,
    correlations,
    histogram,
    global_aggregate,
    top_groups,
)
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    EXTERNAL_SCORES,
    TARGET,
    TEST,
    TRAIN,
)
from creditloom.sources.tables import SourceTables, read_table

_MAIN_NUMERIC_COLS = (
    "amt_annuity",
    "amt_credit",
    "amt_goods_price",
    "amt_income_total",
    "days_birth",
    *EXTERNAL_SCORES,
)
_HISTORY_FLAGS = ("has_bureau", "has_previous", "has_pos", "has_card", "has_payments")
_TABLES_WITH_AMOUNTS = (
    "bureau",
    "previous_application",
    "credit_card_balance",
    "installments_payments",
)


def _read_train_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _rename_count_to_applicants(summary_df: DataFrame) -> DataFrame:
    return summary_df.withColumnRenamed("row_count", "applicants")


def _default_rate_aggregates(**extra_aggs: Column) -> list[Column]:
    default_count = count_if(col(TARGET) == 1)
    return alias_columns(
        {
            "applicants": row_count(),
            "defaults": default_count,
            **extra_aggs,
            "default_rate": default_count / row_count(),
        }
    )


def housing_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training applicants by housing type and flag the most frequent type."""
    return _rename_count_to_applicants(
        category_frequency(
            _read_train_applications(spark, data_dir), "name_housing_type"
        )
    )


def employer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training applicants by organization type to show the long tail of free-text entries."""
    return _rename_count_to_applicants(
        category_frequency(
            _read_train_applications(spark, data_dir), "organization_type"
        )
    )


def top_income_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two income types by mean income for each gender."""
    top_df = top_groups(
        _read_train_applications(spark, data_dir),
        "code_gender",
        "name_income_type",
        "amt_income_total",
        2,
    )
    return _rename_count_to_applicants(top_df).withColumnRenamed("mean", "mean_income")


def top_products_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by mean credit offered for each sales channel."""
    previous_df = read_table(spark, data_dir, "previous_application")
    top_df = top_groups(
        previous_df, "channel_type", "product_combination", "amt_credit", 3
    )
    return top_df.withColumnRenamed("mean", "mean_credit")


def application_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the main numeric application columns and the target."""
    return correlations(
        _read_train_applications(spark, data_dir), [*_MAIN_NUMERIC_COLS, TARGET]
    )


def previous_amount_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among previous application amounts to identify redundant columns."""
    previous_df = read_table(spark, data_dir, "previous_application")
    return correlations(previous_df, columns_matching(previous_df, "^amt_"))


def income_histogram_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an income histogram for each gender, with a bin width of 25,000."""
    histogram_df = histogram(
        _read_train_applications(spark, data_dir),
        "amt_income_total",
        25_000,
        by=["code_gender"],
    )
    return _rename_count_to_applicants(histogram_df).drop("is_peak")


def age_histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age histograms for defaulters and non-defaulters, with five-year bins."""
    ages_df = _read_train_applications(spark, data_dir).select(
        TARGET, age_in_years().alias("age")
    )
    return _rename_count_to_applicants(histogram(ages_df, "age", 5, by=[TARGET]))


def credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of bureau loan age, bureau loan amount and requested credit amount."""
    tables = SourceTables(spark, data_dir)
    histogram_specs = {
        "days_credit": (tables["bureau"], 100),
        "amt_credit_sum": (tables["bureau"], 100_000),
        "amt_credit": (tables["application_train"], 100_000),
    }
    value_dfs = {
        name: df.select(alias_columns({"value": name, "width": lit(width)}))
        for name, (df, width) in histogram_specs.items()
    }
    return histogram(
        union_tagged(value_dfs, "column_name"),
        "value",
        col("width"),
        by=["column_name"],
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 1st/99th percentiles of credit history amounts, with one scan per table."""
    tables = SourceTables(spark, data_dir)
    percentile_dfs = {
        name: approx_percentiles(
            tables[name], columns_matching(tables[name], "^amt_"), [1, 25, 50, 75, 99]
        )
        for name in _TABLES_WITH_AMOUNTS
    }
    return union_tagged(percentile_dfs, "table_name")


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and its lift over the overall rate for each category of every string column."""
    train_df = _read_train_applications(spark, data_dir)
    long_df = to_long(
        train_df, [TARGET], columns_of_type(train_df, "text"), value="category"
    )
    rates_df = long_df.groupBy("column_name", "category").agg(
        *_default_rate_aggregates()
    )
    return rates_df.withColumn(
        "lift", try_divide("default_rate", global_aggregate(train_df, avg(TARGET)))
    )


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each combination of history tables that applicants appear in."""
    tables = SourceTables(spark, data_dir)
    counts_df = key_counts(
        {
            flag: tables[name]
            for flag, name in zip(_HISTORY_FLAGS, APPLICANT_HISTORY_TABLES)
        },
        APPLICANT_ID,
    )
    flags = {flag: coalesce(flag, lit(0)) > 0 for flag in _HISTORY_FLAGS}
    labels_df = tables["application_train"].select(APPLICANT_ID, TARGET)
    return (
        labels_df.join(counts_df, APPLICANT_ID, "left")
        .groupBy(*alias_columns(flags))
        .agg(*_default_rate_aggregates())
    )


def default_rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by late-payment share, in 10% bands; band -1 means no dated payments."""
    tables = SourceTables(spark, data_dir)
    dated_payments_df = drop_null_keys(
        tables["installments_payments"], ["days_instalment", "days_entry_payment"]
    )
    late_count = count_if(col("days_entry_payment") > col("days_instalment"))
    late_band = integer_divide(late_count * 10 + row_count() - 1, row_count())
    payment_stats_df = roll_up(
        dated_payments_df,
        [APPLICANT_ID],
        {"payment_rows": row_count(), "late_band": late_band.cast("int")},
    )
    joined_df = (
        tables["application_train"]
        .select(APPLICANT_ID, TARGET)
        .join(payment_stats_df, APPLICANT_ID, "left")
    )
    return (
        joined_df.fillna(-1, ["late_band"])
        .groupBy("late_band")
        .agg(*_default_rate_aggregates(payment_rows=total("payment_rows")))
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column's missing values, mean and distribution between the train and test sets."""
    tables = SourceTables(spark, data_dir)
    numeric_cols = columns_of_type(
        tables["application_test"], "numeric", exclude=[APPLICANT_ID]
    )
    return compare_distributions(
        {TRAIN: tables["application_train"], TEST: tables["application_test"]},
        numeric_cols,
    )

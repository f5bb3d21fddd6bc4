"""Imputation of missing numeric values. Non-null values are left unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, lit

from creditloom.functions.names import quoted
from creditloom.operators.columns import rename_columns
from creditloom.operators.joins import LookupTable
from creditloom.operators.medians import group_median
from creditloom.storage.workspace import materialize


def _fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(quoted(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Fill nulls with a constant."""
    return _fill_nulls(df, dict.fromkeys(cols, value))


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean. All-null columns stay null."""
    return _fill_nulls(
        df, dict(zip(cols, df.agg(*[avg(quoted(name)) for name in cols]).first()))
    )


def fill_group_median(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact median of the row's group. All-null groups stay null."""
    medians_df = materialize(
        rename_columns(group_median(df, keys, cols), prefix="_median_", keys=keys)
    )
    fill_exprs = {
        name: coalesce(quoted(name), quoted(f"_median_{name}")) for name in cols
    }
    return (
        LookupTable.of(medians_df, keys)
        .join(df)
        .withColumns(fill_exprs)
        .drop(*[f"_median_{name}" for name in cols])
    )

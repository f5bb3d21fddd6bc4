"""Grouped aggregations that return one row per key. Rows with a null key are dropped."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, isnotnull

from creditloom.functions.aggregates import nonzero_count, percent_of, total
from creditloom.functions.names import quoted
from creditloom.operators.columns import columns_of_type


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs.values()).toDF(*keys, *aggs)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null. The filter is pushed down to the scan."""
    for key in keys:
        df = df.where(isnotnull(key))
    return df


def roll_up(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute any number of named aggregates per key in one shuffle."""
    return _aggregate(drop_null_keys(df, keys), keys, aggs)


def two_level_agg(
    df: DataFrame,
    parent_key: str,
    child_key: str,
    child_aggs: Mapping[str, Column],
    parent_aggs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate per child (e.g. a loan), then aggregate those results per parent (e.g. the borrower).

    The first shuffle partitions by both keys, which spreads a skewed parent key across all tasks.
    """
    return _aggregate(
        roll_up(df, [parent_key, child_key], child_aggs), [parent_key], parent_aggs
    )


def numeric_means(df: DataFrame, exclude: Collection[str]) -> dict[str, Column]:
    """Return a mean expression for each numeric column, keyed by column name."""
    return {name: avg(quoted(name)) for name in columns_of_type(df, "numeric", exclude)}


def mean_all_numeric(
    df: DataFrame, key: str, prefix: str = "", exclude: Collection[str] = ()
) -> DataFrame:
    """Compute the per-key mean of every numeric column in the schema."""
    means = numeric_means(df, {key, *exclude})
    return roll_up(df, [key], {prefix + name: mean for name, mean in means.items()})


def group_count(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count each column's non-null values per group."""
    return roll_up(df, keys, {name: count(quoted(name)) for name in cols})


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sum each column per group, returning 0 when all values are null."""
    return roll_up(df, keys, {name: total(name) for name in cols})


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Compute each column's mean per group, ignoring nulls."""
    return roll_up(df, keys, {name: avg(quoted(name)) for name in cols})


def group_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Compute each column's maximum per group, ignoring nulls."""
    return roll_up(df, keys, {name: F.max(quoted(name)) for name in cols})


def group_count_distinct(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Count each column's distinct non-null values per group. The count is exact at any cardinality."""
    return roll_up(df, keys, {name: count_distinct(quoted(name)) for name in cols})


def count_nonzero(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count each column's nonzero values per group. Nulls count as nonzero."""
    return roll_up(df, keys, {name: nonzero_count(name) for name in cols})


def percent_where(
    df: DataFrame, keys: Sequence[str], condition: Column, output_col: str
) -> DataFrame:
    """Compute the percentage of rows per group that satisfy ``condition``, treating null as false."""
    return roll_up(df, keys, {output_col: percent_of(condition)})


def combine_sums(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    formula: Callable[..., Column],
    output_col: str,
) -> DataFrame:
    """Apply ``formula`` to the per-group sums of ``cols``. Nulls are skipped independently in each column."""
    return roll_up(df, keys, {output_col: formula(*map(total, cols))})

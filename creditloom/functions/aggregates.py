"""Aggregate expressions with the null handling that the credit features rely on.

Each uses a fixed-size buffer, so Spark applies partial aggregation before the shuffle and sends only
one row per group and input partition, regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
)

from creditloom.functions.names import ColumnOrName, column


def row_count() -> Column:
    """Count all rows, including duplicates."""
    return count(lit(1))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(column(value)), lit(0))


def nonzero_count(value: ColumnOrName) -> Column:
    """Count nonzero or null values. Nulls count because an unreported month can't be assumed paid on time."""
    return count_if(~column(value).eqNullSafe(0))


def share_of(condition: Column) -> Column:
    """Return the fraction of rows (0 to 1) where the condition is true, treating null as false."""
    return count_if(condition) / row_count()


def percent_of(condition: Column) -> Column:
    """Return the percentage of rows (0 to 100) where the condition is true, treating null as false."""
    return count_if(condition) * 100 / row_count()


def mean_gap(value: ColumnOrName) -> Column:
    """Return the mean difference between consecutive sorted values. The first value and nulls count as a gap of 0.

    Consecutive gaps sum to the range, so no sort is needed.
    """
    value = column(value)
    return coalesce(F.max(value) - F.min(value), lit(0)) / row_count()


def approx_distinct_count(value: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null ids with a HyperLogLog sketch (16 KB max, 0.6% standard error)."""
    return hll_sketch_estimate(hll_sketch_agg(column(value), 15))

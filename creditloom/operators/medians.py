"""Exact medians of groups too large for one task.

Spark's ``median`` collects all distinct values of a group in one task. Clipping values to bounds
around the median leaves it unchanged, so quantile sketches first narrow each group's bounds until
few enough distinct values remain between them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    try_divide,
    when,
)

from creditloom.functions.names import alias_columns
from creditloom.functions.scalars import array_literal
from creditloom.operators.columns import to_long
from creditloom.operators.joins import LookupTable
from creditloom.storage.workspace import materialize

MAX_VALUES_PER_GROUP = 100_000

_GRID_STEPS = 1000
# The sketch's rank error is at most a quarter of a step, so two steps on either side is a safe margin.
_SKETCH_ACCURACY = 4 * _GRID_STEPS
_MARGIN_STEPS = 2
_SHRINK_PER_PASS = (2 * _MARGIN_STEPS + 3) / _GRID_STEPS

_LOW = "_low"
_HIGH = "_high"


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
    group_bound: int | None = None,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return ``median_value`` and ``extra_aggs`` per group, averaging the two middle values for even counts.

    Null keys form their own group. ``group_bound`` is a known upper bound on rows per group and defaults
    to the table's row count. Each narrowing pass is a scan that shuffles only sketches and reduces the
    candidate values about 140-fold, so three passes handle groups of hundreds of billions of rows.
    """
    bounded = df.withColumns({_LOW: lit(-math.inf), _HIGH: lit(math.inf)})
    candidate_count = df.count() if group_bound is None else group_bound
    while candidate_count > max_values:
        bounded = LookupTable.of(
            materialize(_narrow_median_bounds(bounded, keys, col(value_col))), keys
        ).join(df)
        candidate_count *= _SHRINK_PER_PASS
    clipped = when(isnotnull(value_col), least(greatest(value_col, _LOW), _HIGH))
    return bounded.groupBy(*keys).agg(
        *alias_columns({**(extra_aggs or {}), "median_value": median(clipped)})
    )


def _narrow_median_bounds(
    bounded: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    candidate = when((value > col(_LOW)) & (value < col(_HIGH)), value.cast("double"))
    grid = array_literal(
        [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)], "double"
    )
    sketches = bounded.groupBy(*keys, _LOW, _HIGH).agg(
        ((count(value) + 1) / 2 - count_if(value <= col(_LOW))).alias("middle_rank"),
        count(candidate).alias("inside"),
        percentile_approx(candidate, grid, _SKETCH_ACCURACY).alias("quantiles"),
    )
    low_step = (
        floor(try_divide(floor("middle_rank") - 1, "inside") * _GRID_STEPS)
        - _MARGIN_STEPS
    )
    high_step = (
        ceil(try_divide(ceil("middle_rank"), "inside") * _GRID_STEPS) + _MARGIN_STEPS
    )

    def get_quantile(step: Column) -> Column:
        return when(step.between(0, _GRID_STEPS), get("quantiles", step.cast("int")))

    # A step past the opposite end of the grid means the median equals the previous bound at that end.
    low = when(low_step > _GRID_STEPS, col(_HIGH)).otherwise(
        coalesce(get_quantile(low_step), _LOW)
    )
    high = when(high_step < 0, col(_LOW)).otherwise(
        coalesce(get_quantile(high_step), _HIGH)
    )
    return sketches.select(*keys, low.alias(_LOW), high.alias(_HIGH))


def group_median(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Return the exact median of each column per group. Null keys form their own group."""
    medians = exact_median(
        to_long(df, keys, cols), [*keys, "column_name"], "value", group_bound=df.count()
    )
    pivot_aggs = {
        name: F.max(when(col("column_name") == name, col("median_value")))
        for name in cols
    }
    return medians.groupBy(*keys).agg(*alias_columns(pivot_aggs))

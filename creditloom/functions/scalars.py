"""Row-level expressions. Missing values are represented as null, and none of these functions returns NaN."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    from_json,
    lit,
    nanvl,
    try_divide,
    when,
)

from creditloom.functions.names import ColumnOrName, column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, so that aggregates skip it and comparisons don't rank it highest."""
    return nanvl(column(value), lit(None))


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    on_zero: Literal["inf", "null"] = "inf",
) -> Column:
    """Divide two columns without raising on division by zero.

    By default x/0 is infinity with the sign of x, which distinguishes debt with zero credit from
    missing data; 0/0 is null. With ``on_zero="null"`` every division by zero is null.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")
    numerator = column(numerator)
    denominator = column(denominator)
    quotient = try_divide(numerator, denominator)
    if on_zero == "inf":
        quotient = when(denominator == 0, numerator * math.inf).otherwise(quotient)
    return nan_to_null(quotient)


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and truncate toward zero, without floating-point error."""
    return call_function("div", column(numerator), column(denominator))


def to_whole_units(
    value: ColumnOrName, unit_size: float = 1, absolute: bool = False
) -> Column:
    """Convert a value to whole units (for example, days to years), truncating toward zero."""
    units = (column(value) / unit_size).cast("bigint")
    return F.abs(units) if absolute else units


def not_below(value: ColumnOrName, threshold: float = 0) -> Column:
    """Return 1 if the value is at least ``threshold`` or is null, otherwise 0."""
    return when(column(value) < threshold, 0).otherwise(1)


def in_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Return 1 if the value is between ``low`` and ``high`` inclusive, or 0 if it is out of range or null."""
    return when(column(value).between(low, high), 1).otherwise(0)


def row_sum(values: Sequence[ColumnOrName], skip_nulls: bool) -> Column:
    """Sum across columns. The result is null if any input is null, unless ``skip_nulls`` is set."""
    zero = lit(0)
    terms = [
        coalesce(column(value), zero) if skip_nulls else column(value)
        for value in values
    ]
    return reduce(operator.add, terms, zero)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    non_null_count = row_sum(
        [column(value).isNotNull().cast("int") for value in values], skip_nulls=False
    )
    return try_divide(row_sum(values, skip_nulls=True), non_null_count)


def bin_start(value: ColumnOrName, width: int | Column) -> Column:
    """Round the value down to the nearest multiple of ``width``."""
    return floor(column(value) / width) * width


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that costs one JVM call and one plan node, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")

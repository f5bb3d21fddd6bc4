"""Operators to select, rename, derive, union and unpivot columns. None of them triggers a shuffle."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, named_struct
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.names import ColumnOrName, column, quoted
from creditloom.functions.scalars import in_range

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def columns_of_type(
    df: DataFrame, kind: Literal["numeric", "text"], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the numeric or string columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
        and field.name not in exclude
    ]


def columns_matching(
    df: DataFrame, pattern: str | None = None, between: tuple[str, str] | None = None
) -> list[str]:
    """Return the column names in the inclusive range ``between`` that contain a match for the regex ``pattern``."""
    names = df.columns
    if between:
        names = names[names.index(between[0]) : names.index(between[1]) + 1]
    return [name for name in names if pattern is None or re.search(pattern, name)]


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Keep or drop columns by their exact names."""
    return df.select(
        *[
            quoted(name)
            for name in (df.columns if keep is None else keep)
            if name not in drop
        ]
    )


def rename_columns(
    df: DataFrame,
    mapping: Mapping[str, str] | None = None,
    prefix: str = "",
    keys: Collection[str] = (),
) -> DataFrame:
    """Rename columns using ``mapping``, then add ``prefix`` to every non-key column."""
    mapping = mapping or {}
    return df.toDF(
        *[
            ("" if name in keys else prefix) + mapping.get(name, name)
            for name in df.columns
        ]
    )


def cast_to_string(df: DataFrame, cols: Collection[str]) -> DataFrame:
    """Cast columns to string. Needed because empty or all-digit CSV columns are read as numeric."""
    return (
        df.withColumns({name: column(name).cast("string") for name in cols})
        if cols
        else df
    )


def split_label(df: DataFrame, key: str, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split features from labels. Both keep the join key, since DataFrames have no row order to align on."""
    return df.drop(label_col), df.select(key, label_col)


def add_interactions(df: DataFrame, *steps: Mapping[str, Column]) -> DataFrame:
    """Add interaction columns with one projection per step. A step can reference columns from earlier steps."""
    return reduce(lambda acc, step: acc.withColumns(dict(step)), steps, df)


def add_range_flags(
    df: DataFrame, value: ColumnOrName, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Add a 0/1 indicator column for each range. Ranges are inclusive and may overlap."""
    return df.withColumns(
        {name: in_range(value, low, high) for name, (low, high) in ranges.items()}
    )


def union_tagged(
    dfs: Sequence[DataFrame] | Mapping[object, DataFrame], tag_col: str
) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``tag_col`` holds each source's mapping key or 1-based index."""
    tagged_dfs = dfs.items() if isinstance(dfs, Mapping) else enumerate(dfs, start=1)
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(tag).alias(tag_col), "*") for tag, df in tagged_dfs],
    )


def to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``cols`` to long format, so many columns can be processed in a single pass."""
    return df.unpivot(list(map(quoted, id_cols)), list(map(quoted, cols)), name, value)


def numeric_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Unpivot numeric columns of mixed types, casting ``value`` to double."""
    return to_long(df, id_cols, cols, name).withColumn(
        "value", col("value").cast("double")
    )


def features_to_long(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a data-dependent set of numeric columns to a fixed schema: the keys, ``feature`` and ``value``."""
    return numeric_to_long(
        df, keys, columns_of_type(df, "numeric", exclude=keys), "feature"
    )


def records(rows: Sequence[Mapping[str, ColumnOrName]]) -> Column:
    """Return a generator column for ``select`` that explodes each input row into ``rows``, which must share a schema."""
    structs = [
        named_struct(
            *[arg for name, value in row.items() for arg in (lit(name), column(value))]
        )
        for row in rows
    ]
    return inline(array(*structs))

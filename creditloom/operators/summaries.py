"""Descriptive summaries: frequencies, histograms, correlations, quantiles and column profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_if,
    covar_pop,
    desc,
    expr,
    get,
    isnan,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from creditloom.functions.aggregates import row_count
from creditloom.functions.names import alias_columns, quoted
from creditloom.functions.scalars import array_literal, bin_start
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.columns import (
    columns_of_type,
    numeric_to_long,
    project,
    records,
    union_tagged,
)
from creditloom.operators.ordering import scan_in_order
from creditloom.storage.workspace import create_local_df

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_PROFILE_SQL_TEMPLATE = """struct(
    count(1) AS row_count, count({0}) AS known_count, count_if(abs({0}) = double('inf')) AS infinite_count,
    min({0}) AS min_value, max({0}) AS max_value, sum({0}) AS total)"""

# Whole-stage codegen supports up to 100 aggregates at once, enough to profile this many columns.
_COLUMNS_PER_AGGREGATION = 19


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery for use in row-level expressions."""
    return df.agg(aggregate).scalar()


def category_frequency(df: DataFrame, col: str) -> DataFrame:
    """Return ``row_count`` and ``share`` per value, including null, and flag the most common non-null values."""
    counts = df.groupBy(col).agg(row_count().alias("row_count"))
    non_null_count = when(isnotnull(col), F.col("row_count"))
    return counts.withColumns(
        {
            "share": F.col("row_count") / global_aggregate(counts, F.sum("row_count")),
            "is_most_common": (
                non_null_count == global_aggregate(counts, F.max(non_null_count))
            ).eqNullSafe(True),
        }
    )


def top_groups(
    df: DataFrame, partition_col: str, by: str, value_col: str, k: int
) -> DataFrame:
    """Return the ``k`` values of ``by`` with the highest mean per ``partition_col``, breaking ties by name."""
    means = roll_up(
        drop_null_keys(df, [value_col]),
        [partition_col, by],
        {"row_count": row_count(), "mean": avg(value_col)},
    )
    position = row_number().over(
        Window.partitionBy(partition_col).orderBy(desc("mean"), by)
    )
    return means.select(
        partition_col, position.alias("position"), by, "row_count", "mean"
    ).where(F.col("position") <= k)


def histogram(
    df: DataFrame, col: str, width: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``share`` and ``is_peak`` for equal-width bins of each group's non-null values."""
    non_null_df = df.where(isnotnull(col))
    bins = non_null_df.groupBy(*by, bin_start(col, width).alias("bin_start")).agg(
        row_count().alias("row_count")
    )
    count = F.col("row_count")
    group_window = Window.partitionBy(*by)
    return bins.withColumns(
        {
            "share": count / F.sum(count).over(group_window),
            "is_peak": count == F.max(count).over(group_window),
        }
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair, using the rows where both are non-null.

    If either column is constant on those rows, the result is null rather than an error or NaN.
    """
    pairs = list(combinations(cols, 2))
    pair_structs = ", ".join(
        f"named_struct('x', double({quoted(a)}), 'y', double({quoted(b)}))"
        for a, b in pairs
    )
    values = df.selectExpr(f"posexplode(array({pair_structs})) AS (pair, cell)").select(
        "pair", "cell.*"
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    aggs = {
        "pair_count": row_count(),
        "correlation": when(both_vary & ~isnan(coefficient), coefficient),
    }
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        df.sparkSession, indexed_pairs, "pair int, column_a string, column_b string"
    )
    stats = roll_up(drop_null_keys(values, ["x", "y"]), ["pair"], aggs)
    return pairs_df.join(stats, "pair", "left").drop("pair").fillna(0, ["pair_count"])


def compare_distributions(
    tables: Mapping[str, DataFrame], cols: Sequence[str]
) -> DataFrame:
    """Compare numeric columns across two tables by missing share, mean and ``ks_distance``.

    The Kolmogorov-Smirnov distance is the maximum difference between the two empirical CDFs.
    All metrics are derived from a single count of rows per distinct value.
    """
    names = list(tables)
    combined = union_tagged(
        {name: project(table, cols) for name, table in tables.items()}, "_table"
    )
    count_aggs = {name: count_if(F.col("_table") == name) for name in names}
    counts = (
        numeric_to_long(combined, ["_table"], cols)
        .groupBy("column_name", "value")
        .agg(*alias_columns(count_aggs))
    )
    non_null_counts = {
        f"{name}_known": when(isnotnull("value"), F.col(name)).otherwise(0)
        for name in names
    }
    cumulative = scan_in_order(
        counts.withColumns(non_null_counts),
        ["column_name"],
        ["value"],
        sums=list(non_null_counts),
    )
    first_cdf, second_cdf = [
        try_divide(f"{name}_so_far", f"{name}_total") for name in non_null_counts
    ]
    aggs = {
        **{
            f"{name}_missing_share": try_divide(
                F.sum(name) - F.sum(f"{name}_known"), F.sum(name)
            )
            for name in names
        },
        **{
            f"{name}_mean": try_divide(
                F.sum(F.col("value") * F.col(name)), F.sum(f"{name}_known")
            )
            for name in names
        },
        "ks_distance": F.max(F.abs(first_cdf - second_cdf)),
    }
    columns_df = create_local_df(combined.sparkSession, zip(cols), "column_name string")
    return columns_df.join(
        roll_up(cumulative, ["column_name"], aggs), "column_name", "left"
    )


def approx_percentiles(
    df: DataFrame, cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute an ``estimate`` per column and ``percentile`` in one scan, with the exact non-null ``known_count``."""
    fractions = array_literal(
        [percentile / 100 for percentile in percentiles], "double"
    )
    sketches = [
        {
            "column_name": lit(name),
            "known_count": F.count(quoted(name)),
            "estimates": percentile_approx(
                quoted(name), fractions, SKETCH_ACCURACY
            ).cast("array<double>"),
        }
        for name in cols
    ]
    percentile_cols = posexplode(array_literal(percentiles, "int")).alias(
        "slot", "percentile"
    )
    exploded = df.select(records(sketches)).select("*", percentile_cols)
    return exploded.select(
        "column_name",
        "percentile",
        "known_count",
        get("estimates", "slot").alias("estimate"),
    )


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Profile each column: position, type, table shape, null and infinite counts, min, max and a control total.

    The control total sums the values of a numeric column or the lengths of any other column, so two
    copies of a table can be reconciled without a row-by-row comparison.
    """
    selected = project(df, cols)
    numeric_cols = set(columns_of_type(selected, "numeric"))
    metadata = [
        (index, name, dtype, name in numeric_cols)
        for index, (name, dtype) in enumerate(selected.dtypes)
    ]
    renamed = selected.toDF(*[f"_{index}" for index, *_ in metadata])
    value_exprs = [
        f"double(_{index})" if is_numeric else f"double(length(_{index}))"
        for index, *_, is_numeric in metadata
    ]
    if len(value_exprs) <= _COLUMNS_PER_AGGREGATION:
        profile_structs = ", ".join(map(_PROFILE_SQL_TEMPLATE.format, value_exprs))
        stats = renamed.selectExpr(
            f"posexplode(array({profile_structs})) AS (slot, profile)"
        )
    else:
        long_df = renamed.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (slot, size)"
        )
        stats = long_df.groupBy("slot").agg(
            expr(_PROFILE_SQL_TEMPLATE.format("size")).alias("profile")
        )

    columns_df = create_local_df(
        df.sparkSession,
        metadata,
        "slot int, column_name string, data_type string, is_numeric boolean",
    )
    return columns_df.join(
        stats.select("slot", "profile.*"), "slot", "left"
    ).selectExpr(
        "column_name",
        "slot + 1 AS position",
        "data_type",
        "coalesce(row_count, 0) AS row_count",
        f"{len(metadata)} AS column_count",
        "coalesce(row_count - known_count, 0) AS missing_count",
        "coalesce(infinite_count, 0) AS infinite_count",
        "if(is_numeric, min_value, NULL) AS min_value",
        "if(is_numeric, max_value, NULL) AS max_value",
        "coalesce(total, 0) AS total",
    )

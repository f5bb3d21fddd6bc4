"""Categorical encoding for string columns: one-hot indicators, category shares and label codes.

Strings are matched exactly. Fitting a vocabulary or label codes is a separate step, so the result
can be saved and applied to new data.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    count_if,
    create_map,
    equal_null,
    get,
    lit,
    posexplode,
)

from creditloom.functions.aggregates import row_count
from creditloom.functions.names import column, make_unique_names, quoted
from creditloom.functions.scalars import array_literal
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.columns import cast_to_string, columns_of_type, to_long
from creditloom.operators.joins import ColumnLookups, attach_group_stats
from creditloom.operators.ordering import POSITION, add_group_position

UNKNOWN_CODE = -1

# Up to this many categories, one conditional count per category is cheaper than unpivoting and grouping.
MAX_COUNTERS = 90

Categories = Mapping[str, Sequence[str]]


def count_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per ``column_name`` and non-null ``category`` in a single scan."""
    long_df = to_long(df, [], cols, value="category")
    return roll_up(long_df, ["column_name", "category"], {"row_count": row_count()})


def find_categories(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values in code-point order, to define output columns or array slots."""
    categories: dict[str, list[str]] = {name: [] for name in cols}
    for name, category, _ in sorted(count_categories(df, cols).collect()):
        categories[name].append(category)
    return categories


def indicator_names(
    categories: Categories,
    prefixes: Mapping[str, str] | None = None,
    taken: Iterable[str] = (),
) -> dict[str, tuple[str, str]]:
    """Map each indicator name to its source column and category.

    Each name is the column's prefix (``<column>_`` by default) followed by the category.
    """
    prefixes = prefixes or {}
    pairs = [
        (name, category) for name, values in categories.items() for category in values
    ]
    return dict(
        zip(
            make_unique_names(
                (prefixes.get(name, f"{name}_") + value for name, value in pairs), taken
            ),
            pairs,
        )
    )


def one_hot_all(
    df: DataFrame,
    categories: Categories | None = None,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """One-hot encode the columns in ``categories``, or all string columns by default. Nulls encode as all zeros."""
    if categories is None:
        categories = find_categories(df, columns_of_type(df, "text"))
    names = indicator_names(categories, prefixes, taken=df.columns)
    indicators = [
        equal_null(quoted(name), lit(category)).cast("int")
        for name, category in names.values()
    ]
    return df.select("*", *indicators).toDF(*df.columns, *names)


def one_hot(
    df: DataFrame,
    col: str,
    prefix: str = "",
    values: Sequence[str] | None = None,
    drop: bool = False,
) -> DataFrame:
    """One-hot encode a single column, naming each indicator ``<prefix><category>``."""
    encoded_df = one_hot_all(
        df,
        find_categories(df, [col]) if values is None else {col: values},
        {col: prefix},
    )
    return encoded_df.drop(col) if drop else encoded_df


def indicator_array(categories: Categories) -> Column:
    """Return all one-hot indicators as a single 0/1 array, ordered by column and then by category.

    Each column's segment is sliced from an array of zeros with a single 1, so the query plan doesn't grow
    with the number of categories.
    """
    segments = []
    for name, values in categories.items():
        zeros = [0] * len(values)
        position = coalesce(
            array_position(array_literal(values, "string"), column(name)).cast("int"),
            lit(0),
        )
        segments.append(
            F.slice(
                array_literal([*zeros, 1, *zeros], "int"),
                len(values) + 2 - position,
                len(values),
            )
        )
    return concat(*segments)


def indicator_name(prefixes: Mapping[str, str]) -> Column:
    """Build the indicator name from the ``column_name`` and ``category`` of a long-format row."""
    prefix_map = create_map(*[lit(item) for pair in prefixes.items() for item in pair])
    return concat(prefix_map[F.col("column_name")], "category")


def category_shares(
    df: DataFrame,
    key: str,
    prefixes: Mapping[str, str],
    max_counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Compute the ``share`` of each key's rows in each of its categories, with one row per key and ``feature``.

    ``prefixes`` maps the input columns to feature name prefixes. Null categories count toward the
    denominator. With up to ``max_counters`` categories, conditional counts aggregate each key to one row
    in a single shuffle. With more, the columns are unpivoted and counted in long format.
    """
    valid_df = drop_null_keys(df, [key])
    categories = (
        count_categories(valid_df, list(prefixes))
        .drop("row_count")
        .take(max_counters + 1)
    )
    if len(categories) <= max_counters:
        counts_df = _count_categories_wide(valid_df, key, prefixes, categories)
    else:
        counts_df = _count_categories_long(valid_df, key, prefixes)
    return counts_df.select(
        key, "feature", (F.col("count") / F.col("all_rows")).alias("share")
    )


def _count_categories_wide(
    df: DataFrame, key: str, prefixes: Mapping[str, str], categories: Sequence[Row]
) -> DataFrame:
    counters = array(
        *[
            count_if(equal_null(quoted(name), lit(category)))
            for name, category in categories
        ]
    )
    feature_names = array_literal(
        [prefixes[name] + category for name, category in categories], "string"
    )
    counts_df = df.groupBy(key).agg(
        row_count().alias("all_rows"), counters.cast("array<bigint>").alias("counters")
    )
    exploded_df = counts_df.select(
        key, "all_rows", posexplode("counters").alias("slot", "count")
    )
    return exploded_df.where(F.col("count") > 0).withColumn(
        "feature", get(feature_names, "slot")
    )


def _count_categories_long(
    df: DataFrame, key: str, prefixes: Mapping[str, str]
) -> DataFrame:
    counts_df = (
        to_long(df, [key], list(prefixes), value="category")
        .groupBy(key, "column_name", "category")
        .count()
    )
    with_totals_df = attach_group_stats(
        counts_df, [key, "column_name"], {"all_rows": F.sum("count")}
    )
    return drop_null_keys(with_totals_df, ["category"]).withColumn(
        "feature", indicator_name(prefixes)
    )


def fit_label_codes(
    train_df: DataFrame, cols: Sequence[str], order_by: str
) -> DataFrame:
    """Assign 0-based codes to each column's non-null values in order of first appearance, at any cardinality.

    ``order_by`` is a unique column that defines row order; ``first_id`` is its value where a category first appears.
    """
    if not cols:
        train_df = train_df.withColumn("_no_text", lit(None).cast("string"))
        cols = ["_no_text"]
    long_df = to_long(train_df, [order_by], cols, value="category")
    first_seen_df = roll_up(
        long_df, ["column_name", "category"], {"first_id": F.min(order_by)}
    )
    ranked_df = add_group_position(first_seen_df, ["column_name"], ["first_id"])
    return ranked_df.select(
        "column_name", "category", (F.col(POSITION) - 1).alias("code"), "first_id"
    )


class LabelEncoder:
    """Encodes strings using saved codes from ``fit_label_codes``. Nulls and unseen categories map to -1."""

    def __init__(self, codes_df: DataFrame):
        self._lookups = ColumnLookups(
            codes_df.drop("first_id").withColumnRenamed("code", "_code"), ["category"]
        )

    def columns_in(self, df: DataFrame) -> list[str]:
        """Return the columns that are strings now or were strings when the codes were fitted."""
        return [
            name
            for name, dtype in df.dtypes
            if dtype == "string" or name in self._lookups
        ]

    def encode(self, df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
        """Replace each column from ``columns_in`` with its label codes, skipping those in ``exclude``."""
        cols = [name for name in self.columns_in(df) if name not in exclude]
        encoded_df = string_df = cast_to_string(df, cols)
        for name in cols:
            join_keys = [quoted(name)]
            joined_df = self._lookups[name].join(
                encoded_df, join_keys, key_counts=string_df.groupBy(join_keys).count()
            )
            encoded_df = joined_df.withColumn(
                name, coalesce("_code", lit(UNKNOWN_CODE))
            ).drop("_code")
        return encoded_df

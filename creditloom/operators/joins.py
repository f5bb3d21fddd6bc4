"""Left joins that preserve every row, resolve column name collisions and handle key skew."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from creditloom.functions.aggregates import row_count, total
from creditloom.functions.names import (
    make_unique_names,
    fold_case,
    alias_columns,
    quoted,
)
from creditloom.operators.aggregates import drop_null_keys
from creditloom.operators.columns import columns_of_type
from creditloom.session import shuffle_tasks
from creditloom.storage.workspace import materialize, create_local_df

# Maximum estimated size of a broadcast lookup table, and the session setting that overrides it.
BROADCAST_THRESHOLD_BYTES = 32 << 20
BROADCAST_THRESHOLD_SETTING = "spark.creditloom.broadcastBytes"

# Maximum lookup size per task for a shuffle hash join, which avoids sorting the other side.
_HASH_TABLE_BYTES = 64 << 20

_KEY_HASH = "_key_hash"
_KEY_ROW_COUNT = "_key_rows"
_SALT_COUNT = "_salts"
_SALT = "_salt"


def _suffixed_column_names(
    left: list[str], right: list[str], suffixes: tuple[str, str]
) -> list[str]:
    """Return the column names of both sides, adding each side's suffix to names that collide."""
    collisions = set(map(fold_case, left)) & set(map(fold_case, right))
    pairs = [
        (name, suffix)
        for names, suffix in zip((left, right), suffixes)
        for name in names
    ]
    candidates = [
        name + suffix for name, suffix in pairs if fold_case(name) in collisions
    ]
    suffixed = iter(
        make_unique_names(
            candidates,
            taken=[name for name, _ in pairs if fold_case(name) not in collisions],
        )
    )
    return [
        next(suffixed) if fold_case(name) in collisions else name for name, _ in pairs
    ]


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, so neither side is broadcast through the driver.

    Spark estimates table size from compressed files and counts a vector of any length as a few bytes.
    Wide numeric rows that appear small enough to broadcast can be hundreds of times larger in memory.
    """
    return df.hint("merge")


def star_join(
    base: DataFrame,
    tables: Sequence[DataFrame],
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join ``tables`` to ``base`` in order, on a join key that is unique in each table.

    Colliding column names get the suffixes. All joins share one partitioning, and each table is
    packed into a single struct, so a join copies a few blocks of bytes instead of every field.
    """
    names: list[str] = []
    packed = []
    for index, table in enumerate([base, *tables]):
        value_cols = [name for name in table.columns if name != key]
        names = _suffixed_column_names(names, value_cols, suffixes)
        packed.append(
            table.select(key, struct(*map(quoted, value_cols)).alias(f"_table_{index}"))
        )
    joined = reduce(lambda left, right: left.join(right, key, "left"), packed)
    return joined.select(
        key, *[f"_table_{index}.*" for index in range(len(packed))]
    ).toDF(key, *names)


def left_join(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Left join a single table using ``star_join``."""
    return star_join(left, [right], on, suffixes)


def _estimated_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of numeric and string rows, with null-bit and hash-table overhead."""
    string_sizes = [
        coalesce(octet_length(quoted(name)), lit(0)) + 8
        for name in columns_of_type(df, "text")
    ]
    return total(reduce(operator.add, string_sizes, lit(8 * len(df.columns) + 24)))


def _broadcast_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_THRESHOLD_SETTING, str(BROADCAST_THRESHOLD_BYTES))
    )


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a materialized table's estimated size exceeds the broadcast threshold."""
    size_bytes = df.agg(_estimated_size_bytes(df)).first()[0]
    return (
        df
        if size_bytes <= _broadcast_threshold(df.sparkSession)
        else hint_sort_merge_join(df)
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with at most one row per key, whose estimated size determines the join strategy.

    Within the broadcast threshold it is broadcast, which avoids shuffling the other side.
    Above the threshold both sides are shuffled, and each hot key is salted across tasks in
    proportion to its share of the rows. Join keys are compared with null-safe equality.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Create a lookup and estimate its size. ``df`` should be materialized, since every join rereads it."""
        return cls(df, keys, df.agg(_estimated_size_bytes(df)).first()[0])

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.size <= _broadcast_threshold(self.table.sparkSession)

    def join(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        how: Literal["left", "left_semi", "left_anti"] = "left",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup to ``df``. Use ``on`` if the join keys have different names in ``df``.

        ``key_counts`` holds the key columns followed by each key's row count in ``df``. Pass it
        if already available to avoid an extra scan for hot keys.
        """
        on = list(on or self.keys)
        lookup_keys = [f"_lookup_{key}" for key in self.keys]
        lookup = self.table.withColumnsRenamed(dict(zip(self.keys, lookup_keys)))
        conditions = [
            equal_null(left_key, right_key)
            for left_key, right_key in zip(on, lookup_keys, strict=True)
        ]
        if self.is_broadcast:
            return df.join(broadcast(lookup), conditions, how).drop(*lookup_keys)

        hot_keys = _find_hot_keys(
            df.groupBy(*on).count() if key_counts is None else key_counts
        )
        # Salting by input partition ID spreads even identical rows and is stable across task retries.
        salted = _with_salt_counts(df, on, hot_keys).withColumn(
            _SALT, pmod(spark_partition_id(), F.col(_SALT_COUNT))
        )
        all_salts = explode(sequence(lit(0), F.col(_SALT_COUNT) - 1))
        replicated = (
            _with_salt_counts(lookup, lookup_keys, hot_keys)
            .withColumn("_lookup_salt", all_salts)
            .drop(_SALT_COUNT)
        )
        if self.size <= _HASH_TABLE_BYTES * shuffle_tasks(df.sparkSession):
            replicated = replicated.hint("shuffle_hash")
        joined = salted.drop(_SALT_COUNT).join(
            replicated, [*conditions, F.col(_SALT) == F.col("_lookup_salt")], how
        )
        return joined.drop(*lookup_keys, _SALT, "_lookup_salt")


class ColumnLookups:
    """One lookup per ``column_name``, backed by a materialized table. All sizes are estimated in one pass."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._stored = df
        self._keys = keys
        self._sizes = dict(
            df.groupBy("column_name")
            .agg(_estimated_size_bytes(df.drop("column_name")))
            .collect()
        )

    def __contains__(self, name: str) -> bool:
        return name in self._sizes

    def __getitem__(self, name: str) -> LookupTable:
        lookup_df = self._stored.where(F.col("column_name") == name).drop("column_name")
        return LookupTable(lookup_df, self._keys, self._sizes.get(name, 0))


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size hash of the keys. Equal integers of different widths have the same hash."""
    return xxhash64(*[F.col(key).cast("string") for key in keys])


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the hash and salt count of each key with more than a quarter of the average rows per task.

    There are at most four such keys per task, regardless of the data.
    """
    *keys, count_col = map(quoted, key_counts.columns)
    spark = key_counts.sparkSession
    rows_per_salt = key_counts.agg(F.sum(count_col)).scalar() / (
        4 * shuffle_tasks(spark)
    )
    salt_count = ceil(F.col(count_col) / rows_per_salt)
    hot_keys = key_counts.select(_key_hash(keys), salt_count.alias(_SALT_COUNT)).where(
        F.col(_SALT_COUNT) > 1
    )
    return create_local_df(
        spark,
        dict(hot_keys.collect()).items(),
        f"{_KEY_HASH} bigint, {_SALT_COUNT} int",
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = df.join(broadcast(hot_keys), _key_hash(keys) == F.col(_KEY_HASH), "left")
    return joined.drop(_KEY_HASH).withColumn(_SALT_COUNT, coalesce(_SALT_COUNT, lit(1)))


def attach_group_stats(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row. Rows with a null key get nulls.

    Aggregates first and joins back, because a window over the keys would put a skewed group in one task.
    """
    stats = materialize(
        df.groupBy(*keys).agg(*alias_columns({**aggs, _KEY_ROW_COUNT: row_count()}))
    )
    lookup = LookupTable.of(drop_null_keys(stats, keys).drop(_KEY_ROW_COUNT), keys)
    return lookup.join(df, key_counts=stats.select(*keys, _KEY_ROW_COUNT))


def attach_group_count(df: DataFrame, key: str, col: str, output_col: str) -> DataFrame:
    """Add the group's count of non-null ``col`` values to every row."""
    return attach_group_stats(df, [key], {output_col: count(col)})


def semi_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``left`` whose non-null key occurs in ``right``, without duplicating them."""
    keys = materialize(right.select(on).dropna().distinct())
    return LookupTable.of(keys, [on]).join(left, how="left_semi")

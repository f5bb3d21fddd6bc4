"""Key checks: referential integrity between tables and duplicates within a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from creditloom.functions.aggregates import row_count, total
from creditloom.functions.names import quoted
from creditloom.operators.columns import records, union_tagged


def key_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key value, including null, with its row count in each table.

    A union of the keys needs one pre-aggregated shuffle, whereas a join would need one per table.
    """
    all_keys = union_tagged([table.select(key) for table in tables.values()], "_table")
    counts = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables, start=1)
    ]
    return all_keys.groupBy(key).agg(*counts)


def check_referential_integrity(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count total rows, null-key rows, orphan rows and keys, and childless parents for each child table."""
    counts = key_counts({**children, "_parent": parent}, key)
    is_null_key = isnull(key)
    has_parent = col("_parent") > 0
    is_orphan = ~is_null_key & ~has_parent

    def build_metrics(name: str) -> dict[str, Column]:
        child_count = col(name)
        return {
            "table_name": lit(name),
            "column_name": lit(key),
            "row_count": total(child_count),
            "null_rows": total(when(is_null_key, child_count)),
            "orphan_rows": total(when(is_orphan, child_count)),
            "orphan_keys": count_if(is_orphan & (child_count > 0)),
            "childless_parents": count_if(
                ~is_null_key & has_parent & (child_count == 0)
            ),
        }

    return counts.select(records([build_metrics(name) for name in children]))


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting total rows, distinct rows, distinct keys and keys with conflicting rows."""
    distinct_rows = df.groupBy(*map(quoted, df.columns)).agg(
        row_count().alias("_copies")
    )
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("_copies"), row_count().alias("_variants")
    )
    return per_key.agg(
        total("_copies").alias("row_count"),
        total("_variants").alias("distinct_rows"),
        row_count().alias("distinct_keys"),
        count_if(col("_variants") > 1).alias("conflicting_keys"),
    )

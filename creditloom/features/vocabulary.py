"""Category vocabulary for the history tables. Each category becomes a share feature."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from creditloom.operators.columns import columns_of_type, union_tagged
from creditloom.operators.encoding import (
    Categories,
    count_categories,
    find_categories,
    indicator_name,
)
from creditloom.operators.ordering import POSITION, add_group_position
from creditloom.operators.shares import CategoryShareFeatures
from creditloom.sources.schemas import APPLICANT_ID, SPLIT, TARGET
from creditloom.sources.tables import SourceTables

Vocabulary = Mapping[str, Categories]

# Indicator name prefixes for each table, keyed by source column.
BALANCE_PREFIXES = {"status": "buro_bal_status_"}
BUREAU_PREFIXES = {
    "credit_active": "ca__",
    "credit_currency": "cu__",
    "credit_type": "ty__",
}
POS_CASH_PREFIXES = {"name_contract_status": ""}
CARD_PREFIXES = {"name_contract_status": "cc_bal_status__"}

CATEGORY_TABLES = (
    "bureau_balance",
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
)

_CATEGORY_KEY_COLUMNS = ["table_name", "column_name", "category"]


def previous_prefixes(previous_applications: DataFrame) -> dict[str, str]:
    """Map each string column of the previous applications to its indicator prefix, ``<column>_``."""
    return {name: f"{name}_" for name in columns_of_type(previous_applications, "text")}


def learn_vocabulary(tables: SourceTables) -> DataFrame:
    """Return one row per ``table_name``, ``column_name`` and ``category``, with its ``indicator`` and ``row_count``."""
    history_tables = tables.several(CATEGORY_TABLES)
    application_prefixes = previous_prefixes(history_tables["previous_application"])
    table_prefixes = (
        BALANCE_PREFIXES,
        BUREAU_PREFIXES,
        application_prefixes,
        POS_CASH_PREFIXES,
        CARD_PREFIXES,
    )
    counts_by_table = {
        name: count_categories(history_tables[name], list(prefixes)).withColumn(
            "indicator", indicator_name(prefixes)
        )
        for name, prefixes in zip(CATEGORY_TABLES, table_prefixes, strict=True)
    }
    return union_tagged(counts_by_table, "table_name")


def index_categories(vocabulary: DataFrame) -> DataFrame:
    """Add each category's zero-based ``position`` within its column, in code-point order."""
    ranked = add_group_position(vocabulary, ["table_name", "column_name"], ["category"])
    position = (col(POSITION) - 1).cast("int").alias(POSITION)
    return ranked.select(
        "table_name", "column_name", "category", position, "indicator", "row_count"
    )


def extend_vocabulary(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append unseen categories to the existing vocabulary under the next ``generation`` number."""
    existing = _with_generations(existing)
    generation = 1 + (existing.agg(F.max("generation")).first()[0] or 0)
    return existing.union(
        incoming.join(existing, _CATEGORY_KEY_COLUMNS, "left_anti").select(
            lit(generation), *_CATEGORY_KEY_COLUMNS, "indicator"
        )
    )


def _with_generations(vocabulary: DataFrame) -> DataFrame:
    generation = (
        "generation"
        if "generation" in vocabulary.columns
        else lit(0).alias("generation")
    )
    return vocabulary.select(generation, *_CATEGORY_KEY_COLUMNS, "indicator")


def collect_vocabulary(vocabulary: DataFrame) -> Vocabulary:
    """Collect the categories to the driver, grouped by table and column. Each is a feature matrix column.

    Earlier generations come first, so their feature names stay stable when later data introduces a
    category that differs from an existing one only in case.
    """
    categories_by_table: dict[str, dict[str, list[str]]] = {
        name: {} for name in CATEGORY_TABLES
    }
    for _, table, name, category, _ in sorted(_with_generations(vocabulary).collect()):
        categories_by_table[table].setdefault(name, []).append(category)
    return categories_by_table


def share_features(
    df: DataFrame,
    key: str,
    prefixes: Mapping[str, str],
    categories: Categories | None,
    taken: Iterable[str],
) -> CategoryShareFeatures:
    """Build a table's category share features, avoiding name collisions with ``taken`` and reserved matrix columns.

    If ``categories`` is None, they are inferred from ``df``; an empty mapping produces no features.
    Columns missing from ``df`` are skipped.
    """
    if categories is None:
        categories = find_categories(df, list(prefixes))
    available_categories = {
        name: values for name, values in categories.items() if name in df.columns
    }
    return CategoryShareFeatures(
        df, key, available_categories, prefixes, [APPLICANT_ID, SPLIT, TARGET, *taken]
    )

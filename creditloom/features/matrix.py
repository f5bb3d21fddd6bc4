"""The feature matrix: one wide numeric row per application, with or without history.

Each feature stores its source table and original name in its column metadata. This lineage
survives both the ``_x`` and ``_y`` suffixes added on name collisions and a Parquet round trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from creditloom.features.application import card_income_features
from creditloom.functions.names import make_unique_names
from creditloom.operators.columns import project, rename_columns
from creditloom.operators.joins import hint_sort_merge_join, star_join
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    SPLIT,
    TARGET,
)

APPLICATION = "application"

_KEYS = (APPLICANT_ID, SPLIT)


def _origin(source: str, name: str) -> dict[str, str]:
    return {} if name in _KEYS else {"source": source, "feature": name}


def _with_lineage_metadata(df: DataFrame, source: str) -> DataFrame:
    fields = [
        StructField(field.name, field.dataType, True, _origin(source, field.name))
        for field in df.schema
    ]
    return df.to(StructType(fields))


def assemble_matrix(
    applications: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Join preprocessed applications with the per-applicant features of the five history tables.

    An applicant missing from a history table gets nulls for all of its features, including counts.
    """
    feature_dfs = [
        hint_sort_merge_join(_with_lineage_metadata(histories[source], source))
        for source in APPLICANT_HISTORY_TABLES
    ]
    return _with_card_ratios(
        star_join(
            _with_lineage_metadata(applications, APPLICATION), feature_dfs, APPLICANT_ID
        )
    )


def assemble_matrix_with_layout(
    layout: DataFrame, applications: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Assemble the matrix with the column names of an earlier one, tolerating added or removed source columns.

    Features are matched by lineage metadata. Missing features are null, and new ones get unique names.
    """
    used_names = [*layout.columns, SPLIT, TARGET]
    feature_dfs = []
    for source, df in {APPLICATION: applications, **histories}.items():
        known_features = get_features_by_source(layout, source)
        new_cols = [
            name
            for name in df.columns
            if name not in known_features and name not in _KEYS
        ]
        rename_map = known_features | dict(
            zip(new_cols, make_unique_names(new_cols, used_names))
        )
        used_names += [rename_map[name] for name in new_cols]
        feature_dfs.append(
            rename_columns(_with_lineage_metadata(df, source), rename_map)
        )
    matrix = _with_card_ratios(
        star_join(
            feature_dfs[0],
            [hint_sort_merge_join(df) for df in feature_dfs[1:]],
            APPLICANT_ID,
        )
    )
    present_cols = set(matrix.columns).union(_KEYS)
    missing_fields = (
        field for field in layout.schema if field.name not in present_cols
    )
    return matrix.select(
        "*",
        *[
            lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
            for field in missing_fields
        ],
    )


def _with_card_ratios(joined_df: DataFrame) -> DataFrame:
    ratios = [
        expr.alias(name, metadata=_origin("credit_card_balance", name))
        for name, expr in card_income_features().items()
    ]
    return joined_df.select("*", *ratios)


def feature_names(matrix: DataFrame) -> list[str]:
    """Return the model input columns, excluding the applicant id, split and target."""
    return [
        name for name in matrix.columns if name not in (APPLICANT_ID, SPLIT, TARGET)
    ]


def get_features_by_source(matrix: DataFrame, source: str) -> dict[str, str]:
    """Map original feature names to matrix column names for one source (the application or a history table)."""
    return {
        field.metadata["feature"]: field.name
        for field in matrix.schema
        if field.metadata.get("source") == source
    }


def replace_history_features(
    matrix: DataFrame, source: str, features_df: DataFrame
) -> DataFrame:
    """Replace one history table's features with updated values, preserving the matrix's column names and order."""
    rename_map = get_features_by_source(matrix, source)
    renamed_df = hint_sort_merge_join(
        rename_columns(
            _with_lineage_metadata(
                project(features_df, [APPLICANT_ID, *rename_map]), source
            ),
            rename_map,
        )
    )
    return project(
        project(matrix, drop=set(rename_map.values())).join(
            renamed_df, APPLICANT_ID, "left"
        ),
        matrix.columns,
    )

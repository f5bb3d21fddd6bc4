"""Assemble model input: one vector of finite feature values per row, plus the feature names."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from creditloom.features.matrix import feature_names
from creditloom.operators.columns import project
from creditloom.operators.folds import FOLD, assign_folds
from creditloom.operators.joins import hint_sort_merge_join
from creditloom.session import WIDE_ROW_SETTINGS, default_settings
from creditloom.sources.schemas import APPLICANT_ID, TARGET
from creditloom.storage.workspace import get_shared_folder

FEATURES = "features"
LABEL = "label"

# MLlib rejects missing and infinite values. Trees depend only on ordering, so infinities are clipped to a
# finite range, and missing values get a sentinel below that range, which a single split can isolate.
MAX_FEATURE_VALUE = 1e29
MISSING_VALUE = -1e30

# Every partition shuffles a set of histograms for each level of each tree, so small partitions cost more than they save.
# Use up to _SMALL_PARTITIONS of the minimum size, then grow them to the maximum size before adding more.
_MIN_PARTITION_ROWS = 12_000
_SMALL_PARTITIONS = 32
_MAX_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class Examples:
    """A DataFrame with a ``features`` vector column, and the feature names in vector order."""

    rows: DataFrame
    features: tuple[str, ...]

    def where(self, condition: Column) -> Examples:
        """Return the examples that satisfy ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_vector(self, features: Sequence[str], output_col: str) -> DataFrame:
        """Add a vector column containing ``features`` in the given order."""
        if tuple(features) == self.features:
            return self.rows.withColumn(output_col, F.col(FEATURES))
        indices = [self.features.index(name) for name in features]
        return VectorSlicer(
            inputCol=FEATURES, outputCol=output_col, indices=indices
        ).transform(self.rows)


@dataclass(frozen=True)
class TrainingSet(Examples):
    """Examples that also have ``label`` and ``fold`` columns."""

    def outside(self, fold: int) -> TrainingSet:
        """Return the training split for ``fold``: the rows in all other folds."""
        return self.where(F.col(FOLD) != fold)


def _fill_and_clip_sql(col: str) -> str:
    return f"if({col} IS NULL, {MISSING_VALUE}D, least(greatest(double({col}), -{MAX_FEATURE_VALUE}D), {MAX_FEATURE_VALUE}D))"


def assemble_feature_vectors(
    matrix: DataFrame,
    features: Sequence[str] | None = None,
    keep: Sequence[str] = (APPLICANT_ID,),
    unused: Collection[str] = (),
) -> Examples:
    """Assemble the named feature columns of ``matrix`` into a vector. No rows are dropped.

    Features in ``unused`` keep their vector positions but are set to 0, so Spark can prune their columns.
    """
    features = tuple(feature_names(matrix) if features is None else features)
    aliases = [f"_{index}" for index in range(len(features))]
    values_sql = ", ".join(
        "0D" if name in unused else _fill_and_clip_sql(alias)
        for name, alias in zip(features, aliases)
    )
    aliased = project(matrix, [*keep, *features]).toDF(*keep, *aliases)
    return Examples(
        aliased.select(
            *keep, array_to_vector(expr(f"array({values_sql})")).alias(FEATURES)
        ),
        features,
    )


def build_training_set(matrix: DataFrame, labels: DataFrame) -> TrainingSet:
    """Join features, labels and folds, and checkpoint the result for repeated passes during training.

    Partitioning and row order depend only on the key and the row count, so the trees' row sampling is
    independent of the file layout and the cluster.
    """
    n_rows = labels.count()
    if n_rows < 2:
        raise ValueError("Cross-validation needs at least two labelled applicants")
    get_shared_folder(matrix.sparkSession)
    min_partitions = min(math.ceil(n_rows / _MIN_PARTITION_ROWS), _SMALL_PARTITIONS)
    n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))

    examples = assemble_feature_vectors(matrix)
    vectors = hint_sort_merge_join(
        examples.rows.repartition(n_partitions, APPLICANT_ID)
    )
    labels_with_folds = assign_folds(
        labels.select(APPLICANT_ID, TARGET), APPLICANT_ID
    ).repartition(n_partitions, APPLICANT_ID)
    # Spark skips the final repartition unless it chose a different partitioning for the join.
    joined = vectors.join(
        labels_with_folds.withColumnRenamed(TARGET, LABEL), APPLICANT_ID
    ).repartition(n_partitions, APPLICANT_ID)
    with default_settings(matrix.sparkSession, WIDE_ROW_SETTINGS):
        return TrainingSet(
            joined.sortWithinPartitions(APPLICANT_ID).checkpoint(), examples.features
        )

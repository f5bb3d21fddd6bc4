"""A fitted tree ensemble that supports staged prediction at any boosting round.

MLlib only predicts with the full ensemble, but it exposes each row's leaf index in every tree. The
prediction after n rounds is the sum of the leaf values from the first n trees.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    get,
    lit,
    posexplode,
    zip_with,
)

from creditloom.functions.scalars import array_literal, row_sum
from creditloom.model.examples import FEATURES, LABEL, Examples, TrainingSet
from creditloom.model.settings import BoostingSettings
from creditloom.storage.workspace import scratch_path

LEAVES = "leaves"

# Spark uses codegen for an inlined sum but interprets higher-order array functions. Above this many trees, the
# inlined sum would exceed the JVM's method size limit for compilation.
_MAX_INLINED_TREES = 32

_FEATURE_VECTOR_COL = "_vector"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


class Tree(NamedTuple):
    """A tree's leaf values in log-odds and its splits as (node ID, feature index, threshold) tuples."""

    leaf_values: list[float]
    splits: list[tuple[int, int, float]]


def _read_trees(spark: SparkSession, path: str, weights: Sequence[float]) -> list[Tree]:
    """Read the trees of a saved MLlib model.

    Nodes are saved in pre-order, which matches MLlib's leaf indexing. MLlib's margin is half the log-odds.
    """
    nodes_df = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*", "nodeData.split.*")
    )
    nodes = sorted(
        nodes_df.drop("split").collect(), key=lambda node: (node.treeID, node.id)
    )
    trees = []
    for weight, (_, tree_nodes) in zip(
        weights, groupby(nodes, lambda node: node.treeID), strict=True
    ):
        trees.append(Tree([], []))
        for node in tree_nodes:
            if node.leftChild < 0:
                trees[-1].leaf_values.append(2 * weight * node.prediction)
            else:
                trees[-1].splits.append(
                    (node.id, node.featureIndex, *node.leftCategoriesOrThreshold)
                )
    return trees


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class TreeEnsemble:
    """Gradient-boosted trees and the names of the features they were trained on."""

    model: GBTClassificationModel
    features: tuple[str, ...]
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        features: tuple[str, ...],
        settings: BoostingSettings,
        num_rounds: int,
        base_rate: float,
    ) -> TreeEnsemble:
        """Fit ``num_rounds`` trees on all examples. ``base_rate`` is the fraction of positive labels."""
        estimator = settings.classifier(num_rounds, base_rate)
        estimator.setParams(
            featuresCol=_FEATURE_VECTOR_COL, labelCol=LABEL, leafCol=LEAVES
        )
        model = estimator.fit(examples.with_vector(features, _FEATURE_VECTOR_COL))
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_unused")
        spark = examples.rows.sparkSession
        model.save(path := scratch_path(spark))
        return cls(model, features, _read_trees(spark, path, model.treeWeights))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> TreeEnsemble:
        """Load an ensemble written by ``model.save``."""
        model = GBTClassificationModel.load(path)
        return cls(model, tuple(features), _read_trees(spark, path, model.treeWeights))

    def rounds_shared_with(self, other: TreeEnsemble) -> int:
        """Count the leading trees that have identical splits in both ensembles."""
        return sum(
            takewhile(
                bool,
                (
                    left.splits == right.splits
                    for left, right in zip(self.trees, other.trees)
                ),
            )
        )

    def split_counts(self, num_rounds: int) -> dict[str, int]:
        """Count the splits on each feature in the first ``num_rounds`` trees. Unused features get 0."""
        counts = Counter(
            feature_idx
            for tree in self.trees[:num_rounds]
            for _, feature_idx, _ in tree.splits
        )
        return {
            name: counts[feature_idx] for feature_idx, name in enumerate(self.features)
        }

    def with_leaves(self, examples: Examples) -> DataFrame:
        """Add ``leaves``, each row's leaf index per tree. This is a no-op for examples from ``routed``."""
        if LEAVES in examples.rows.columns:
            return examples.rows
        leaves_type = (
            "array<tinyint>"
            if all(len(tree.leaf_values) <= 128 for tree in self.trees)
            else "array<int>"
        )
        leaves_df = self.model.transform(
            examples.with_vector(self.features, _FEATURE_VECTOR_COL)
        )
        return leaves_df.select(
            *examples.rows.columns,
            vector_to_array(col(LEAVES)).cast(leaves_type).alias(LEAVES),
        )

    @contextmanager
    def routed(self, examples: TrainingSet) -> Iterator[TrainingSet]:
        """Yield the examples with features replaced by cached leaf indices, for repeated scoring by this ensemble."""
        leaves_df = self.with_leaves(examples).drop(FEATURES).persist()
        try:
            leaves_df.count()
            yield replace(examples, rows=leaves_df)
        finally:
            leaves_df.unpersist()

    def _gain(self, examples: Examples, start: int, end: int) -> Column:
        """Return the log-odds contribution of ``trees[start:end]`` for each row of ``with_leaves``.

        Leaf indices that aren't precomputed are referenced only once, so Spark computes them only for rows that need them.
        """
        trees = self.trees[start:end]
        if LEAVES in examples.rows.columns and len(self.trees) <= _MAX_INLINED_TREES:
            values = enumerate(
                (array_literal(tree.leaf_values, "double") for tree in trees),
                start=start,
            )
            return row_sum(
                [
                    get(leaf_values, get(LEAVES, tree_idx))
                    for tree_idx, leaf_values in values
                ],
                skip_nulls=False,
            )
        values = array_literal([tree.leaf_values for tree in trees], "array<double>")
        return _array_sum(
            zip_with(
                values,
                F.slice(LEAVES, start + 1, end - start),
                lambda tree, leaf: get(tree, leaf),
            )
        )

    def log_odds_by_round(self, examples: Examples, rounds: Sequence[int]) -> DataFrame:
        """Return each example's ``label`` and ``log_odds`` per ``round_no``. Expects a short, ascending ``rounds`` list."""
        gains = array(
            *[self._gain(examples, *interval) for interval in pairwise([0, *rounds])]
        )
        gains_df = self.with_leaves(examples).select(LABEL, gains.alias("gains"))
        exploded_df = gains_df.select(
            "*", posexplode(array_literal(rounds, "int")).alias("stretch", "round_no")
        )
        return exploded_df.select(
            LABEL,
            "round_no",
            _array_sum(F.slice("gains", 1, col("stretch") + 1)).alias("log_odds"),
        )

    def with_probability(
        self, examples: Examples, num_rounds: int, output_col: str, offset: float = 0.0
    ) -> DataFrame:
        """Add the positive-class probability from the first ``num_rounds`` trees, shifting the log-odds by ``offset``."""
        probability = 1 / (1 + exp(-offset - self._gain(examples, 0, num_rounds)))
        return (
            self.with_leaves(examples).withColumn(output_col, probability).drop(LEAVES)
        )

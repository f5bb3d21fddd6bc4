"""Gradient boosting hyperparameters and their mapping to MLlib parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier

from creditloom.operators.folds import FOLD_SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Tree hyperparameters and early stopping settings for one model.

    There are no regularization or split gain settings, because MLlib's trees have no L1 or L2 penalty
    and measure split gain on a different scale than Newton boosting.
    """

    # Tuned hyperparameters of the production model.
    learning_rate: float = 0.03
    max_leaves: int = 34
    max_depth: int = 8
    feature_share: float = 0.9497036
    row_share: float = 0.8715623
    min_leaf_hessian: float = 39.3259775
    max_rounds: int = 10_000
    patience: int = 100

    # The training set is four times the size of the validation set, so its AUC is evaluated less often.
    train_auc_every: int = 100
    # MLlib has no warm start, so a model that hasn't stopped early within this many rounds is retrained with
    # more. Set this just above the expected best round plus the patience to avoid retraining.
    first_attempt_rounds: int = 300
    max_bins: int = 32
    seed: int = FOLD_SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.max_rounds,
                self.patience,
                self.train_auc_every,
                self.first_attempt_rounds,
            )
            < 1
        ):
            raise ValueError("Numbers of rounds must be at least 1")
        if self.max_leaves < 2:
            raise ValueError("A tree needs at least 2 leaves")

    @property
    def depth(self) -> int:
        """The maximum depth at which a full tree satisfies both ``max_leaves`` and ``max_depth``."""
        return min(self.max_depth, self.max_leaves.bit_length() - 1)

    def min_leaf_rows(self, positive_rate: float) -> int:
        """Convert ``min_leaf_hessian`` to a minimum row count per leaf, using the log-loss Hessian at the base rate."""
        row_hessian = positive_rate * (1 - positive_rate)
        return (
            max(1, math.ceil(self.min_leaf_hessian / row_hessian)) if row_hessian else 1
        )

    def classifier(self, num_rounds: int, positive_rate: float) -> GBTClassifier:
        """Create an estimator that fits exactly ``num_rounds`` trees."""
        return GBTClassifier(
            maxIter=num_rounds,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows(positive_rate),
            featureSubsetStrategy=str(float(self.feature_share)),
            subsamplingRate=self.row_share,
            maxBins=self.max_bins,
            seed=self.seed,
        )

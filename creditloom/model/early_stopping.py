"""Compute the exact AUC after each boosting round and select the best round by early stopping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.model.examples import LABEL, Examples, TrainingSet
from creditloom.model.trees import LEAVES, TreeEnsemble
from creditloom.operators.columns import union_tagged
from creditloom.operators.folds import FOLD
from creditloom.operators.metrics import auc_from_log_odds, class_counts


class RoundScore(NamedTuple):
    """Training and validation AUC of the first ``round_no`` trees. An AUC is None if not evaluated or a class is missing."""

    round_no: int
    train_auc: float | None
    valid_auc: float | None


def best_iteration(trace: Sequence[RoundScore], patience: int) -> int:
    """Return the earliest round with the best validation AUC, stopping after ``patience`` rounds without improvement."""
    best = trace[0]
    for score in trace[1:]:
        if best.valid_auc is None or score.round_no > best.round_no + patience:
            break
        if score.valid_auc > best.valid_auc:
            best = score
    return best.round_no


def _class_counts_by_round(
    examples: Examples, ensemble: TreeEnsemble, evaluated_rounds: int
) -> DataFrame:
    """Count positives and negatives per batch and distinct score, for each round after ``evaluated_rounds``.

    Each row traverses the trees only once; its per-round scores are the cumulative sums of its leaf values.
    """
    leaf_values = [np.array(tree.leaf_values) for tree in ensemble.trees]

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            leaf_indices = (
                batch.column(1).flatten().to_numpy().reshape(-1, len(leaf_values))
            )
            log_odds = np.zeros(batch.num_rows)
            for round_no, values in enumerate(leaf_values, start=1):
                log_odds += values[leaf_indices[:, round_no - 1]]
                if round_no > evaluated_rounds:
                    scores, score_indices, row_counts = np.unique(
                        log_odds, return_inverse=True, return_counts=True
                    )
                    positives = np.bincount(score_indices, labels).astype(np.int64)
                    columns = [
                        np.full(len(scores), round_no, np.int32),
                        scores,
                        positives,
                        row_counts - positives,
                    ]
                    yield pa.record_batch(
                        columns, ["round_no", "threshold", "positives", "negatives"]
                    )

    leaf_assignments = ensemble.with_leaves(examples).select(LABEL, LEAVES)
    return leaf_assignments.mapInArrow(
        count_classes, "round_no int, threshold double, positives long, negatives long"
    )


def extend_trace(
    trace: Sequence[RoundScore],
    examples: TrainingSet,
    ensemble: TreeEnsemble,
    fold: int,
    train_every: int,
) -> list[RoundScore]:
    """Return ``trace`` extended with scores for the rounds of a fold's model that have not been evaluated yet.

    Training rows are scored only every ``train_every`` rounds and in the final round. That scoring runs
    in the JVM unless ``train_every`` is 1.
    """
    new_rounds = range(len(trace) + 1, len(ensemble.trees) + 1)
    valid_counts = _class_counts_by_round(
        examples.where(col(FOLD) == fold), ensemble, len(trace)
    )
    if train_every == 1:
        train_counts = _class_counts_by_round(
            examples.outside(fold), ensemble, len(trace)
        )
    else:
        eval_rounds = [
            round_no
            for round_no in new_rounds
            if round_no % train_every == 0 or round_no == new_rounds[-1]
        ]
        scores = ensemble.log_odds_by_round(examples.outside(fold), eval_rounds)
        train_counts = class_counts(scores, LABEL, "log_odds", ["round_no"])
    counts = union_tagged({"train": train_counts, "valid": valid_counts}, "side")
    auc = {
        (row.side, row.round_no): row.auc
        for row in auc_from_log_odds(counts, ["side", "round_no"]).collect()
    }
    return [
        *trace,
        *(
            RoundScore(
                round_no, auc.get(("train", round_no)), auc.get(("valid", round_no))
            )
            for round_no in new_rounds
        ),
    ]

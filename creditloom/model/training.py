"""Cross-validated training with early stopping on each model's held-out fold."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, when

from creditloom.model.early_stopping import RoundScore, best_iteration, extend_trace
from creditloom.model.examples import LABEL, Examples, TrainingSet
from creditloom.model.settings import BoostingSettings
from creditloom.model.trees import TreeEnsemble
from creditloom.operators.folds import FOLD, FOLDS
from creditloom.session import (
    cache_bytes,
    run_together,
    small_broadcast_blocks,
    sweeping_shuffle_files,
)

log = logging.getLogger(__name__)

# Folds stop at similar rounds, so a finished fold's round count times this factor is usually enough for another.
_HEADROOM_FACTOR = 1.25

# During a fit, MLlib caches a bin index per row and feature, plus each row's label, weight, sample count and error.
_CACHED_BYTES_PER_VALUE = 4
_CACHED_BYTES_PER_ROW = 160
_MAX_CONCURRENT_FITS = 8

# Concurrent fits finish at about the same time. Planning all their evaluation queries at once would grow the JVM heap.
_evaluation_lock = threading.Lock()
# One model's short AUC stages leave cores idle, so let a second model scan its rows concurrently.
_leaves_semaphore = threading.Semaphore(2)


@dataclass(frozen=True)
class Trial:
    """The training configuration for one model: its held-out fold, features and settings."""

    fold: int
    features: tuple[str, ...]
    settings: BoostingSettings


@dataclass(frozen=True)
class FoldModel:
    """A trained model that predicts using only the trees up to its best round.

    MLlib doesn't initialize boosting at the base rate and takes hundreds of rounds to converge to it. The
    log-odds ``offset`` corrects the remaining bias on the training set without affecting the ranking.
    """

    fold: int
    ensemble: TreeEnsemble
    best_round: int
    offset: float
    trace: tuple[RoundScore, ...]

    @property
    def held_out_auc(self) -> float | None:
        """The AUC on the held-out fold at the best round."""
        return self.trace[self.best_round - 1].valid_auc

    def importances(self) -> dict[str, int]:
        """Return the split count per feature up to the best round."""
        return self.ensemble.split_counts(self.best_round)

    def predict(self, examples: Examples, out: str = "score") -> DataFrame:
        """Add the predicted probability of default as column ``out``."""
        return self.ensemble.with_probability(
            examples, self.best_round, out, self.offset
        )


class _TrialProgress:
    """The training state of one trial. Held-out labels are used only to select the best round."""

    def __init__(
        self,
        examples: TrainingSet,
        trial: Trial,
        base_rate: float,
        on_finish: Callable[[FoldModel], None],
        fit_semaphore: threading.Semaphore,
    ):
        self._examples = examples
        self._trial = trial
        self._base_rate = base_rate
        self._on_finish = on_finish
        self._cache_room = fit_semaphore
        self._ensemble: TreeEnsemble | None = None
        self.trace: list[RoundScore] = []
        self.model: FoldModel | None = None

    def attempt(self, num_rounds: int) -> None:
        """Fit ``num_rounds`` rounds, evaluate the new ones, and finalize on early stopping or at ``max_rounds``."""
        train_set = self._examples.outside(self._trial.fold)
        settings = self._trial.settings
        # Stopping just short of max_rounds would save a few trees at the risk of a full refit.
        if _HEADROOM_FACTOR * num_rounds >= settings.max_rounds:
            num_rounds = settings.max_rounds
        with small_broadcast_blocks(train_set.rows.sparkSession):
            with self._cache_room:
                ensemble = TreeEnsemble.fit(
                    train_set,
                    self._trial.features,
                    settings,
                    num_rounds,
                    self._base_rate,
                )
            with _leaves_semaphore, ensemble.routed(self._examples) as leaf_examples:
                self._measure(ensemble, leaf_examples)

    def _measure(self, ensemble: TreeEnsemble, leaf_examples: TrainingSet) -> None:
        fold = self._trial.fold
        settings = self._trial.settings
        reused_rounds = (
            ensemble.rounds_shared_with(self._ensemble) if self._ensemble else 0
        )
        self._ensemble = ensemble
        with _evaluation_lock:
            self.trace = extend_trace(
                self.trace[:reused_rounds],
                leaf_examples,
                ensemble,
                fold,
                settings.train_auc_every,
            )

        best_round = best_iteration(self.trace, settings.patience)
        last_round = min(best_round + settings.patience, settings.max_rounds)
        for score in self.trace[reused_rounds:last_round]:
            if score.train_auc is not None:
                log.info(
                    "Fold %d, round %d: training AUC %s, held-out AUC %s", fold, *score
                )
        if last_round <= len(self.trace):
            scores_df = ensemble.with_probability(
                leaf_examples.outside(fold), best_round, "score"
            )
            offset = _log_odds_offset(
                scores_df.agg(avg("score")).first()[0], self._base_rate
            )
            self.model = FoldModel(
                fold, ensemble, best_round, offset, tuple(self.trace[:last_round])
            )
            log.info(
                "Fold %d is best at round %d: held-out AUC %s",
                fold,
                best_round,
                self.model.held_out_auc,
            )
            self._on_finish(self.model)

    def finish(self, estimated_rounds: int = 0) -> None:
        """Refit until training stops, trying ``estimated_rounds`` first and then doubling the round count."""
        while not self.model:
            self.attempt(
                estimated_rounds
                if estimated_rounds > len(self.trace)
                else 2 * len(self.trace)
            )


def _compute_fit_concurrency(
    trials: Sequence[Trial], rows: int, memory_bytes: int
) -> int:
    """Return how many fits can be cached concurrently, balancing batches so the last fit doesn't run alone.

    Rows evicted from the cache must be reread from disk for every level of every tree.
    """
    fit_bytes = rows * (
        _CACHED_BYTES_PER_ROW
        + _CACHED_BYTES_PER_VALUE * max(len(trial.features) for trial in trials)
    )
    max_fits = min(max(1, memory_bytes // max(1, fit_bytes)), _MAX_CONCURRENT_FITS)
    return math.ceil(len(trials) / math.ceil(len(trials) / max_fits))


def train(
    examples: TrainingSet,
    trials: Sequence[Trial],
    on_finish: Callable[[FoldModel], None] = lambda model: None,
    known_length: int = 0,
) -> list[FoldModel]:
    """Train each trial until early stopping or ``max_rounds``, calling ``on_finish`` as each model completes.

    First attempts run concurrently, as far as executor memory allows. Among the trials that need more rounds,
    one pilot doubles its round count until it stops, and the rest use that result as their starting estimate.
    ``known_length`` is the round count of a previously completed fold.
    """
    if not trials:
        return []
    spark = examples.rows.sparkSession
    labels = [when(col(FOLD) != trial.fold, col(LABEL)) for trial in trials]
    train_sizes, base_rates = examples.rows.agg(
        array(*map(count, labels)), array(*map(avg, labels))
    ).first()
    concurrency = _compute_fit_concurrency(trials, max(train_sizes), cache_bytes(spark))
    # Each fit releases the semaphore before evaluation, so the next fit can start in the meantime.
    run_parallel = partial(run_together, spark, at_once=2 * concurrency)
    semaphore = threading.Semaphore(concurrency)
    runs = [
        _TrialProgress(examples, trial, base_rate, on_finish, semaphore)
        for trial, base_rate in zip(trials, base_rates)
    ]
    initial_rounds = [
        max(
            math.ceil(_HEADROOM_FACTOR * known_length),
            trial.settings.first_attempt_rounds,
        )
        for trial in trials
    ]
    with sweeping_shuffle_files(spark):
        run_parallel(
            [
                partial(run.attempt, num_rounds)
                for run, num_rounds in zip(runs, initial_rounds)
            ]
        )
        if unfinished := [run for run in runs if not run.model]:
            pilot, *remaining = unfinished
            pilot.finish()
            run_parallel(
                [
                    partial(
                        run.finish, math.ceil(_HEADROOM_FACTOR * len(pilot.model.trace))
                    )
                    for run in remaining
                ]
            )
    return [run.model for run in runs]


def fit_fold_models(
    examples: TrainingSet, settings: BoostingSettings
) -> list[FoldModel]:
    """Train one model per fold on all features."""
    return train(examples, [Trial(fold, examples.features, settings) for fold in FOLDS])


def _log_odds_offset(mean_score: float, base_rate: float) -> float:
    if not (0 < mean_score < 1 and 0 < base_rate < 1):
        return 0.0
    return math.log(base_rate / (1 - base_rate)) - math.log(
        mean_score / (1 - mean_score)
    )

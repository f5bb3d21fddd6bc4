"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary unigram and bigram indicators. Each is scaled by its log-count ratio between the
classes, and the vector is L2-normalized and scored by a linear hinge-loss model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, lit, octet_length, xxhash64

from creditloom.llm import arrays
from creditloom.llm.arrays import (
    Spans,
    to_list_array,
    list_offsets,
    list_values,
    counts_to_offsets,
    iter_chunk_slices,
)
from creditloom.llm.distributed import select_id_and_text, stored, sum_over_rows
from creditloom.llm.hinge_solver import SparseRow, fit_hinge, fit_sigmoid, sigmoid
from creditloom.operators.joins import LookupTable

_HASH_BITS = 20
_NUM_HASH_SLOTS = 1 << _HASH_BITS
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The log-count ratios are computed from all labelled rows.

    The hinge-loss model is fitted on a seeded random sample, capped at ``max_rows`` documents and
    ``max_bytes`` of text, because its solver processes examples sequentially.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    max_rows: int = 10_000
    max_bytes: int = 32 << 20
    seed: int = 0


def _ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash slot) pairs as two arrays, sorted by text index.

    Tokens are runs of alphanumerics or runs of other symbols. Binary features cannot capture repetition, so a
    token that starts a trigram seen earlier in the text is rehashed as a separate token, and a token equal to
    the previous one is replaced with a sentinel.
    """
    data, offsets = arrays.to_utf8_buffers(texts)
    tokens = Spans.of(
        data,
        offsets,
        arrays.is_non_whitespace(data).view(np.uint8) + arrays.is_alphanumeric(data),
    )
    unigrams = tokens.hashes()
    text_indices = tokens.owners()
    tokens_left = tokens.bounds[text_indices + 1] - np.arange(len(text_indices))
    trigram_starts = np.flatnonzero(tokens_left >= 3)
    repeated_starts = trigram_starts[
        arrays.duplicate_masks(
            arrays.rolling_hashes(unigrams, 3)[trigram_starts],
            text_indices[trigram_starts],
        )[0]
    ]
    equals_previous = ~(
        arrays.run_start_mask(unigrams) | arrays.run_start_mask(text_indices)
    )
    unigrams[repeated_starts] = arrays.mix64(unigrams[repeated_starts])
    unigrams[equals_previous] = arrays.HASH_STEP

    keys = [
        text_indices << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
        for hashes in (unigrams, arrays.rolling_hashes(unigrams, 2))
    ]
    keys = np.sort(np.concatenate([keys[0], keys[1][tokens_left >= 2]]))
    keys = keys[arrays.run_start_mask(keys)]
    return keys >> _HASH_BITS, keys & _NUM_HASH_SLOTS - 1


def _count_by_class(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for rows in (batch[chunk] for chunk in iter_chunk_slices(batch["text"])):
        text_indices, slots = _ngram_indicators(rows["text"])
        np.add.at(
            counts.ravel(),
            rows["label"].to_numpy()[text_indices] * _NUM_HASH_SLOTS + slots,
            1.0,
        )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        text_indices, slots = _ngram_indicators(rows["text"])
        slot_lists = to_list_array(
            counts_to_offsets(np.bincount(text_indices, minlength=len(rows))),
            slots.astype(np.int32),
        )
        yield rows.drop_columns("text").append_column("slots", slot_lists)


def _sample_examples(
    labelled: DataFrame, settings: TrainingSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample distinct rows by smallest seeded hash, up to the row and byte limits, and return their slots and labels."""
    hashed = labelled.select(
        xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"), "label", "text"
    )
    hashed = hashed.where(octet_length("text") <= settings.max_bytes)
    candidates = (
        hashed.select("draw", octet_length("text"))
        .distinct()
        .orderBy("draw")
        .limit(settings.max_rows)
        .collect()
    )
    sample_size = int(
        np.searchsorted(
            np.cumsum([size for _, size in candidates]), settings.max_bytes, "right"
        )
    )
    if not sample_size:
        return [], np.zeros(0, bool)
    sampled = hashed.where(
        col("draw") <= candidates[sample_size - 1].draw
    ).dropDuplicates(["draw"])
    examples = sampled.mapInArrow(
        _featurize_batches, "draw long, label long, slots array<int>"
    ).toArrow()
    slots = np.split(
        list_values(examples["slots"]), list_offsets(examples["slots"])[1:-1]
    )
    order = np.argsort(examples["draw"].to_numpy())
    return [slots[i] for i in order], examples["label"].to_numpy()[order] == 1


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each slot's log ratio of smoothed frequency in class 1 to class 0. Unseen slots get 0."""
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def _to_scaled_sparse_row(slots: np.ndarray, ratios: np.ndarray) -> SparseRow:
    values = ratios.take(slots)
    return slots, values / max(float(np.linalg.norm(values)), 1e-12)


def _held_out_margins(
    examples: list[np.ndarray],
    is_positive: np.ndarray,
    counts: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """Compute out-of-fold margins, excluding each example's fold from both the ratios and the weights."""
    folds = np.empty(len(examples), int)
    folds[np.argsort(is_positive, kind="stable")] = (
        np.arange(len(examples)) % _CALIBRATION_FOLDS
    )
    margins = np.zeros(len(examples))
    for fold in range(_CALIBRATION_FOLDS):
        test_indices, train_indices = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in test_indices:
            train_counts[int(is_positive[i]), examples[i]] -= 1
        ratios = log_count_ratios(train_counts, settings.smoothing)
        rows = [_to_scaled_sparse_row(examples[i], ratios) for i in train_indices]
        weights, bias = fit_hinge(
            rows,
            is_positive[train_indices],
            _NUM_HASH_SLOTS,
            settings.cost,
            settings.seed,
        )
        margins[test_indices] = [
            weights[examples[i]] @ _to_scaled_sparse_row(examples[i], ratios)[1] + bias
            for i in test_indices
        ]
    return margins


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: a log-count ratio and a log-odds weight per hash slot, plus a bias (8 MB in total)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> QualityModel:
        """Train on the ``docs`` that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Other labels and documents with conflicting labels are ignored. Null texts are treated as empty. Scores are
        calibrated with a sigmoid fitted on cross-validated margins. With no labelled rows, every text scores 0.5.
        """
        mean_labels = (
            labels.where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        consistent_labels = (
            mean_labels.dropna()
            .where(col("label").isin(0, 1))
            .withColumn("label", col("label").cast("long"))
        )
        joined = LookupTable.of(stored(consistent_labels), ["doc_id"]).join(
            select_id_and_text(docs).fillna({"text": ""})
        )
        labelled = stored(joined.dropna(subset="label"))

        counts = sum_over_rows(labelled, (2, _NUM_HASH_SLOTS), _count_by_class)
        examples, is_positive = _sample_examples(labelled, settings)
        slope, intercept = fit_sigmoid(
            _held_out_margins(examples, is_positive, counts, settings), is_positive
        )
        ratios = log_count_ratios(counts, settings.smoothing)
        rows = [_to_scaled_sparse_row(slots, ratios) for slots in examples]
        weights, bias = fit_hinge(
            rows, is_positive, _NUM_HASH_SLOTS, settings.cost, settings.seed
        )
        return cls(ratios, slope * weights, slope * bias + intercept)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone. Null and empty texts use only the bias."""
        broadcast_params = spark.sparkContext.broadcast(
            np.column_stack([self.weights * self.ratios, self.ratios**2])
        )
        bias = self.bias

        def compute_log_odds(texts: pa.Array) -> np.ndarray:
            text_indices, slots = _ngram_indicators(texts)
            dot_products, squared_norms = (
                np.bincount(text_indices, terms, len(texts))
                for terms in broadcast_params.value.take(slots, axis=0).T
            )
            return dot_products / np.maximum(np.sqrt(squared_norms), 1e-12) + bias

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [
                            compute_log_odds(texts[chunk])
                            for chunk in iter_chunk_slices(texts)
                        ]
                    )
                )
            )

        return quality_score(text.cast("string"))

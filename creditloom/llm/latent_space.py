"""Latent semantic analysis of corpus passages, using distributed randomised SVD (Halko et al., 2011).

The TF-IDF matrix has one row per passage, with terms mapped to a fixed number of columns by signed feature
hashing. It is never materialized: each pass recomputes its rows from the text, and tasks emit only partial
sums whose size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    Spans,
    is_alphanumeric,
    counts_to_offsets,
    iter_chunk_slices,
    ragged_indices,
    to_utf8_buffers,
)
from creditloom.llm.distributed import sum_over_rows

# Number of words between passage starts. Each passage is two strides long.
STRIDE = 12
PORTION_BYTES = 2 << 20

# Number of hash slots for term counts. One extra slot is reserved for padding the last block of a text.
_TERM_SLOTS = 1 << 18
_OVERSAMPLING = 8
_BLOCKS_PER_GATHER = 64

# The leading singular vectors mostly encode a passage's language, so they are damped towards the median singular
# value. This lower bound on the scale factor keeps heavily duplicated passages retrievable.
_DAMPING_LIMIT = 0.25


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, ignoring case and punctuation, and each text's offset into it.

    Chinese and Japanese scripts do not use spaces, so each of their characters is treated as a word.
    """
    data, offsets = to_utf8_buffers(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    )
    byte_classes = is_alphanumeric(data).view(np.uint8)
    # In UTF-8, U+0080 to U+00BF start with C2, U+2000 to U+2FFF with E2, and U+3000 to U+9FFF with E3 to E9.
    byte_classes[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = 0
    lead_pos = np.flatnonzero(data - 0xE2 < 8)
    is_punct = (data[lead_pos] == 0xE2) | (
        (data[lead_pos] == 0xE3) & (data[lead_pos + 1] == 0x80)
    )
    byte_classes[lead_pos[:, None] + np.arange(3)] = np.where(
        is_punct, 0, 2 + np.arange(len(lead_pos)) % 2
    )[:, None]
    words = Spans.of(data, offsets, byte_classes)
    return words.hashes(), words.bounds


def _deduplicate_slots(slots: np.ndarray) -> np.ndarray:
    """Sort each row's term slots and replace duplicates with the padding slot."""
    slots = np.sort(slots, axis=1)
    slots[:, 1:][slots[:, 1:] == slots[:, :-1]] = _TERM_SLOTS
    return slots


class Passages(NamedTuple):
    """Texts split into blocks of term slots. A passage is two consecutive blocks, starting at ``first_block``.

    Terms are deduplicated within each block, so that spam repeating one word cannot dominate a latent dimension.
    """

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, bounds: np.ndarray, stride: int = STRIDE
    ) -> Passages:
        """Split the output of ``hash_normalized_words`` into passages. Every text with words gets at least one."""
        lengths = np.diff(bounds)
        block_counts = np.where(lengths > 0, np.maximum(-(-lengths // stride), 2), 0)
        block_offsets = counts_to_offsets(block_counts)
        slots = np.full(block_offsets[-1] * stride, _TERM_SLOTS, np.int32)
        padding_before = np.repeat(block_offsets[:-1] * stride - bounds[:-1], lengths)
        slots[np.arange(len(hashes)) + padding_before] = hashes % _TERM_SLOTS
        text_idx, pos = ragged_indices(np.maximum(block_counts - 1, 0))
        return cls(
            _deduplicate_slots(slots.reshape(-1, stride)),
            block_offsets[text_idx] + pos,
            text_idx,
            pos * stride,
        )

    def times(self, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return ``A @ matrix``, where A is the passages' TF-IDF matrix and ``matrix`` has one row per feature."""
        values = weights[self.blocks][:, None, :]
        columns = self.blocks % len(matrix)
        sums = np.empty((len(self.blocks), 1, matrix.shape[1]), np.float32)
        for start in range(0, len(sums), _BLOCKS_PER_GATHER):
            chunk = slice(start, start + _BLOCKS_PER_GATHER)
            np.matmul(
                values[chunk], matrix.take(columns[chunk], axis=0), out=sums[chunk]
            )
        return (sums[:-1, 0] + sums[1:, 0])[self.first_block]

    def add_transposed_times(
        self, weights: np.ndarray, matrix: np.ndarray, total: np.ndarray
    ) -> None:
        """Add ``A.T @ matrix`` to ``total``, where A is the TF-IDF matrix and ``matrix`` has one row per passage."""
        per_block = np.zeros((len(self.blocks), matrix.shape[1]), np.float32)
        per_block[self.first_block] = matrix
        per_block[self.first_block + 1] += matrix
        slots = self.blocks.ravel()
        columns = (slots % len(total)).astype(np.min_scalar_type(len(total)))
        order = np.argsort(columns, kind="stable")
        values = weights[slots[order]]
        block_indices = order // self.blocks.shape[1]
        sums = np.zeros(total.shape, np.float32)
        for column, (start, end) in enumerate(
            pairwise(counts_to_offsets(np.bincount(columns)).tolist())
        ):
            np.dot(
                values[start:end],
                per_block.take(block_indices[start:end], axis=0),
                out=sums[column],
            )
        total += sums


def _iter_passages(batch: pa.RecordBatch) -> Iterator[Passages]:
    return (
        Passages.of(*hash_normalized_words(batch["text"][rows]))
        for rows in iter_chunk_slices(batch["text"], PORTION_BYTES)
    )


def _count_passages(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate each term slot's passage frequency in ``counts``, with the total passage count in ``counts[-1]``."""
    for passages in _iter_passages(batch):
        slots = _deduplicate_slots(
            np.hstack(
                [passages.blocks[passages.first_block + offset] for offset in (0, 1)]
            )
        )
        counts[:-1] += np.bincount(slots.ravel(), minlength=len(counts))[:-1]
        counts[-1] += len(slots)


def _multiply_gram_matrix(
    texts: DataFrame, weights: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ probes`` in one pass over the corpus, where A is its TF-IDF matrix."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (weights, probes.astype(np.float32))
    )

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in _iter_passages(batch):
            passages.add_transposed_times(
                broadcast.value[0], passages.times(*broadcast.value), total
            )

    product = sum_over_rows(texts, probes.shape, accumulate)
    broadcast.unpersist()
    return product


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[
        :, None
    ]
    return vectors


class LatentSpace(NamedTuple):
    """Signed IDF weights per term slot, and each hashed feature's projection onto the right singular vectors.

    Projections are L2-normalized, so a term is weighted only by its IDF. The whole model takes a few megabytes.
    """

    weights: np.ndarray
    axes: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalized embedding for each passage, so that dot products are cosine similarities."""
        return _l2_normalize(passages.times(self.weights, self.axes))


def fit_latent_space(
    docs: DataFrame,
    rank: int = 128,
    n_features: int = 4096,
    power_iterations: int = 0,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space on all passages of the ``text`` column, in two passes plus one per power iteration.

    The space has fewer than ``rank`` dimensions if the corpus has too few linearly independent passages,
    and zero dimensions if it contains no words.
    """
    texts = docs.select("text")
    rng = np.random.default_rng(seed)
    counts = sum_over_rows(texts, (_TERM_SLOTS + 1,), _count_passages)
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    weights = np.append(idf * rng.choice([-1, 1], _TERM_SLOTS), 0).astype(np.float32)

    product = rng.standard_normal((n_features, rank + _OVERSAMPLING))
    for _ in range(1 + power_iterations):
        probes = np.linalg.qr(product)[0]
        product = _multiply_gram_matrix(texts, weights, probes)

    # The sketch Y = A @ probes has an orthonormal basis Q = Y @ T, with T derived from Y.T @ Y = probes.T @ product.
    # The SVD of A follows from that of A.T @ Q = product @ T, so no further pass over the corpus is needed.
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    projected = (
        product @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    components, singular_values, _ = np.linalg.svd(projected, full_matrices=False)
    if is_significant.any():
        components = (
            components
            * np.clip(np.median(singular_values) / singular_values, _DAMPING_LIMIT, 1)
        )[:, :rank]
    return LatentSpace(
        weights, _l2_normalize(np.ascontiguousarray(components, np.float32))
    )

"""Vectorized helpers for processing text batches in a task, with words, hashes and ragged lists as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk. The intermediate arrays are about 20x larger and still fit in the CPU cache.
PORTION_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def to_list_array(
    offsets: np.ndarray,
    values: np.ndarray | pa.Array,
    null_mask: np.ndarray | None = None,
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=mask
    )


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a list array's offsets into its flattened values, treating null lists as empty."""
    return counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = PORTION_BYTES, min_row_bytes: int = 16
) -> Iterator[slice]:
    """Yield row slices of at most ``chunk_bytes`` plus one text. Each row counts as at least ``min_row_bytes``."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), min_row_bytes)
    boundaries = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - 0x09 > 4)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


class Spans(NamedTuple):
    """Byte ranges, such as words or lines, in a batch of texts. The spans of text ``i`` start at ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> Spans:
        """Build spans from the maximal runs of bytes with the same nonzero class within each text."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        in_span = byte_classes.astype(bool, copy=False)
        starts = np.flatnonzero(in_span & is_boundary[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_span & is_boundary[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * HASH_STEP
        )

        long_spans = np.flatnonzero(lengths > 8)
        span_indices, block_indices = ragged_indices((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[span_indices]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = (
            uint64_windows[self.starts[span_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            span_indices,
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64) * HASH_STEP),
        )
        return mix64(hashes)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of the ``width`` values starting at each position. Trailing windows are truncated."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= HASH_STEP
        window_hashes[:-offset] += hashes[offset:]
    return window_hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned hashes in ascending order, returning the sorted values and their original indices.

    ``np.sort`` is several times faster than ``np.argsort``, so the indices are packed into the low bits.
    A second sort then only has to reorder the few hashes that differ in those bits alone.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[fixup_order], order[fixup_order]
    return sorted_hashes, order


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_masks(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes with an earlier duplicate in the same text, and hashes with a later one."""
    sorted_hashes, order = sort_hashes(
        hashes + text_indices.view(np.uint64) * HASH_STEP
    )
    duplicate_indices = np.flatnonzero(~run_start_mask(sorted_hashes))
    occurs_earlier, occurs_later = np.zeros((2, len(hashes)), bool)
    occurs_earlier[order[duplicate_indices]] = occurs_later[
        order[duplicate_indices - 1]
    ] = True
    return occurs_earlier, occurs_later

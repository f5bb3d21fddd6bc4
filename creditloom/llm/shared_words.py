"""Find candidate text ranges that may contain enough words from a word list, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import (
    counts_to_offsets,
    ragged_indices,
    run_start_mask,
    sort_hashes,
)

# Word lists are searched in batches of roughly this many hits to bound memory usage.
_HITS_PER_BATCH = 1 << 16


class WordListIndex(NamedTuple):
    """Word hash lists, each tagged with an ``owner`` and matching windows of ``span`` words with ``needed`` hits.

    ``repeats`` counts each word's earlier occurrences in its list. A hit requires ``repeats + 1`` in the window.
    """

    words: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    needed: np.ndarray
    span: np.ndarray

    @classmethod
    def of(
        cls, word_lists: Sequence[tuple[np.ndarray, int, int, int]]
    ) -> WordListIndex:
        """Build an index from one or more (words, owner, needed, span) tuples."""
        words, *metadata = zip(*word_lists)
        words = [np.sort(hashes) for hashes in words]
        repeats = [
            np.arange(len(hashes)) - hashes.searchsorted(hashes) for hashes in words
        ]
        bounds = counts_to_offsets(np.array([len(hashes) for hashes in words]))
        return cls(
            np.concatenate(words),
            np.concatenate(repeats),
            bounds,
            *map(np.array, metadata),
        )

    def stretches(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (owner, start, end) ranges in ``hashes`` that cover every text window with enough matching words.

        A window with ``needed`` of a list's words still has at least ``needed - k`` after any k are excluded.
        This allows skipping the most frequent words, which would produce most of the hits.
        """
        sorted_hashes, positions = sort_hashes(hashes)
        first_hits = np.searchsorted(sorted_hashes, self.words)
        hit_counts = np.maximum(
            np.searchsorted(sorted_hashes, self.words, "right")
            - first_hits
            - self.repeats,
            0,
        )
        list_ids, rank = ragged_indices(np.diff(self.bounds))
        min_hits = np.minimum(self.needed, 3 + self.needed // 4)
        hit_counts[
            np.lexsort((-hit_counts, list_ids))[
                rank < (self.needed - min_hits)[list_ids]
            ]
        ] = 0
        batch_splits = (
            np.flatnonzero(
                np.diff(
                    counts_to_offsets(hit_counts)[self.bounds[:-1]] // _HITS_PER_BATCH
                )
            )
            + 1
        )
        text_starts = np.repeat(text_offsets[:-1], np.diff(text_offsets))[positions]
        # A hit counts only for windows where it is the word's first occurrence: those starting from here up to the hit.
        after_previous = np.where(
            run_start_mask(sorted_hashes), 0, np.roll(positions, 1) + 1
        )
        earliest_starts = np.maximum(after_previous, text_starts)
        for start, end in pairwise(self.bounds[[0, *batch_splits, -1]]):
            word_indices, hit_ranks = ragged_indices(hit_counts[start:end])
            hit_list_ids, hits = (
                list_ids[start:end][word_indices],
                first_hits[start:end][word_indices] + hit_ranks,
            )
            interval_starts = np.maximum(
                earliest_starts[hits],
                positions[hits + self.repeats[start:end][word_indices]]
                + 1
                - self.span[hit_list_ids],
            )
            valid = np.flatnonzero(interval_starts <= positions[hits])
            interval_starts, interval_ends = (
                np.sort(hit_list_ids[valid] << 32 | endpoints)
                for endpoints in (interval_starts[valid], positions[hits[valid]])
            )
            yield from self._covered(
                interval_starts,
                interval_ends,
                min_hits[hit_list_ids[valid]],
                text_offsets,
            )

    def _covered(
        self,
        interval_starts: np.ndarray,
        interval_ends: np.ndarray,
        min_hits: np.ndarray,
        text_offsets: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Merge the windows that start inside at least ``min_hits`` intervals, given the sorted interval endpoints.

        Each endpoint packs its list ID into the high 32 bits and its word position into the low 32 bits.
        """
        overlap_starts = np.append(interval_starts, 1 << 62).take(
            np.arange(len(interval_starts)) + min_hits - 1, mode="clip"
        )
        is_covered = overlap_starts <= interval_ends
        (list_ids, starts), last_starts = np.divmod(
            overlap_starts[is_covered], 1 << 32
        ), interval_ends[is_covered] % (1 << 32)
        ends = np.minimum(
            last_starts + self.span[list_ids],
            text_offsets[np.searchsorted(text_offsets, starts, "right")],
        )
        is_range_start = run_start_mask(list_ids) | (starts >= np.roll(ends, 1))
        return zip(
            self.owner[list_ids[is_range_start]].tolist(),
            starts[is_range_start].tolist(),
            ends[np.roll(is_range_start, -1)].tolist(),
        )

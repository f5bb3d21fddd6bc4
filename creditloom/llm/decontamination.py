"""Detect benchmark contamination in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space.
Paraphrasing can lower that similarity arbitrarily, so spans that share enough words with an item are also
candidates. Each candidate is then verified lexically, by longest common subsequence (LCS) and by matching the
item's answer. The benchmark is broadcast in blocks of bounded size, so document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.arrays import iter_chunk_slices
from creditloom.llm.distributed import select_id_and_text, stored, exclude_documents
from creditloom.llm.latent_space import (
    PORTION_BYTES,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    hash_normalized_words,
)
from creditloom.llm.shared_words import WordListIndex
from creditloom.storage.workspace import create_local_df

COPY = "copy"
PARAPHRASE = "paraphrase"
EXCERPT = "excerpt"

# Characters of benchmark text per block. Word hashes and embeddings take about 10x as much memory on each executor.
BLOCK_CHARACTERS = 4 << 20

_TILE_SIZE = 512
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "kind": pa.string(),
        "answer_found": pa.bool_(),
        "first_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate passages and classifying their surrounding text as a leak.

    - copy: the text contains ``copy_share`` of the item's words in order;
    - paraphrase: it contains ``paraphrase_share`` of them in order, plus the item's answer verbatim;
    - excerpt: it contains ``excerpt_share`` of any passage-length window of the item, in order.

    If an item has no answer, its last ``closing_words`` words are used instead. Items with fewer than
    ``min_words`` words are skipped because they would match by chance.

    Passages that reach ``min_cosine`` are always verified. The rest are verified whenever their word overlap
    could satisfy a rule, so the set of detected leaks does not depend on ``min_cosine``.
    """

    min_cosine: float = 0.42
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    excerpt_share: float = 0.8
    closing_words: int = 4
    min_words: int = 5

    @property
    def excerpt_words(self) -> int:
        """The minimum number of matching words in an excerpt."""
        return math.ceil(self.excerpt_share * 2 * STRIDE)


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word_mask in filter(None, map(position_masks.get, right)):
        matched = row & word_mask
        row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        word == phrase[0] and words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
    )


def _contains_partial_quote(
    words: list[int], item_words: list[int], width: int, min_matches: int
) -> bool:
    """Return whether ``words`` has at least ``min_matches`` in-order matches with any ``width``-word item window."""
    if lcs_length(words, item_words) < min_matches:
        return False
    start = 0
    while start <= max(len(item_words) - width, 0):
        missing = min_matches - lcs_length(item_words[start : start + width], words)
        if missing <= 0:
            return True
        # Sliding the window by one word adds at most one match, so it is safe to skip ahead.
        start += missing
    return False


def _stride_for(n_words: int) -> int:
    """Choose a stride for an item, reducing it for short items so that they fill more than half a passage."""
    stride = STRIDE
    while stride > 1 and 6 * stride > 5 * n_words:
        stride //= 2
    return stride


def _context_margin(n_words: int, width: int) -> int:
    """Return the number of context words to compare on either side of an item of length ``n_words``."""
    return width + n_words // 2


def _build_word_list_entries(
    item: int, words: np.ndarray, answer: np.ndarray, stride: int, rules: LeakRules
) -> Iterator[tuple[np.ndarray, int, int, int]]:
    """Yield ``WordListIndex`` entries such that every leak of the item matches at least one."""
    # The epsilon prevents floating-point error from raising the threshold by one word.
    min_matches = math.ceil(
        min(rules.copy_share, rules.paraphrase_share) * len(words) - 1e-9
    )
    yield words, item, max(min_matches, 1), len(words) + 2 * _context_margin(
        len(words), 2 * stride
    ) + len(answer)
    # A passage spans at most three blocks, regardless of its start offset.
    for start in range(0, max(len(words) - 2 * stride, 1), stride):
        if len(window := words[start : start + 3 * stride]) >= rules.excerpt_words:
            yield window, item, max(rules.excerpt_words, 1), 6 * stride


def _find_similar_pairs(
    vectors: np.ndarray, queries: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (vector index, query index, cosine) for pairs that reach ``threshold``, in CPU cache-sized tiles."""
    for top in range(0, len(vectors), _TILE_SIZE):
        for left in range(0, len(queries), 2 * _TILE_SIZE):
            cosines = (
                vectors[top : top + _TILE_SIZE]
                @ queries[left : left + 2 * _TILE_SIZE].T
            )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= threshold), cosines.shape[1]
            )
            yield from zip(
                (top + rows).tolist(),
                (left + columns).tolist(),
                cosines[rows, columns].tolist(),
            )


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items, indexed for search.

    ``items`` holds (id, words, answer) tuples. ``queries`` maps each stride to passage embeddings, item indices
    and word offsets. ``word_lists`` maps each stride to the fields of the items' ``WordListIndex``.
    """

    items: list[tuple[int, np.ndarray, np.ndarray]]
    queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    word_lists: dict[int, tuple[np.ndarray, ...]]

    @classmethod
    def of(
        cls, rows: Sequence[Row], space: LatentSpace, rules: LeakRules
    ) -> _BenchmarkBlock:
        hashes, bounds = hash_normalized_words(
            pa.array([row.text for row in rows], pa.string())
        )
        answers, answer_bounds = hash_normalized_words(
            pa.array([row.answer for row in rows], pa.string())
        )
        items = [
            (
                row.item_id,
                words,
                answer if len(answer) else words[-rules.closing_words :],
            )
            for row, words, answer in zip(
                rows, np.split(hashes, bounds[1:]), np.split(answers, answer_bounds[1:])
            )
        ]
        strides = np.array(
            [
                _stride_for(n_words) if n_words >= rules.min_words else 0
                for n_words in np.diff(bounds)
            ]
        )
        queries, word_lists = {}, {}
        for stride in set(strides.tolist()) - {0}:
            blocks, first_block, item_indices, first_word = Passages.of(
                hashes, bounds, stride
            )
            stride_mask = strides[item_indices] == stride
            passages = Passages(
                blocks,
                first_block[stride_mask],
                item_indices[stride_mask],
                first_word[stride_mask],
            )
            queries[stride] = space.embed(passages), passages.text, passages.first_word
            stride_items = np.flatnonzero(strides == stride).tolist()
            entries = [
                entry
                for i in stride_items
                for entry in _build_word_list_entries(i, *items[i][1:], stride, rules)
            ]
            word_lists[stride] = tuple(WordListIndex.of(entries))
        return cls(items, queries, word_lists)

    def leaks(
        self, docs: pa.RecordBatch, space: LatentSpace, rules: LeakRules
    ) -> pa.RecordBatch:
        """Return the best-scoring match for each (document, item) pair with a leak."""
        hashes, bounds = hash_normalized_words(docs["text"])
        best_matches: dict[tuple[int, int], tuple] = {}
        for stride, (_, items, item_starts) in self.queries.items():
            passages = Passages.of(hashes, bounds, stride)
            width = 2 * stride
            compare_aligned = cache(
                partial(self._laid_over, hashes, bounds, width, rules)
            )
            is_excerpt = cache(partial(self._quoted, hashes, bounds, width, rules))
            for passage, query, cosine in self._candidates(
                hashes, bounds, passages, stride, space, rules
            ):
                row, item, start = (
                    int(passages.text[passage]),
                    int(items[query]),
                    int(passages.first_word[passage]),
                )
                current_best = best_matches.get((row, item), ())
                item_start = int(item_starts[query])
                if current_best[:2] > (1, cosine):
                    continue
                overlap, kind, answer_found = compare_aligned(
                    row, item, start - item_start
                )
                if kind or is_excerpt(row, item, start):
                    best_matches[row, item] = max(
                        current_best,
                        (overlap, cosine, kind or EXCERPT, answer_found, start),
                    )
        doc_ids = docs["doc_id"].to_pylist()
        records = [
            (doc_ids[row], self.items[item][0], *evidence)
            for (row, item), evidence in best_matches.items()
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_LEAK_SCHEMA))
        )

    def _candidates(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        passages: Passages,
        stride: int,
        space: LatentSpace,
        rules: LeakRules,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) candidates: semantic matches, then lexical ones that could satisfy a rule."""
        vectors, (queries, items, _) = space.embed(passages), self.queries[stride]
        yield from _find_similar_pairs(vectors, queries, rules.min_cosine)
        offsets = bounds[passages.text] + passages.first_word
        for item, start, end in WordListIndex(*self.word_lists[stride]).stretches(
            hashes, bounds
        ):
            overlap, kind, _ = self._compare(hashes[start:end], item, rules)
            if kind or overlap >= rules.excerpt_words / len(self.items[item][1]):
                (top, bottom), (left, right) = offsets.searchsorted(
                    [start, end]
                ), items.searchsorted([item, item + 1])
                for passage, query, cosine in _find_similar_pairs(
                    vectors[top:bottom], queries[left:right], -np.inf
                ):
                    yield top + passage, left + query, cosine

    def _compare(
        self, words: np.ndarray, item: int, rules: LeakRules
    ) -> tuple[float, str | None, bool]:
        """Return the overlap with the item, the leak kind (copy, paraphrase or None) and whether the answer occurs."""
        _, item_words, answer = self.items[item]
        context = words.tolist()
        overlap = lcs_length(item_words.tolist(), context) / len(item_words)
        answer_found = _contains_phrase(context, answer.tolist())
        if overlap >= rules.copy_share:
            return overlap, COPY, answer_found
        if overlap >= rules.paraphrase_share and answer_found:
            return overlap, PARAPHRASE, answer_found
        return overlap, None, answer_found

    def _laid_over(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        width: int,
        rules: LeakRules,
        row: int,
        item: int,
        start: int,
    ) -> tuple[float, str | None, bool]:
        """Align the item with the document at offset ``start`` and compare it with the surrounding context."""
        _, item_words, answer = self.items[item]
        words = hashes[bounds[row] : bounds[row + 1]]
        margin = _context_margin(len(item_words), width)
        return self._compare(
            words[
                max(start - margin, 0) : start + len(item_words) + margin + len(answer)
            ],
            item,
            rules,
        )

    def _quoted(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        width: int,
        rules: LeakRules,
        row: int,
        item: int,
        start: int,
    ) -> bool:
        """Return whether the context around the document passage at ``start`` contains an excerpt of the item."""
        context = hashes[bounds[row] : bounds[row + 1]][
            max(start - width, 0) : start + 2 * width
        ]
        return _contains_partial_quote(
            context.tolist(), self.items[item][1].tolist(), width, rules.excerpt_words
        )


def _benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    text_cols = col("text").cast("string"), answer.cast("string").alias("answer")
    items = (
        benchmark.select(col("item_id").cast("long"), *text_cols)
        .dropna(subset="text")
        .distinct()
    )
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item.text) + len(item.answer or "") + 32
        if size >= block_characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find_block_leaks(
    docs: DataFrame, block: _BenchmarkBlock, space: LatentSpace, rules: LeakRules
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast((tuple(block), tuple(space)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkBlock(*broadcast.value[0])
        model = LatentSpace(*broadcast.value[1])
        for batch in batches:
            yield from (
                index.leaks(batch[rows], model, rules)
                for rows in iter_chunk_slices(batch["text"], PORTION_BYTES)
            )

    leaks = stored(docs.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA)))
    broadcast.unpersist()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` item that leaks into it.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; its rows are deduplicated. The result has
    ``doc_id``, ``item_id``, ``overlap`` (the fraction of the item's words found in order), the candidate's
    ``cosine``, the ``kind`` of leak, ``answer_found`` and ``first_word`` (the passage's zero-based word offset).

    If an item matches a document several times, the match with the highest overlap is returned, with ties broken
    by cosine. Null and empty texts never match, null ids are preserved, and other columns are ignored.
    If ``space`` is omitted, it is fitted on ``docs``.
    """
    docs = select_id_and_text(docs)
    space = space or fit_latent_space(docs)
    blocks = (
        _BenchmarkBlock.of(rows, space, rules)
        for rows in _benchmark_blocks(benchmark, block_characters)
    )
    empty_df = create_local_df(docs.sparkSession, [], from_arrow_schema(_LEAK_SCHEMA))
    return reduce(
        DataFrame.union,
        (_find_block_leaks(docs, block, space, rules) for block in blocks),
        empty_df,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose ``text`` contains a leaked benchmark item, preserving all columns.

    Rows are keyed by a hash of both id and text, so rows with null or duplicate ids are checked like any others.
    """
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("row")
    )
    return exclude_documents(
        keyed_docs.drop("text"), find_leaks(keyed_docs, benchmark, rules)
    ).select("row.*")

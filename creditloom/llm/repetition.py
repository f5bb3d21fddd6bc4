"""Repetition quality filters, based on the fraction of a text covered by duplicate n-grams and lines.

Metrics are computed independently for each text, in a single pass and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from creditloom.llm.arrays import (
    HASH_STEP,
    Spans,
    is_non_whitespace,
    counts_to_offsets,
    iter_chunk_slices,
    duplicate_masks,
    rolling_hashes,
    to_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
NGRAM_SHARE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filters. The first two fields define the base rules.

    A share limit applies only when the duplicates exceed ``free_chars``, about one sentence. Otherwise a short
    page would fail just for repeating a heading or a notice.
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    line_share: float = 0.2
    ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_SHARE_LIMITS.copy)
    free_chars: int = 120


def _repeated_ngrams(
    words: Spans, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width, the start indices of n-grams repeated within a text, and a mask of non-first occurrences.

    An n-gram can repeat only if its first n - 1 words do, so only those hashes are extended to the next width.
    """
    hashes = words.hashes()
    text_indices = words.owners()
    words_left = words.bounds[text_indices + 1] - np.arange(len(text_indices))
    starts = np.flatnonzero(words_left >= min(widths))
    ngram_hashes = rolling_hashes(hashes, min(widths))[starts]
    for width in range(min(widths), max(widths) + 1):
        occurs_earlier, occurs_later = duplicate_masks(
            ngram_hashes, text_indices[starts]
        )
        is_repeated = occurs_earlier | occurs_later
        yield width, starts[is_repeated], occurs_earlier[is_repeated]
        can_extend = is_repeated & (words_left[starts] > width)
        starts = starts[can_extend]
        ngram_hashes = ngram_hashes[can_extend] * HASH_STEP + hashes[starts + width]


def _covered(
    words: Spans, starts: np.ndarray, width: int, weight_prefix_sums: np.ndarray
) -> np.ndarray:
    """Sum the weights of the words covered by the given windows, per text, counting each word once."""
    ends = starts + width
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return np.diff(
        counts_to_offsets(weight_prefix_sums[ends] - weight_prefix_sums[starts])[
            np.searchsorted(starts, words.bounds)
        ]
    )


def _measure(texts: pa.Array, limits: RepetitionLimits) -> pa.StructArray:
    data, offsets = to_utf8_buffers(texts)
    in_word = is_non_whitespace(data)
    words = Spans.of(data, offsets, in_word)
    lines = Spans.of(data, offsets, data != ord("\n"))
    chars_before_byte = counts_to_offsets(in_word & (data & 0xC0 != 0x80))
    chars_before_word = np.append(
        chars_before_byte[words.starts], chars_before_byte[-1]
    )
    n_words = words.counts()
    word_chars = np.diff(chars_before_byte[offsets])

    line_chars = chars_before_byte[lines.ends] - chars_before_byte[lines.starts]
    is_dup_line = duplicate_masks(lines.hashes(), lines.owners())[0] & (line_chars > 0)
    dup_line_chars = np.diff(counts_to_offsets(line_chars * is_dup_line)[lines.bounds])
    line_share = dup_line_chars / np.maximum(word_chars, 1)

    too_repetitive = (line_share > limits.line_share) & (
        dup_line_chars > limits.free_chars
    )
    ngram_shares = {}
    for width, starts, occurs_earlier in _repeated_ngrams(
        words, [REPEAT_WINDOW, *limits.ngram_shares]
    ):
        if width == REPEAT_WINDOW:
            n_repeat_words = _covered(
                words, starts, width, np.arange(len(chars_before_word))
            )
        if width in limits.ngram_shares:
            dup_ngram_chars = _covered(
                words, starts[occurs_earlier], width, chars_before_word
            )
            ngram_shares[width] = dup_ngram_chars / np.maximum(word_chars, 1)
            too_repetitive |= (ngram_shares[width] > limits.ngram_shares[width]) & (
                dup_ngram_chars > limits.free_chars
            )

    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.repeat_word_percent * n_words
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets)
        ),
        "n_dup_lines": np.diff(counts_to_offsets(is_dup_line)[lines.bounds]),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~(base_failed | too_repetitive),
        "dup_line_share": line_share,
        **{f"dup_{width}gram_share": share for width, share in ngram_shares.items()},
    }
    return pa.record_batch(metrics).to_struct_array()


def repetition_profile(
    text: Column, limits: RepetitionLimits = RepetitionLimits()
) -> Column:
    """Return a struct of repetition metrics and filter results for the full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once, including the first occurrence;
    - ``base_failed``: the text has too few words, or too many of those repeated words;
    - ``kept``: the base rules pass, and no share below exceeds both its limit and ``free_chars``;
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of ``word_chars`` in lines or n-grams that
      duplicate an earlier one.

    Words are split on ASCII whitespace and compared exactly. A null or blank text has 0 for every metric
    and fails the minimum word count.
    """
    share_fields = "".join(
        f", dup_{width}gram_share double" for width in sorted(limits.ngram_shares)
    )
    count_fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    @arrow_udf(
        f"{count_fields}, base_failed boolean, kept boolean, dup_line_share double{share_fields}"
    )
    def profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_measure(texts[chunk], limits) for chunk in iter_chunk_slices(texts)]
        )

    return profile(text.cast("string"))


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows whose ``text`` passes the filters, with all columns. Duplicate rows get the same result."""
    return docs.where(repetition_profile(col("text"), limits)["kept"])

"""Pre-tokenization: split texts into the words that a byte-level BPE encodes independently.

A word is a run of letters, numbers or other symbols, including its leading space; an English contraction;
or a run of whitespace, excluding its last character if more text follows.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.arrays import to_utf8_buffers

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A chunk of this size has enough duplicate words that encoding each distinct word once pays off.
PORTION_BYTES = 8 << 20

_MARK, _LETTER, _NUMBER, _BLANK = range(4)


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Characters newer than Python's Unicode tables count as letters or numbers only if the tokenizers library
    agrees, since the tokenizer files come from that library.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(all_chars), _MARK, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.flatnonzero(classes).tolist():
        if (
            unicodedata.category(chr(code_point)) == "Cn"
            and len(split("!" + chr(code_point))) == 1
        ):
            classes[code_point] = _MARK
    return classes


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii_indices] = classes[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return byte_classes


def _find_special_token_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    """Find the byte spans of special tokens within each text, preferring the longest match at a position."""
    if not (
        present := sorted(
            filter(data.__contains__, special_tokens), key=len, reverse=True
        )
    ):
        return []
    find_matches = regex.compile(b"|".join(map(regex.escape, present))).finditer
    return [
        match.span()
        for start, end in pairwise(offsets.tolist())
        for match in find_matches(data, start, end)
    ]


def pre_tokenize(
    texts: pa.Array, classes: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 words and the index of each text's first word. Nulls are treated as empty.

    Each match of ``special_tokens`` is a single word, and the segments between matches are split independently.
    """
    data, offsets = to_utf8_buffers(texts)
    special_spans = _find_special_token_spans(data.tobytes(), offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True

    byte_classes = _byte_classes(data, classes)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    is_whitespace = byte_classes == _BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for lookahead, letter in enumerate(suffix, start=1):
            candidates = candidates[~is_boundary[candidates + lookahead]]
            candidates = candidates[data[candidates + lookahead] == ord(letter)]
        is_word_start[candidates + 1], is_word_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )

    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, offsets)

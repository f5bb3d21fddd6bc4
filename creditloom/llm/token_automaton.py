"""A deterministic automaton that accepts exactly the token sequences that byte-pair encoding produces.

It is built one merge at a time (Berglund, Martens and van der Merwe, 2024). Its arcs are labelled with
tokens, and every word corresponds to exactly one path: encoding finds that path, and decoding emits its labels.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

Merge = tuple[int, int, int]

_NONE = -1


def _column_ranges(
    byte_ids: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and the exclusive end of its subtree's column range.

    A token's subtree holds the tokens built by merging onto its right. They directly follow it, latest merge first,
    so a token and its later extensions are contiguous and a merged token inherits its left part's arcs without a column copy.
    """
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    column, next_column = [0] * vocab_size, 0
    for token in byte_ids:
        column[token], next_column = next_column, next_column + subtree_size[token]
    remaining = subtree_size.copy()
    for left, _, merged in merges:
        remaining[left] -= subtree_size[merged]
        column[merged] = column[left] + remaining[left]
    return column, [start + size for start, size in zip(column, subtree_size)]


def _copy_without_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` without the arcs in columns ``[start, end)``."""
    start_index = bisect_left(state, start)
    end_index = bisect_right(state, end)
    boundaries = [
        boundary
        for boundary, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return state[:start_index] + array(state.typecode, boundaries) + state[end_index:]


class TokenAutomaton(NamedTuple):
    """The automaton's tables, indexed by token id. All states accept, and the start state has an arc for every token.

    All arcs with the same label lead to the same state, ``target[token]``. A state is stored as its transition table
    row, run-length encoded as the columns where arcs stop and resume. Tokens matching the remaining input are found
    through the byte trie ``spelling``, which gives the longest match, and ``shorter``, which links to the next longest.
    """

    labels: list[bytes]
    column: list[int]
    target: list[array]
    spelling: dict[int, int]
    longest: list[int]
    shorter: list[int]

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the automaton from each token's bytes and the (left, right, merged) ids in priority order.

        Construction starts from a single state with a self-loop for every byte. Each merge adds an arc for the
        merged token wherever its two parts could be consecutive, and redirects the left part's arcs to a copy of
        their target state that has no arc for the right part.
        """
        reachable = {token for token, label in enumerate(labels) if len(label) == 1}
        defined = set(reachable)
        for left, right, merged in merges:
            if merged in defined or not defined.issuperset((left, right)):
                raise ValueError(
                    "Each merge must make a new token out of bytes or the results of earlier merges"
                )
            defined.add(merged)
        if len(reachable) != 256:
            raise ValueError("Every byte must have exactly one token")

        column, subtree_end = _column_ranges(sorted(reachable), merges, len(labels))
        target = [array("H" if len(labels) < 1 << 16 else "I")] * len(labels)
        for left, right, merged in merges:
            if (
                left in reachable
                and right in reachable
                and bisect_right(target[left], column[right]) % 2 == 0
            ):
                reachable.add(merged)
                target[merged] = target[right]
                target[left] = _copy_without_arcs(
                    target[left], column[right], subtree_end[right]
                )
            subtree_end[left] = column[merged]

        trie = {}
        longest = [_NONE]
        shorter = [_NONE] * len(labels)
        for token in sorted(reachable, key=labels.__getitem__):
            node = 0
            for byte in labels[token]:
                parent = node
                node = trie.setdefault(node << 8 | byte, len(longest))
                if node == len(longest):
                    longest.append(longest[parent])
            shorter[token], longest[node] = longest[node], token
        return cls(list(labels), column, target, trie, longest, shorter)

    def encode(self, word: bytes) -> list[int]:
        """Encode a word as token ids. Only one path reaches each byte offset, so the search takes linear time."""
        labels, column, target, trie, longest, shorter = self
        path: list[int] = []
        pos, end = 0, len(word)
        while pos < end:
            node, lookahead = 0, pos
            while lookahead < end and (child := trie.get(node << 8 | word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest[node]
            while path and bisect_right(target[path[-1]], column[token]) % 2:
                while shorter[token] == _NONE:
                    token = path.pop()
                    pos -= len(labels[token])
                token = shorter[token]
            path.append(token)
            pos += len(labels[token])
        return path

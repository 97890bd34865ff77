"""A segment tree over a text's pre-tokens that maintains an exact token count under edits.

Byte-pair encoding processes each pre-token independently, and a pre-token never spans a word and the whitespace
after it. A text can therefore be split at those boundaries into leaves whose token counts are additive. A split
point depends only on its two adjacent characters, so an edit needs no further context.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

LEAF_CHARS = 256

# Rebuild the tree when edits grow a single leaf to more than this many leaves' worth of text.
_MAX_GROWTH = 4
# Split before whitespace that follows a word, and before CJK punctuation, since those scripts do not use spaces.
_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\n\r]|(?<=[^\W_])[。，、]")

CountTokens = Callable[[str], int]


class Edit(NamedTuple):
    """A replacement of the characters in ``[start, end)``."""

    start: int
    end: int
    replacement: str


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, their character range, and the edits within that range."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def apply_text_edits(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with the edits applied. Edits must be sorted and non-overlapping."""
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


def _iter_leaf_counts(
    text: str, count_tokens: CountTokens
) -> Iterator[tuple[int, int]]:
    """Split text into leaves at pre-token boundaries and yield each leaf's character and token counts."""
    start = 0
    while start < len(text):
        boundary = _SPLIT_PATTERN.search(text, start + LEAF_CHARS)
        end = boundary.start() if boundary else len(text)
        yield end - start, count_tokens(text[start:end])
        start = end


@dataclass
class TokenTree:
    """Character and token counts per subtree. Node 1 is the root, and node n has children 2n and 2n + 1.

    The second half of each list holds the leaves, some of which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, count_tokens: CountTokens) -> TokenTree:
        """Build a tree by encoding the full text."""
        tree = cls([], [])
        tree._lay_out(list(_iter_leaf_counts(text, count_tokens)))
        return tree

    @property
    def n_chars(self) -> int:
        """The length of the text."""
        return self.chars[1]

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the text."""
        return self.tokens[1]

    def update(
        self, text: str, edits: Iterable[Edit], count_tokens: CountTokens
    ) -> int:
        """Update the counts for edits to ``text`` and return the number of re-encoded characters."""
        n_encoded, oversized = 0, {}
        for region in self._touched(edits):
            new_text = apply_text_edits(text, region.edits, region.start, region.end)
            n_encoded += len(new_text)
            leaves, last_index = (
                list(_iter_leaf_counts(new_text, count_tokens)),
                region.last - region.first,
            )
            for i in range(last_index):
                self._set(region.first + i, leaves[i : i + 1])
            self._set(region.last, leaves[last_index:])
            if len(leaves) - last_index > _MAX_GROWTH:
                oversized[region.last] = leaves[last_index:]
        if oversized:
            leaf_nodes = range(len(self.chars) // 2, len(self.chars))
            leaf_groups = (
                oversized.get(node, [(self.chars[node], self.tokens[node])])
                for node in leaf_nodes
            )
            self._lay_out(
                [leaf for leaves in leaf_groups for leaf in leaves if leaf[0]]
            )
        return n_encoded

    def _lay_out(self, leaves: list[tuple[int, int]]) -> None:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        self.chars, self.tokens = (list(column) for column in zip(*padded, strict=True))
        for sums in (self.chars, self.tokens):
            for node in reversed(range(1, width)):
                sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, node: int, leaves: list[tuple[int, int]]) -> None:
        char_delta = sum(chars for chars, _ in leaves) - self.chars[node]
        token_delta = sum(tokens for _, tokens in leaves) - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and that leaf's start offset."""
        offset = max(min(offset, self.n_chars - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def _touched(self, edits: Iterable[Edit]) -> list[_EditRegion]:
        regions: list[_EditRegion] = []
        for edit in edits:
            (first, start), (last, last_start) = self._leaf_at(
                edit.start - 1
            ), self._leaf_at(edit.end)
            if not regions or regions[-1].last < first:
                regions.append(_EditRegion(first, last, start, start, []))
            regions[-1].last, regions[-1].end = last, last_start + self.chars[last]
            regions[-1].edits.append(edit)
        return regions

"""Vectorized word tokenization and n-gram hashing over a text column, without a Python object per word."""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    decode_texts,
    encode_texts,
    sizes_to_offsets,
    ranges,
    mix64,
)

SPACE = ord(" ")

# No letter, mark or digit has a higher code point.
_LAST_CODE_POINT = 0x3FFFF
# The code points from Hiragana to the CJK ideographs, which are written without spaces.
_UNSPACED_FROM, _UNSPACED_TO = 0x3040, 0x9FFF
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


class WordBatch:
    """The words of a batch of texts concatenated in ``units``, an array of bytes or code points.

    Words are indexed across the whole batch. Text ``i`` contains the words in ``[first[i], first[i + 1])``.
    """

    def __init__(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        can_merge: np.ndarray,
    ) -> None:
        is_continuation = np.zeros(len(units) + 1, bool)
        is_continuation[1:-1] = can_merge[1:] & can_merge[:-1]
        is_continuation[offsets] = False
        self._units, self._offsets = units, offsets
        self._starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self._ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.first = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self._units.view(np.uint8), np.zeros(8, np.uint8)])
        int64_view = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
        starts = self._starts * self._units.itemsize
        sizes = (self._ends - self._starts) * self._units.itemsize
        n_chunks = (sizes + 7) >> 3
        chunk_offsets = ranges(np.zeros_like(n_chunks), n_chunks) << 3
        chunks = int64_view[np.repeat(starts, n_chunks) + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(sizes, n_chunks) - chunk_offsets, 8)
        ]
        return mix64(
            np.add.reduceat(
                mix64(chunks + mix64(chunk_offsets)), sizes_to_offsets(n_chunks)[:-1]
            )
            + sizes
        )

    def ngrams(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of ``width`` words within a single text.

        Different seeds produce independent hashes.
        """
        count = max(len(self.hashes) - width + 1, 0)
        hashes = np.zeros(count, np.int64)
        for position, multiplier in enumerate(
            mix64(np.arange(width) + seed * width) | 1
        ):
            hashes += self.hashes[position : position + count] * multiplier
        starts = np.flatnonzero(
            self.rows[:count] == self.rows[width - 1 : width - 1 + count]
        )
        return hashes[starts], starts

    def extent(self, row: int, start_word: int, end_word: int) -> tuple[int, int]:
        """Convert the word range ``[start_word, end_word)`` to byte or code point offsets within a text."""
        base, offset = self.first[row], self._offsets[row]
        return int(self._starts[base + start_word] - offset), int(
            self._ends[base + end_word - 1] - offset
        )


def tokenize_on_whitespace(texts: pa.Array, lower: bool = False) -> WordBatch:
    """Split the bytes of each text on ASCII whitespace, optionally lowercasing A-Z."""
    parts = encode_texts(texts)
    joined = b"".join(parts)
    units = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    in_word = (units != SPACE) & ((units < ord("\t")) | (units > ord("\r")))
    return WordBatch(
        units, sizes_to_offsets([len(part) for part in parts]), in_word, in_word
    )


def build_normalization_table(categories: str) -> np.ndarray:
    """Build a table mapping code points in the given major Unicode categories to lowercase, and others to a space."""
    characters = map(chr, range(_LAST_CODE_POINT + 1))
    normalized = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else SPACE
        for c in characters
    )
    return np.fromiter(normalized, np.uint32)


def normalize_code_points(
    texts: list[str], normalization_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts, and each text's offset."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return normalization_table.take(code_points, mode="clip"), sizes_to_offsets(
        [len(text) for text in texts]
    )


def tokenize_normalized(texts: pa.Array, normalization_table: np.ndarray) -> WordBatch:
    """Normalize texts and split them on spaces. Each ideograph or kana is a separate word."""
    units, offsets = normalize_code_points(decode_texts(texts), normalization_table)
    in_word = units != SPACE
    return WordBatch(
        units,
        offsets,
        in_word,
        in_word & ((units < _UNSPACED_FROM) | (units > _UNSPACED_TO)),
    )

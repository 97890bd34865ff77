"""Brute-force reference implementations of the exact operators, in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

TextsById = dict[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def components(
    texts: TextsById, width: int = 5, threshold_percent: int = 80
) -> list[tuple[int, int, int, int]]:
    """Return each document's id, shingle count, connected component and degree in the Jaccard similarity graph."""
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    adjacency = {}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in doc_shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        adjacency[doc_id] = [
            other_id
            for other_id, n in overlaps.items()
            if 100 * n
            >= threshold_percent * (len(doc_shingles) + len(shingle_sets[other_id]) - n)
        ]

    component_ids = {}
    for root_id in shingle_sets:
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (doc_id, len(doc_shingles), component_ids[doc_id], len(adjacency[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def remove_duplicate_substrings(
    texts: TextsById, width: int = 13
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by an n-gram seen in an earlier document."""
    seen_ngrams, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = sliding_windows(words, width)
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(width)
        }
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in duplicate 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := sliding_windows(words, 8))
    duplicate_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def local_alignment_score(first: list, second: list) -> int:
    """Return the Smith-Waterman score, with 2 for a match and -1 for a mismatch or a gap."""
    scores = defaultdict(int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + (2 if a == b else -1),
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return max(scores.values(), default=0)

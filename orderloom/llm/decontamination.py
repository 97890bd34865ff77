"""Detect training documents that contain verbatim or edited copies of benchmark items.

Matching uses seed-and-extend. Each item's rarest n-grams (its *seeds*) are joined to the document n-grams.
Wherever two seeds of an item match close together, the surrounding passage is aligned with the item at word level.

An n-gram is rare if it appears in few items and its words are infrequent in the corpus. The n-gram's own corpus
frequency is not used, because it would make the most heavily leaked items look the most common.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.alignment import MATCH, smith_waterman
from orderloom.llm.arrays import chunk_by_size, ranges, runs, slice_batches, take
from orderloom.llm.frames import select_id_and_text, stored
from orderloom.llm.words import (
    WordBatch,
    tokenize_normalized,
    build_normalization_table,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import broadcast_if_small

_WORD_CATEGORIES = "LMN"
_WORD_HASH_BUCKETS = 1 << 16
_SEED_FILTER_BUCKETS = 1 << 23
_MAX_HITS_PER_BATCH = 1 << 20

_LEAK_SCHEMA = (
    "doc_id long, item_id long, start long, end long, score long, similarity double"
)
_LEAK_TYPES = {
    **dict.fromkeys(("doc_id", "item_id", "start", "end", "score"), pa.int64()),
    "similarity": pa.float64(),
}


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    The required alignment score equals that of matching ``min_share`` of the item's words, clamped between
    ``min_words`` and ``enough_words`` and capped at the item's length. The seeds are the rarest ``seed_share``
    of the item's n-grams, each ``seed_words`` words long.
    """

    seed_words: int = 3
    seed_share: float = 0.75
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def min_score(self, n_words: int) -> float:
        """Return the alignment score threshold for an item with ``n_words`` words."""
        return MATCH * min(
            max(self.min_share * n_words, self.min_words), self.enough_words, n_words
        )


class _SeedIndex(NamedTuple):
    """Concatenated word hashes and seeds for a block of items, both in item order."""

    item_ids: list[int | None]
    words: np.ndarray
    first_word: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    norm_table = build_normalization_table(_WORD_CATEGORIES)
    counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    for docs in slice_batches(batches):
        counts += np.bincount(
            tokenize_normalized(docs["text"], norm_table).hashes % _WORD_HASH_BUCKETS,
            minlength=_WORD_HASH_BUCKETS,
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the corpus-wide word count for each hash bucket."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(),
        totals["count"].to_numpy(),
        minlength=_WORD_HASH_BUCKETS,
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition items into blocks that each hold at most ``block_bytes`` of text, or a single item."""
    text_bytes, n_blocks = F.sum(F.octet_length("text")), 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        size_checks = items.groupBy(block_id).agg(
            ((text_bytes > block_bytes) & (F.count("*") > 1)).alias("too_large")
        )
        if size_checks.filter("too_large").isEmpty():
            return (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        n_blocks *= 2


def _build_seed_index(
    items: pa.Table, frequencies: np.ndarray, rule: LeakRule
) -> _SeedIndex:
    words = tokenize_normalized(
        items["text"].combine_chunks(), build_normalization_table(_WORD_CATEGORIES)
    )
    ngrams, starts = words.ngrams(rule.seed_words)
    ngrams, starts = take(np.lexsort((starts, ngrams)), ngrams, starts)
    ngrams, starts = take(runs(ngrams, words.rows[starts])[0], ngrams, starts)
    _, n_items = runs(ngrams)
    log_frequencies = np.log1p(frequencies)[words.hashes % _WORD_HASH_BUCKETS]
    frequency_scores = sum(
        log_frequencies[starts + offset] for offset in range(rule.seed_words)
    )

    rarity_order = np.lexsort(
        (frequency_scores, np.repeat(n_items, n_items), words.rows[starts])
    )
    ngrams, item_indices = take(rarity_order, ngrams, words.rows[starts])
    item_starts, n_ngrams = runs(item_indices)
    selected = ranges(item_starts, np.ceil(rule.seed_share * n_ngrams).astype(np.int64))
    return _SeedIndex(
        items["item_id"].to_pylist(),
        words.hashes,
        words.first,
        *take(selected, ngrams, item_indices),
    )


def _find_seed_hits(
    words: WordBatch, index: _SeedIndex, seed_filter: np.ndarray, ngram_size: int
) -> Iterator[list[np.ndarray]]:
    """Join n-grams to seeds and yield each hit's seed index and word offset, in batches of bounded size."""
    ngrams, starts = words.ngrams(ngram_size)
    ngrams, starts = take(seed_filter[ngrams % _SEED_FILTER_BUCKETS], ngrams, starts)
    ngrams, starts = take(np.argsort(ngrams), ngrams, starts)
    first_hit = np.searchsorted(ngrams, index.seeds)
    n_hits = np.searchsorted(ngrams, index.seeds, side="right") - first_hit
    matched_seeds = np.flatnonzero(n_hits)
    item_starts, n_matched = runs(index.seed_items[matched_seeds])
    for chunk in chunk_by_size(
        np.add.reduceat(n_hits[matched_seeds], item_starts), _MAX_HITS_PER_BATCH
    ):
        seeds = matched_seeds[ranges(item_starts[chunk], n_matched[chunk])]
        yield [
            np.repeat(seeds, n_hits[seeds]),
            starts[ranges(first_hit[seeds], n_hits[seeds])],
        ]


def _find_candidate_passages(
    words: WordBatch, index: _SeedIndex, seeds: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Return the item, row and padded word range of each hit cluster with two distinct seeds or an item's only seed."""
    seeds, starts = take(np.lexsort((starts, index.seed_items[seeds])), seeds, starts)
    items = index.seed_items[seeds]
    rows = words.rows[starts]
    margins = 2 * np.diff(index.first_word)[items]
    cluster_starts, n_hits = runs(
        items, rows, np.cumsum(np.diff(starts, prepend=0) > 2 * margins)
    )
    has_multiple_seeds = np.minimum.reduceat(
        seeds, cluster_starts
    ) < np.maximum.reduceat(seeds, cluster_starts)
    cluster_starts, n_hits = take(
        has_multiple_seeds
        | (np.bincount(index.seed_items)[items[cluster_starts]] == 1),
        cluster_starts,
        n_hits,
    )
    items, rows, margins = take(cluster_starts, items, rows, margins)
    passage_starts = np.maximum(starts[cluster_starts] - margins, words.first[rows])
    passage_ends = np.minimum(
        starts[cluster_starts + n_hits - 1] + margins, words.first[rows + 1]
    )
    return zip(
        items.tolist(),
        rows.tolist(),
        passage_starts.tolist(),
        passage_ends.tolist(),
        strict=True,
    )


def _scan_for_leaks(
    texts: DataFrame, seed_index: _SeedIndex, rule: LeakRule
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(tuple(seed_index))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _SeedIndex(*broadcast_index.value)
        norm_table = build_normalization_table(_WORD_CATEGORIES)
        seed_filter = np.zeros(_SEED_FILTER_BUCKETS, bool)
        seed_filter[index.seeds % _SEED_FILTER_BUCKETS] = True
        for docs in slice_batches(batches):
            words, leaks = tokenize_normalized(docs["text"], norm_table), []
            for hits in _find_seed_hits(words, index, seed_filter, rule.seed_words):
                for item, row, start, end in _find_candidate_passages(
                    words, index, *hits
                ):
                    item_words = index.words[
                        index.first_word[item] : index.first_word[item + 1]
                    ]
                    score, *word_span = smith_waterman(
                        item_words, words.hashes[start:end]
                    )
                    if score >= math.ceil(rule.min_score(len(item_words))):
                        char_span = words.extent(
                            row,
                            *(
                                start - words.first[row] + offset
                                for offset in word_span
                            ),
                        )
                        ids = docs["doc_id"][row].as_py(), index.item_ids[item]
                        leaks.append(
                            (*ids, *char_span, score, score / (MATCH * len(item_words)))
                        )
            yield pa.RecordBatch.from_struct_array(
                pa.array(leaks, pa.struct(_LEAK_TYPES))
            )

    return texts.mapInArrow(scan_partition, _LEAK_SCHEMA)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per passage in ``docs`` that matches a benchmark item in ``items`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the ``start`` and ``end`` character offsets, the alignment
    ``score``, and ``similarity`` (1 for an exact copy of the whole item). Case and punctuation are ignored. Items
    are broadcast in blocks of ``block_bytes``. The corpus is scanned once per block and is never shuffled.

    Null or empty texts and items shorter than a seed never match. Long texts are not truncated. Items are
    deduplicated but documents are not, and null ids are preserved. Ties between alignments in a passage
    go to the first. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    items = stored(
        select_id_and_text(items, "item_id").filter(F.col("text") != "").distinct(),
        "items",
    )
    frequencies = _compute_word_frequencies(texts)
    indexes = (
        _build_seed_index(block, frequencies, rule)
        for block in _iter_item_blocks(items, block_bytes)
    )
    return union_all(
        stored(_scan_for_leaks(texts, index, rule), "leaks") for index in indexes
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak, using a null-safe anti join. All columns are preserved."""
    leaks = find_leaks(docs, items, rule)
    return docs.join(
        broadcast_if_small(leaks.select("doc_id")),
        docs.doc_id.eqNullSafe(leaks.doc_id),
        "left_anti",
    )

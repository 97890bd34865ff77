"""Represent each document by the posting lists of its shingles.

Shingles that occur in exactly the same documents share a posting list, and a shingle unique to one document
cannot contribute to any overlap. A set of thousands of shingles therefore reduces to a few lists, each weighted
by its shingle count, and the overlap of two documents is exactly the total weight of the lists containing both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    is_duplicate,
    to_list_array,
    join_indices,
    sizes_to_offsets,
    ranges,
    runs,
    mix64,
    take,
)
from orderloom.llm.exchange import Columns, exchange
from orderloom.llm.words import tokenize_on_whitespace


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct (shingle hash, row) pairs. A non-empty text under ``width`` words is one shingle."""
    words = tokenize_on_whitespace(texts, lower=True)
    hashes, starts = words.ngrams(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    counts = words.counts[short_rows]
    positional_hashes = mix64(
        words.hashes[ranges(words.first[short_rows], counts)]
        + ranges(np.zeros_like(counts), counts)
    )
    hashes = np.concatenate(
        [hashes, np.add.reduceat(positional_hashes, sizes_to_offsets(counts)[:-1])]
    )
    hashes, rows = take(
        np.argsort(hashes, kind="stable"),
        hashes,
        np.concatenate([words.rows[starts], short_rows]),
    )
    return take(runs(hashes, rows)[0], hashes, rows)


@dataclass(frozen=True)
class _PostingListSteps:
    """Build posting lists. A list's ID is the sum of its row hashes, so it can be merged from per-batch partial sums.

    Each partial sum is shuffled as its first row plus the hash sum of the rest, which is 0 for nearly every shingle.
    """

    width: int
    min_percent: int

    note_columns = 5
    answer_columns = 6
    schema = "row_id long, doc_id long, n_shingles long, lists array<long>, weights array<long>, leaders array<long>"

    def summarize(
        self, docs: pa.RecordBatch, batch_id: int
    ) -> tuple[np.ndarray, Columns, Columns]:
        shingles, rows = _shingles(docs["text"], self.width)
        run_starts, doc_freqs = runs(shingles)
        row_hashes = mix64(batch_id + rows)
        partial_sums = np.add.reduceat(row_hashes, run_starts)
        entries = [
            shingles[run_starts],
            rows[run_starts],
            partial_sums - row_hashes[run_starts],
            doc_freqs,
        ]

        shared_sums, member_rows = take(
            np.repeat(doc_freqs > 1, doc_freqs),
            np.repeat(partial_sums, doc_freqs),
            rows,
        )
        shared_sums, member_rows = take(
            np.lexsort((member_rows, shared_sums)), shared_sums, member_rows
        )
        local_state = [
            docs["doc_id"].fill_null(0).to_numpy(),
            docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
            np.bincount(rows, minlength=len(docs)),
            *take(runs(shared_sums, member_rows)[0], shared_sums, member_rows),
        ]
        return mix64(entries[0]), entries, local_state

    def answer(
        self, batch_ids: np.ndarray, entries: Columns
    ) -> tuple[np.ndarray, Columns]:
        shingles, _, _, doc_freqs = entries
        shared = np.flatnonzero(is_duplicate(shingles) | (doc_freqs > 1))
        batch_ids, shingles, first_rows, rest_sums, doc_freqs = take(
            shared[np.argsort(shingles[shared])], batch_ids, *entries
        )
        run_starts, n_partials = runs(shingles)
        list_ids = np.repeat(
            np.add.reduceat(mix64(batch_ids + first_rows) + rest_sums, run_starts),
            n_partials,
        )
        lengths = np.repeat(np.add.reduceat(doc_freqs, run_starts), n_partials)
        min_row_ids = np.repeat(
            np.minimum.reduceat(batch_ids + first_rows, run_starts), n_partials
        )

        order = np.lexsort((list_ids, batch_ids))
        starts, weights = runs(batch_ids[order], list_ids[order])
        batch_ids, *responses = take(
            order[starts],
            batch_ids,
            list_ids,
            lengths,
            min_row_ids,
            first_rows,
            rest_sums,
        )
        return batch_ids, [weights, *responses]

    def resolve(
        self, batch_id: int, local_state: Columns, responses: Columns
    ) -> pa.Table:
        doc_ids, is_null_id, n_shingles, shared_sums, member_rows = local_state
        weights, *list_columns = take(np.argsort(responses[1]), *responses)
        run_starts, _ = runs(list_columns[0])
        list_ids, lengths, min_row_ids, first_rows, rest_sums = take(
            run_starts, *list_columns
        )
        weights = np.add.reduceat(weights, run_starts)

        member_idx, multi_row_idx = join_indices(
            shared_sums, mix64(batch_id + first_rows) + rest_sums
        )
        single_row_idx = np.flatnonzero(rest_sums == 0)
        rows = np.concatenate([member_rows[member_idx], first_rows[single_row_idx]])
        list_idx = np.concatenate([multi_row_idx, single_row_idx])
        n_shared = np.bincount(rows, weights[list_idx], minlength=len(n_shingles))
        is_candidate = (100 * n_shared >= self.min_percent * n_shingles) & (
            is_null_id == 0
        )
        rows, list_idx = take(is_candidate[rows], rows, list_idx)
        list_idx = list_idx[np.lexsort((list_ids[list_idx], lengths[list_idx], rows))]
        n_lists = np.bincount(rows, minlength=len(n_shingles))
        return pa.table(
            {
                "row_id": batch_id + np.arange(len(n_shingles)),
                "doc_id": pa.array(doc_ids, mask=is_null_id != 0),
                "n_shingles": n_shingles,
                "lists": to_list_array(list_ids[list_idx], n_lists),
                "weights": to_list_array(weights[list_idx], n_lists),
                "leaders": to_list_array(min_row_ids[list_idx], n_lists),
            }
        )


def shingle_lists(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return a unique ``row_id``, ``doc_id``, ``n_shingles`` and three parallel arrays for each row of ``texts``.

    ``lists`` holds the IDs of the posting lists shared with other rows, shortest first in a globally consistent
    order. ``weights`` holds each list's shingle count and ``leaders`` its minimum ``row_id``. The arrays are
    empty if the row has a null ID or shares less than ``min_percent`` of its shingles.
    """
    return exchange(texts, _PostingListSteps(width, min_percent))

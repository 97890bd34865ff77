"""Generate candidate matches between document spans and earlier passages for substring deduplication."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.arrays import is_duplicate, join_indices, ranges, runs, mix64, take
from orderloom.llm.exchange import Columns, exchange
from orderloom.llm.words import tokenize_on_whitespace

# Long source documents are split into chunks of this many words so that each fits in a reference shard.
SOURCE_WORDS = 20_000

# The low bits of an n-gram's position hold its word offset. The high bits distinguish a batch's rows with the same ID.
_OFFSET_BITS = 32


@dataclass(frozen=True)
class _CandidateMatchSteps:
    width: int

    note_columns = answer_columns = 4
    schema = "doc_id long, start long, end long, source long, source_id long, source_start long, source_end long"

    def summarize(
        self, docs: pa.RecordBatch, batch_id: int
    ) -> tuple[np.ndarray, Columns, Columns]:
        words = tokenize_on_whitespace(docs["text"])
        ids = docs["doc_id"].to_numpy()
        fingerprints, starts = words.ngrams(self.width)
        rows = words.rows[starts]
        rows_per_id = runs(ids)[1]
        base_offsets = words.first[:-1] - (
            ranges(np.zeros_like(rows_per_id), rows_per_id) << _OFFSET_BITS
        )
        doc_ids = ids[rows]
        positions = starts - base_offsets[rows]

        _, unique_idx, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        first_idx = unique_idx[inverse]
        is_first = first_idx == np.arange(len(first_idx))
        local_state = [
            *take(~is_first, doc_ids, positions),
            *take(first_idx[~is_first], doc_ids, positions),
        ]
        # Partition by a second hash so that fingerprints only need to be unique within a bucket.
        partition_keys, _ = words.ngrams(self.width, seed=1)
        return (
            partition_keys[is_first],
            take(is_first, fingerprints, doc_ids, positions),
            local_state,
        )

    def answer(
        self, batch_ids: np.ndarray, entries: Columns
    ) -> tuple[np.ndarray, Columns]:
        batch_ids, *entries = take(is_duplicate(entries[0]), batch_ids, *entries)
        batch_ids, fingerprints, doc_ids, positions = take(
            np.lexsort(entries[::-1]), batch_ids, *entries
        )
        source_ids, source_positions = take(
            np.repeat(*runs(fingerprints)), doc_ids, positions
        )
        batch_ids, *responses = take(
            source_ids < doc_ids,
            batch_ids,
            doc_ids,
            positions,
            source_ids,
            source_positions,
        )
        return batch_ids, responses

    def resolve(
        self, batch_id: int, local_state: Columns, responses: Columns
    ) -> pa.Table:
        response_keys = mix64(responses[0]) + responses[1]
        order = np.argsort(response_keys)
        _, _, source_ids, source_positions = local_state
        response_idx, local_idx = join_indices(
            response_keys[order], mix64(source_ids) + source_positions
        )
        source_ids[local_idx], source_positions[local_idx] = take(
            order[response_idx], *responses[2:]
        )
        doc_ids, positions, source_ids, source_positions = np.concatenate(
            [local_state, responses], axis=1
        )
        offsets = positions % (1 << _OFFSET_BITS)
        source_offsets = source_positions % (1 << _OFFSET_BITS)
        return self._join_windows(
            *take(source_ids < doc_ids, doc_ids, offsets, source_ids, source_offsets)
        )

    def _join_windows(self, *windows: np.ndarray) -> pa.Table:
        doc_ids, offsets, source_ids, source_offsets = windows
        chunk_keys = mix64(source_ids) + source_offsets // SOURCE_WORDS
        order = np.lexsort((offsets, chunk_keys, doc_ids))
        chunk_keys, doc_ids, offsets, source_ids, source_offsets = take(
            order, chunk_keys, *windows
        )
        run_starts, _ = runs(
            doc_ids, chunk_keys, np.cumsum(np.diff(offsets, prepend=0) > self.width)
        )
        return pa.table(
            {
                "doc_id": doc_ids[run_starts],
                "start": offsets[run_starts],
                "end": np.maximum.reduceat(offsets, run_starts) + self.width,
                "source": chunk_keys[run_starts],
                "source_id": source_ids[run_starts],
                "source_start": np.minimum.reduceat(source_offsets, run_starts),
                "source_end": np.maximum.reduceat(source_offsets, run_starts)
                + self.width,
            }
        )


def repeat_leads(texts: DataFrame, width: int) -> DataFrame:
    """Pair word ranges (``doc_id``, ``start``, ``end``) with candidate matching ranges in earlier documents.

    Every n-gram of ``width`` words that also occurs in an earlier document is covered by a range whose source range
    (``source_id``, ``source_start``, ``source_end``) contains its first occurrence. ``source`` identifies the
    chunk of the source document. N-grams are compared by fingerprint only, and IDs must not be null.
    """
    return exchange(texts, _CandidateMatchSteps(width))

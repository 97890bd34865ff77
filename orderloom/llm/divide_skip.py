"""T-occurrence search: find the records that appear in posting lists with a total weight of at least T.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (ICDE 2008). A list of weight w represents w tokens with identical posting lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's estimated cost of a binary search probe, relative to one merge step.
_PROBE_COST = 0.0085
_MAX_PROBES_PER_BATCH = 1 << 20


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    record_range: range,
) -> Iterator[tuple[int, int, int]]:
    """Heap-merge sorted lists into (record, weight, first list index), skipping records weighted below ``threshold``."""
    heap: list[tuple[int, int, int]] = []
    popped = [(0, list_idx, 0) for list_idx in range(len(posting_lists))]
    target = record_range.start
    while True:
        for _, list_idx, pos in popped:
            if (pos := bisect_left(posting_lists[list_idx], target, pos)) < len(
                posting_lists[list_idx]
            ):
                heappush(heap, (posting_lists[list_idx][pos], list_idx, pos))
        if not heap or heap[0][0] >= record_range.stop:
            return
        record, first_list, _ = heap[0]
        popped, weight = [], 0
        while heap and (
            heap[0][0] == record or weight + weights[heap[0][1]] < threshold
        ):
            weight += weights[heap[0][1]]
            popped.append(heappop(heap))
        if weight >= threshold:
            yield record, weight, first_list
            target = record + 1
        else:
            # Records before the top of the heap appear only in the popped lists, so they cannot reach the threshold.
            target = heap[0][0] if heap else record_range.stop


class InvertedIndex:
    """Sorted posting lists of record numbers, built from (list id, record) pairs."""

    def __init__(self, list_ids: np.ndarray, records: np.ndarray) -> None:
        self._ids, list_indices = np.unique(list_ids, return_inverse=True)
        self._stride = int(records.max()) + 1
        self._postings = np.sort(list_indices * self._stride + records)
        self._records = memoryview(self._postings % self._stride)
        self._bounds = np.searchsorted(
            self._postings, np.arange(len(self._ids) + 1) * self._stride
        )

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        is_owned: np.ndarray,
        threshold: int,
        record_range: range,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the records in ``record_range`` that overlap the query by at least ``threshold``, and their overlaps.

        The query's lists must be ordered shortest first. A record is skipped unless the first list containing it
        is flagged in ``is_owned``, which lets callers partition the records across several searches.
        """
        list_indices = np.minimum(
            np.searchsorted(self._ids, list_ids), len(self._ids) - 1
        )
        is_indexed = self._ids[list_indices] == list_ids
        list_indices, weights, is_owned = (
            list_indices[is_indexed],
            weights[is_indexed],
            is_owned[is_indexed],
        )

        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(self._stride) + 1)
        )
        n_short = np.count_nonzero(np.cumsum(weights[::-1]) > max_long_weight)
        short_lists = [
            self._records[self._bounds[i] : self._bounds[i + 1]]
            for i in list_indices[:n_short]
        ]
        merged = merge_skip(
            short_lists,
            weights[:n_short].tolist(),
            threshold - int(weights[n_short:].sum()),
            record_range,
        )
        candidates = [
            (record, weight)
            for record, weight, first_list in merged
            if is_owned[first_list]
        ]
        records, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T

        step = max(_MAX_PROBES_PER_BATCH // (len(records) + 1), 1)
        for start in range(n_short, len(list_indices), step):
            overlaps += weights[start : start + step] @ self._probe(
                list_indices[start : start + step], records
            )
        return records[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _probe(self, list_indices: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Use binary search to check whether each list (row) contains each record (column)."""
        probe_keys = list_indices[:, None] * self._stride + records
        return (
            self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            == probe_keys
        )

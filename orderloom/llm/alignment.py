"""Local alignment of two word sequences using the Smith-Waterman algorithm."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell is packed as score * _SCORE_UNIT + alignment start offset, so no traceback is needed.
_SCORE_UNIT = 1 << 32


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, start, end) of the best local alignment in the passage. Keeps only one matrix row in memory."""
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_UNIT
    row, best = zero_score_row, zero_score_row.copy()
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(row + GAP * _SCORE_UNIT, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // _SCORE_UNIT))
    return *divmod(int(best[end]), _SCORE_UNIT), end

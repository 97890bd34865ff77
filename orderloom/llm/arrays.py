"""NumPy and Arrow utilities shared by the operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.view(np.uint64) + np.uint64(_GAMMA)
    bits ^= bits >> 30
    bits *= np.uint64(_FIRST_FACTOR)
    bits ^= bits >> 27
    bits *= np.uint64(_SECOND_FACTOR)
    bits ^= bits >> 31
    return bits.view(np.int64)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def take(indexer: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Select the same rows from each column, by index array or boolean mask."""
    return [column[indexer] for column in columns]


def join_indices(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays and return each match's index in ``sorted_keys`` and in ``probe_keys``."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    match_counts = np.searchsorted(sorted_keys, probe_keys, side="right") - starts
    return ranges(starts, match_counts), np.repeat(
        np.arange(len(probe_keys)), match_counts
    )


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of all keys that occur more than once."""
    order = np.argsort(keys)
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(keys), bool)
    mask[order[tie_indices]] = mask[order[tie_indices + 1]] = True
    return mask


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last element, is below ``limit``."""
    starts, _ = runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes to keep intermediate arrays small. Texts are never split."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices with about ``limit`` bytes in the ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"], limit)
    )


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """Return each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the size of each list."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)

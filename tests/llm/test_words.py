"""Tests that vectorized tokenization and hashing match a word-by-word reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.arrays import slice_batches
from orderloom.llm.words import (
    tokenize_normalized,
    build_normalization_table,
    tokenize_on_whitespace,
)
from tests.llm.brute_force import sliding_windows, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\t", "\n", "\x0b", "\x00", "\x1f", "\xa0", "a", "A", "é", "😀", "eightlen"]
)
COLUMNS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(COLUMNS, st.integers(1, 4))
def test_ngram_hashes_are_consistent_and_collision_free(texts, width):
    words = tokenize_on_whitespace(pa.array(texts, pa.string()))
    ngrams = [
        ngram for text in texts for ngram in sliding_windows(split_words(text), width)
    ]
    hashes = words.ngrams(width)[0].tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_normalization_ignores_case_and_punctuation_and_splits_ideographs():
    words = tokenize_normalized(
        pa.array(["“Élan”—VITAL, 42", "élan vital 42", "東京abc"]),
        build_normalization_table("LMN"),
    )
    assert words.counts.tolist() == [3, 3, 3]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert words.extent(0, 0, 2) == (1, 12)


def test_slice_batches_does_not_split_texts():
    texts = ["a" * 5, None, "b" * 50, "", "c" * 9, "d"]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], limit=10)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts

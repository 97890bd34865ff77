"""Per-document word, character and repetition counts, implemented as built-in Spark expressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import named_struct
from orderloom.llm.frames import let

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Uppercase letters, digits and prose punctuation. The other three classes are other letters, whitespace and the rest.
_RARE_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。，、""")
N_CLASSES = len(_RARE_CLASSES) + 3


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_whitespace(text: Column) -> Column:
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return text


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _ngram_hashes(words: Column, width: int) -> Column:
    """Hash the n-gram starting at each word by combining the hashes of its halves. ``width`` must be a power of 2."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted, lambda left, right: F.xxhash64(left, right)
        )

    return let(_ngram_hashes(words, width // 2), combine_halves)


def _count_words_in_duplicate_ngrams(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash check avoids sorting the n-grams for most texts."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))

    def ngram_at(start: Column) -> Column:
        return named_struct(
            wording=F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS)), start=start
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.wording == F.get(ngrams, i - 1).wording) | (
                ngram.wording == F.get(ngrams, i + 1).wording
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def add_coverage(acc: Column, start: Column) -> Column:
        return named_struct(
            covered=acc.covered + F.least(start - acc.last, F.lit(WINDOW_WORDS)),
            last=start,
        )

    initial = named_struct(covered=F.lit(0), last=F.lit(-WINDOW_WORDS))
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(_count_duplicates(_ngram_hashes(words, WINDOW_WORDS)) == 0, 0)
        .otherwise(
            F.aggregate(
                let(F.sort_array(F.transform(starts, ngram_at)), find_duplicate_starts),
                initial,
                add_coverage,
            ).covered
        )
    )


def _append_remainder(counts: Column, of: Column) -> Column:
    return let(counts, lambda arr: F.array_append(arr, (of - total(arr)).cast("int")))


def _word_counts(words: Column, common_words: Column) -> Column:
    def count_common_words(candidates: Column) -> Column:
        return F.transform(
            common_words,
            lambda word: F.size(candidates) - F.size(F.array_remove(candidates, word)),
        )

    max_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    short_words = let(
        max_bytes,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    return _append_remainder(let(short_words, count_common_words), of=F.size(words))


def text_statistics(text: Column, common_words: Column) -> Column:
    """Return a struct of counts over the full text, treating null as empty. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: words and the code points in them
    * ``n_symbols``: characters in ``SYMBOLS``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words in duplicate n-grams of ``WINDOW_WORDS`` words, including the first occurrence
    * ``class_counts``: lowercase letters, whitespace, uppercase letters, digits, punctuation and other characters
    * ``word_counts``: one count for each of ``common_words``, followed by the count of all other words
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, word_chars: Column, rare_chars: Column) -> Column:
        """Build the struct. ``word_chars`` omits whitespace; the much shorter ``rare_chars`` also omits lowercase."""
        scalar_counts = {
            "n_words": F.size(words),
            "word_chars": F.length(word_chars),
            "n_symbols": F.regexp_count(rare_chars, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
            ),
            "n_repeat_words": _count_words_in_duplicate_ngrams(words),
        }
        frequent_counts = F.length(word_chars) - F.length(rare_chars), F.length(
            text
        ) - F.length(word_chars)
        rare_counts = (
            F.regexp_count(rare_chars, F.lit(f"[{char_class}]"))
            for char_class in _RARE_CLASSES
        )
        return named_struct(
            **{name: count.cast("bigint") for name, count in scalar_counts.items()},
            class_counts=_append_remainder(
                F.array(*frequent_counts, *rare_counts), of=F.length(text)
            ),
            word_counts=_word_counts(words, common_words),
        )

    def compute_stats(words: Column, word_chars: Column) -> Column:
        rare_chars = F.regexp_replace(
            F.regexp_replace(word_chars, r"\p{Ll}+", ""), r"[\p{Lo}\p{Lm}\p{M}]+", ""
        )
        return let(rare_chars, partial(build_counts, words, word_chars))

    return let(
        split_words(text),
        lambda words: let(F.concat_ws("", words), partial(compute_stats, words)),
    )

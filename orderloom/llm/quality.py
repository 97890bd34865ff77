"""Score document quality by comparing character class and common word distributions with per-language references.

All-caps text, symbol spam and tables skew the character classes, while keyword lists lack common words. Both
increase the Jensen-Shannon distance from the reference histogram. Only built-in Spark functions are used.

Only ``common_words`` and ``profile_documents`` scan the text. References and results are computed from the compact
profiles, so thresholds can be tuned without another scan, and the references can come from a trusted corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import is_true, named_struct
from orderloom.llm.frames import let, stored, unique_column_name, with_fields
from orderloom.llm.text_statistics import N_CLASSES, text_statistics, total, split_words
from orderloom.operators.joins import broadcast_if_small, skew_join

# Key of the corpus-wide reference, used as the fallback for documents with a null language.
ANY_LANGUAGE = "*"


@dataclass(frozen=True)
class QualityRule:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules are ``min_words`` and ``max_repeat_percent``. Each distance is only computed for texts of a
    minimum length, and its threshold is relaxed by the sampling noise expected for the text's word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    min_chars_measured: int = 80
    max_word_distance: float = 0.24
    min_words_measured: int = 40


def _language() -> Column:
    return F.col("lang").cast("string")


def _with_fields_by_language(
    df: DataFrame, lookup_df: DataFrame, fields_fn: Callable[[Column], Column]
) -> DataFrame:
    """Join ``lookup_df`` on ``lang`` and add the fields that ``fields_fn`` computes from the matched row's struct."""
    join_key = unique_column_name(df, "language")
    struct_col = unique_column_name(df, "of_language")
    keyed = lookup_df.select(
        _language().alias(join_key), F.struct("*").alias(struct_col)
    )
    joined = skew_join(
        df.withColumn(join_key, F.coalesce(_language(), F.lit(ANY_LANGUAGE))),
        broadcast_if_small(keyed),
        join_key,
    )
    return with_fields(joined, fields_fn(F.col(struct_col))).drop(join_key, struct_col)


def common_words(docs: DataFrame, count: int = 16) -> DataFrame:
    """Return the ``count`` most frequent alphabetic ``words`` per ``lang``, breaking ties lexicographically."""
    words = docs.select(
        _language().alias("lang"), F.explode(split_words(F.col("text"))).alias("word")
    )
    counts = words.filter(F.col("lang").isNotNull()).groupBy("lang", "word").count()
    # Referencing the count prevents predicate pushdown, so the regex runs per distinct word, not per occurrence.
    alphabetic = counts.filter(
        F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+$"), F.col("count")).isNotNull()
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives an entire vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = alphabetic.withColumn("rank", rank).filter(F.col("rank") <= count)
    return stored(
        top_words.groupBy("lang").agg(
            F.sort_array(F.collect_list("word")).alias("words")
        ),
        "common-words",
    )


def profile_documents(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``text_statistics`` for each full ``text``, using the ``common_words`` of its ``lang``.

    All counts are 0 for null and empty texts. ``word_counts`` is null for languages without common words.
    All rows are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    return _with_fields_by_language(
        docs,
        vocab,
        lambda row: text_statistics(F.col("text").cast("string"), row.words),
    )


def language_references(profiles: DataFrame) -> DataFrame:
    """Compute median ``class_shares`` and total ``word_counts`` per ``lang``, plus an ``ANY_LANGUAGE`` row.

    Taking the median across documents makes the shares robust to low-quality outliers. Shares are rounded
    first to keep the aggregation state of the exact median small.
    """
    counts = F.col("class_counts")
    medians = (
        F.median(F.round(F.try_divide(counts[i], total(counts)), 3))
        for i in range(N_CLASSES)
    )
    languages = F.explode(F.array_compact(F.array(_language(), F.lit(ANY_LANGUAGE))))
    by_language = profiles.select(counts, languages.alias("lang")).groupBy("lang")
    class_shares = by_language.agg(F.array(*medians).alias("class_shares"))
    word_counts = (
        profiles.select(
            _language().alias("lang"), F.posexplode("word_counts").alias("bin", "count")
        )
        .groupBy("lang", "bin")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin", "count")))["count"].alias(
                "word_counts"
            )
        )
    )
    return stored(class_shares.join(word_counts, "lang", "left"), "language-references")


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance from 0 (proportional histograms) to 1 (disjoint), or null if either is null or all zeros."""

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram),
            lambda n: F.transform(histogram, lambda count: F.try_divide(count, n)),
        )

    def divergence_term(p: Column, q: Column) -> Column:
        p_term, q_term = (
            F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
            for prob in (p, q)
        )
        return (p_term + q_term) / 2

    return F.sqrt(
        F.abs(
            total(F.zip_with(normalize(counts), normalize(reference), divergence_term))
        )
    )


def evaluate_quality(
    profiles: DataFrame, references: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Add ``char_distance``, ``word_distance``, ``base_failed`` and ``kept`` to profiles.

    A document is kept if it passes the base rules and both distances from its ``lang`` reference are within
    their thresholds (inclusive). A distance is null, and ignored, if the text is too short or the language has
    no reference. A null ``lang`` falls back to ``ANY_LANGUAGE``. Null and empty texts fail the base rules.
    All rows are returned, and existing columns with the output names are overwritten.
    """
    n_words = F.col("n_words")
    class_counts = F.col("class_counts")
    word_counts = F.col("word_counts")
    base_failed = (n_words < rule.min_words) | (
        100 * F.col("n_repeat_words") > rule.max_repeat_percent * n_words
    )

    def is_outlier(distance: Column, threshold: float, histogram: Column) -> Column:
        # Characters within a word are not independent, so the word count is the sample size for both histograms.
        sampling_noise = F.try_divide(F.size(histogram) - 1, 8 * math.log(2) * n_words)
        return is_true(distance**2 > threshold**2 + sampling_noise)

    def evaluate(reference: Column) -> Column:
        has_enough_chars = total(class_counts) >= rule.min_chars_measured
        char_dist = F.when(
            has_enough_chars,
            jensen_shannon_distance(class_counts, reference.class_shares),
        )
        word_dist = F.when(
            n_words >= rule.min_words_measured,
            jensen_shannon_distance(word_counts, reference.word_counts),
        )
        is_char_outlier = is_outlier(char_dist, rule.max_char_distance, class_counts)
        passed = ~(
            base_failed
            | is_char_outlier
            | is_outlier(word_dist, rule.max_word_distance, word_counts)
        )
        return named_struct(
            char_distance=char_dist,
            word_distance=word_dist,
            base_failed=base_failed,
            kept=passed,
        )

    return _with_fields_by_language(profiles, references, evaluate)

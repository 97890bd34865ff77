"""Tests that text statistics match brute force and that divergence detects synthetic low-quality text."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.frames import stored
from orderloom.llm.quality import (
    common_words,
    jensen_shannon_distance,
    evaluate_quality,
    language_references,
    profile_documents,
)
from tests.llm import brute_force
from tests.llm.samples import make_numbered_text, generate_prose, table
from tests.support.comparison import physical_plan, values

LABELLED_SCHEMA = "doc_id long, text string, lang string"
COMMON_WORDS_SCHEMA = "lang string, words array<string>"


def score_documents(docs):
    profiles = stored(profile_documents(docs, common_words(docs)), "profiles")
    return evaluate_quality(profiles, language_references(profiles))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a\n",
        "b\t",
        "é#",
        "😀\x0c",
        "\n",
        " \r",
        "\xa0",
        "<|>",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 11)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        f"{make_numbered_text(0, 100_000)} {make_numbered_text(500, 510)}",
        "x\n" * 30_000,
    ]
    docs = table(
        spark, [(n, text, None) for n, text in enumerate(texts)], LABELLED_SCHEMA
    )
    profiles = profile_documents(docs, table(spark, [], COMMON_WORDS_SCHEMA))
    actual = values(
        profiles,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (n, *brute_force.text_statistics(text)) for n, text in enumerate(texts)
    ]
    assert "Python" not in physical_plan(profiles)


def test_histograms_and_common_word_tie_breaking(spark):
    docs = table(
        spark, [(1, "to be to be or Or, 42 42 42 | 東", "en")], LABELLED_SCHEMA
    )
    top_words = common_words(docs, count=3)
    assert values(top_words, "words") == [["be", "or", "to"]]
    profile = profile_documents(docs, top_words).first()
    assert (profile.class_counts, profile.word_counts) == (
        [12, 10, 1, 6, 1, 1],
        [2, 1, 2, 6],
    )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 9]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    distances = table(spark, pairs, "p array<int>, q array<int>").select(
        jensen_shannon_distance(F.col("p"), F.col("q"))
    )
    assert [row[0] for row in distances.collect()] == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_rejects_low_quality_text_and_keeps_prose(spark):
    words = generate_prose(99, 300).split()
    low_quality_rows = [
        (" ".join(words).upper(), "en"),
        ("$$$ ".join(words), "en"),
        (" | ".join(words), "en"),
        (" ".join(word for word in words if len(word) > 4), "en"),
        (generate_prose(99, 300, "fi"), "en"),
        ("!! ".join(words), None),
    ]
    clean_rows = [
        (generate_prose(n, 20 + 5 * n, lang), lang)
        for n in range(40)
        for lang in ("en", "fi")
    ] + [(generate_prose(7), None)]
    result = score_documents(
        table(
            spark,
            [(n, *row) for n, row in enumerate(low_quality_rows + clean_rows)],
            LABELLED_SCHEMA,
        )
    )
    assert values(result.filter("NOT kept"), "doc_id", "base_failed") == [
        (n, False) for n in range(len(low_quality_rows))
    ]


def test_handles_edge_case_rows_and_base_rule_thresholds(spark):
    rows = [
        (1, None, True),
        (2, "", True),
        (3, make_numbered_text(100, 119), True),
        (4, make_numbered_text(100, 120), False),
        (4, make_numbered_text(100, 120), False),
        # 18 repeated words out of 60 is exactly the 30% threshold; 18 out of 59 exceeds it.
        (5, f"{make_numbered_text(100, 151)} {make_numbered_text(100, 109)}", False),
        (None, f"{make_numbered_text(100, 150)} {make_numbered_text(100, 109)}", True),
    ]
    docs = table(
        spark,
        [(*row[:2], "xx", "a", "b") for row in rows],
        f"{LABELLED_SCHEMA}, kept string, language string",
    )
    actual = values(score_documents(docs), "doc_id", "base_failed", "kept", "language")
    assert actual == [(doc_id, failed, not failed, "b") for doc_id, _, failed in rows]


def test_handles_empty_input(spark):
    assert score_documents(table(spark, [], LABELLED_SCHEMA)).collect() == []

"""Tests that the shingle-based Jaccard join matches a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.divide_skip import InvertedIndex
from orderloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.samples import (
    generate_near_duplicates,
    mutate_text,
    make_numbered_text,
    generate_prose,
    table,
)
from tests.support.comparison import values

RECORDS = st.sets(st.integers(0, 12), min_size=1)
WEIGHTED_LISTS = st.lists(
    st.tuples(RECORDS, st.integers(1, 40)), min_size=1, max_size=9
)


@settings(deadline=None, max_examples=300)
@given(WEIGHTED_LISTS, st.integers(1, 150), st.integers(0, 4), st.integers(5, 13))
def test_divide_skip_finds_records_meeting_weight_threshold(
    posting_lists, min_weight, start, stop
):
    postings = np.array(
        [
            (list_id, record)
            for list_id, (records, _) in enumerate(posting_lists)
            for record in records
        ]
    )
    query = np.arange(len(posting_lists) + 1)
    weights = np.array([*(weight for _, weight in posting_lists), 7])
    actual = InvertedIndex(*postings.T).search(
        query, weights, query >= 0, min_weight, range(start, stop)
    )

    totals = {
        record: sum(weight for records, weight in posting_lists if record in records)
        for record in range(start, stop)
    }
    assert dict(zip(*actual, strict=True)) == {
        record: total for record, total in totals.items() if total >= min_weight
    }


@pytest.mark.parametrize(
    ("width", "percent", "chunk_lists"), [(5, 80, 600), (2, 55, 50_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, chunk_lists
):
    texts = generate_near_duplicates(seed=width, n_docs=200, n_originals=4, n_words=90)
    result = jaccard_components(
        table(spark, texts.items()), width, percent, chunk_lists=chunk_lists
    )
    expected = brute_force.components(texts, width, percent)
    assert values(result, *result.columns) == expected
    assert len({n_links for *_, n_links in expected}) > 10


def test_skipping_connected_pairs_in_dense_cluster_preserves_components(spark):
    rng = random.Random(1)
    original = generate_prose(1, 70)
    texts = {
        doc_id: mutate_text(original, rng.randint(0, 4), rng) for doc_id in range(150)
    }
    texts |= {
        doc_id + 150: mutate_text(texts[doc_id], 1, rng) for doc_id in range(0, 150, 3)
    }
    result = jaccard_components(
        table(spark, texts.items()), count_links=False, chunk_lists=1500
    )
    assert values(result, *result.columns) == [
        row[:3] for row in brute_force.components(texts)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        # Sharing 8 of 10 shingles exactly meets the threshold. Documents 1 and 3 are connected only through 2.
        (1, make_numbered_text(0, 12), 8, 1, 1),
        (2, make_numbered_text(0, 14), 10, 1, 2),
        (3, make_numbered_text(0, 16), 12, 1, 1),
        (4, make_numbered_text(0, 20), 16, 4, 0),
        (5, None, 0, 5, 0),
        (6, "", 0, 6, 0),
        (7, " \t\n", 0, 7, 0),
        (8, "Two\x0bWORDS ", 1, 8, 1),
        (9, "two words", 1, 8, 1),
        (10, "words two", 1, 10, 0),
        (11, "É", 1, 11, 0),
        (12, "é", 1, 12, 1),
        (12, "é", 1, 12, 1),
        (13, make_numbered_text(100, 200_100), 199_996, 13, 1),
        (14, make_numbered_text(30_000, 200_100), 170_096, 13, 1),
        (15, "la " * 50_000, 1, 15, 0),
        (None, "two words", 1, None, 0),
    ]
    result = jaccard_components(
        table(
            spark,
            [(*row[:2], -1) for row in rows],
            "doc_id int, text string, row_id long",
        )
    )
    assert values(result, *result.columns) == [(row[0], *row[2:]) for row in rows]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b", "x"),
        (2, "A  b", "y"),
        (2, "A  b", "y"),
        (4, None, None),
        (5, None, "z"),
        (None, "c", "n"),
    ]
    docs = table(spark, rows, "doc_id long, text string, rank string")
    deduplicated = drop_near_duplicates(docs.select("rank", "doc_id", "text"))
    assert deduplicated.columns == ["rank", "doc_id", "text"]
    assert values(deduplicated, "doc_id", "rank") == [
        (2, "y"),
        (4, None),
        (5, "z"),
        (None, "n"),
    ]


def test_handles_empty_input(spark):
    assert jaccard_components(table(spark, [])).collect() == []

"""Tests that substring deduplication matches a brute-force sliding-window lookup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.substring_dedup import remove_repeated_spans
from orderloom.llm.suffix_automaton import build_automaton, matching_statistics
from tests.llm import brute_force
from tests.llm.samples import generate_near_duplicates, make_numbered_text, table
from tests.support.comparison import values

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(-2, 3), WORDS), max_size=4),
    WORDS,
    st.integers(-2, 4),
)
def test_matching_statistics_finds_longest_matches_in_earlier_documents(
    passages, words, doc_id
):
    automaton = build_automaton(
        (source_id, b" ".join(passage)) for source_id, passage in passages
    )
    earlier_text = b"|".join(
        b"".join(passage) for source_id, passage in passages if source_id < doc_id
    )
    text = b"".join(words)
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert list(matching_statistics(automaton, words, doc_id)) == expected


@pytest.mark.parametrize(
    ("width", "shard_bytes"),
    [(13, 1 << 20), (4, 500)],
    ids=["all broadcast", "many shards"],
)
def test_deduplicated_text_matches_brute_force(spark, width, shard_bytes):
    texts = generate_near_duplicates(seed=width, n_docs=150, n_originals=5, n_words=70)
    result = remove_repeated_spans(
        table(spark, texts.items()), width, shard_bytes
    ).collect()
    assert {
        row.doc_id: row.text.split() for row in result
    } == brute_force.remove_duplicate_substrings(texts, width)
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in result)


def test_handles_edge_case_rows(spark):
    passage = make_numbered_text(0, 13)
    other_passage = make_numbered_text(20, 33)
    unshared = make_numbered_text(40, 53)
    rows = [
        (1, passage, passage, 0),
        (2, f"Before\n{passage.replace(' ', chr(9))}  after\n", "Before\nafter\n", 13),
        (3, make_numbered_text(1, 13), make_numbered_text(1, 13), 0),
        (4, passage.upper(), passage.upper(), 0),
        (5, f"{unshared} {unshared}", f"{unshared} {unshared}", 0),
        (6, None, None, 0),
        (7, "", "", 0),
        (8, f"a {other_passage}", f"a {other_passage}", 0),
        (8, f"b c {passage} {other_passage}", f"b c {other_passage}", 13),
        (9, other_passage, "", 13),
        (9, other_passage, "", 13),
        (10, make_numbered_text(100, 60_100), make_numbered_text(100, 60_100), 0),
        (
            11,
            make_numbered_text(90, 60_103),
            f"{make_numbered_text(90, 100)} {make_numbered_text(60_100, 60_103)}",
            60_000,
        ),
        (12, "la " * 13, "la " * 13, 0),
        (13, "la " * 30_000, "", 30_000),
        (None, passage, passage, 0),
    ]
    docs = table(
        spark,
        [(*row[:2], "mine") for row in rows],
        "doc_id long, text string, spans string",
    )
    result = remove_repeated_spans(docs)
    assert values(result, "doc_id", "text", "n_removed") == [
        (row[0], *row[2:]) for row in rows
    ]
    assert values(result.filter("doc_id = 2"), "n_words", "spans") == [(15, [(1, 14)])]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []

"""Tests for detecting verbatim or edited benchmark items in documents. All items are synthetic."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.alignment import smith_waterman
from orderloom.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.brute_force import local_alignment_score
from tests.llm.samples import make_numbered_text, generate_prose, table
from tests.support.comparison import values

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_without_false_positives(spark):
    items = {item_id: generate_prose(1000 + item_id, 36) for item_id in range(8)}
    words = {item_id: text.split() for item_id, text in items.items()}
    copies = {
        0: items[0],
        1: items[1].upper().replace(" ", ",\n"),
        2: " ".join(
            "changed" if i % 5 == 4 else word for i, word in enumerate(words[2])
        ),
        3: " ".join(
            f"{word} um" if i % 4 == 0 else word for i, word in enumerate(words[3])
        ),
        4: " ".join(word for i, word in enumerate(words[4]) if i % 6),
        5: " ".join(words[5][18:] + words[5][:18]),
    }
    texts = {
        doc_id: f"{generate_prose(doc_id)} {copy} {generate_prose(doc_id + 500)}"
        for doc_id, copy in copies.items()
    }
    texts |= {6: " ".join(words[6][:7]), 7: " ".join(reversed(words[7]))} | {
        n: generate_prose(n, 400) for n in range(10, 90)
    }

    leaks = find_leaks(
        table(spark, texts.items()),
        table(spark, items.items(), ITEM_SCHEMA),
        block_bytes=1500,
    ).collect()

    assert {(leak.doc_id, leak.item_id) for leak in leaks} == {
        (item_id, item_id) for item_id in copies
    }
    assert {leak.doc_id for leak in leaks if leak.similarity == 1} == {0, 1}
    assert [texts[0][leak.start : leak.end] for leak in leaks if leak.doc_id == 0] == [
        items[0].rstrip(".")
    ]


def test_drops_every_document_containing_a_frequent_item(spark):
    item = generate_prose(1, 20)
    docs = table(
        spark,
        [
            (n, f"{generate_prose(n + 10, 30)} {item if n % 4 else ''}")
            for n in range(200)
        ],
    )
    assert values(
        drop_contaminated(docs, table(spark, [(1, item)], ITEM_SCHEMA)), "doc_id"
    ) == list(range(0, 200, 4))


def test_handles_edge_case_rows(spark):
    item = make_numbered_text(0, 16)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "yes"),
        (None, "only three words"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, make_numbered_text(0, 7)),
        (5, make_numbered_text(0, 8)),
        (6, item),
        (6, item),
        (7, f"{make_numbered_text(100, 200_000)} {item}"),
        (None, "Only three words!"),
    ]
    docs = table(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, item_id string",
    )
    leaks = find_leaks(docs, table(spark, items, ITEM_SCHEMA))
    expected = [(5, 1, 0.5), (6, 1, 1.0), (6, 1, 1.0), (7, 1, 1.0), (None, None, 1.0)]
    assert values(leaks, "doc_id", "item_id", "similarity") == expected
    clean_docs = drop_contaminated(docs, table(spark, items, ITEM_SCHEMA))
    assert values(clean_docs, *docs.columns) == [(*row, "mine") for row in rows[:4]]


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            table(spark, []), table(spark, [(1, generate_prose(1))], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert values(
        drop_contaminated(
            table(spark, [(1, generate_prose(1))]), table(spark, [], ITEM_SCHEMA)
        ),
        "doc_id",
    ) == [1]

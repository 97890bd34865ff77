"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import base64
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import token_tree
from orderloom.llm.frames import stored
from orderloom.llm.token_counts import apply_edits, count_tokens, make_token_counter
from orderloom.llm.token_tree import Edit, TokenTree, apply_text_edits
from tests.llm.samples import generate_prose, table
from tests.support.comparison import values

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1f",
    "\xa0",
    "'",
    "s",
    "a",
    "1",
    ".",
    "東",
    "。",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=50).map("".join)
EDIT_STEPS_SCHEMA = "array<struct<keep: int, delete: int, insert: string>>"


@pytest.fixture(scope="module")
def count_pairs():
    """Return a token counter that merges any byte pair, so splitting inside a pre-token changes the count."""
    alphabet = sorted(set("".join(TEXT_FRAGMENTS).encode()))
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes(pair) for pair in product(alphabet, repeat=2)
    ]
    return make_token_counter(
        b"\n".join(
            base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
        )
    )


@settings(deadline=None, max_examples=400)
@given(text=TEXTS, data=st.data())
def test_token_tree_counts_remain_exact_after_repeated_edits(count_pairs, text, data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_tree, "LEAF_CHARS", 2)
        tree = TokenTree.of(text, count_pairs)
        for _ in range(3):
            offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
            edits = [
                Edit(start, end, data.draw(TEXTS))
                for start, end in zip(offsets[::2], offsets[1::2], strict=False)
            ]
            tree.update(text, edits, count_pairs)
            text = apply_text_edits(text, edits)
            assert (tree.n_chars, tree.n_tokens) == (len(text), count_pairs(text))


def test_small_edits_to_long_persisted_text_reencode_few_characters(spark, count):
    text = generate_prose(1, 100_000)
    with_counts = stored(count_tokens(table(spark, [(1, text)])), "counted")
    assert with_counts.first().n_tokens == count(text)
    for offset in (300_000, 17):
        with_counts = apply_edits(
            with_counts,
            F.expr(
                f"CAST(array(struct({offset}, 3, 'new words')) AS {EDIT_STEPS_SCHEMA})"
            ),
        )
        text = f"{text[:offset]}new words{text[offset + 3 :]}"
    row = with_counts.first()
    assert (row.text, row.n_tokens) == (text, count(text))
    assert 0 < row.n_reencoded_chars < 3 * token_tree.LEAF_CHARS


def test_handles_edge_case_rows(spark, count):
    rows = [
        (1, None, None, None),
        (2, None, [(0, 0, "born")], "born"),
        (3, "", [], ""),
        (4, "all gone", [(0, 99, None)], ""),
        (5, "ac", [(1, 0, "b"), None, (None, -1, "B"), (99, 1, " end")], "abBc end"),
        (6, "<|endoftext|>", None, "<|endoftext|>"),
        (6, "<|endoftext|>", None, "<|endoftext|>"),
        (None, "😀 é", [(2, 1, "e")], "😀 e"),
    ]
    schema = f"doc_id long, text string, edits {EDIT_STEPS_SCHEMA}, n_tokens string"
    docs = table(spark, [(*row[:3], "mine") for row in rows], schema)
    expected = [(doc_id, text, count(text or "")) for doc_id, _, _, text in rows]
    with_counts = count_tokens(docs)
    without_trees = with_counts.withColumn(
        "token_tree", F.when(F.lit(False), F.col("token_tree"))
    )
    for df in (with_counts, without_trees):
        assert (
            values(apply_edits(df, F.col("edits")), "doc_id", "text", "n_tokens")
            == expected
        )


def test_handles_empty_input(spark):
    assert (
        apply_edits(
            count_tokens(table(spark, [])), F.lit(None).cast(EDIT_STEPS_SCHEMA)
        ).collect()
        == []
    )

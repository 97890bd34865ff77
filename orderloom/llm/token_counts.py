"""Count tokens once, then update the counts incrementally so they stay exact through later cleaning steps."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import named_struct
from orderloom.llm.arrays import decode_texts, chunk_texts
from orderloom.llm.frames import unique_column_name, with_fields
from orderloom.llm.token_tree import CountTokens, Edit, TokenTree, apply_text_edits

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization regex for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COUNTS_SCHEMA = (
    "n_tokens long, token_tree struct<chars: array<int>, tokens: array<int>>"
)
_TREE_TYPE = pa.struct(dict.fromkeys(("chars", "tokens"), pa.list_(pa.int32())))
_COUNT_TYPES = {"n_tokens": pa.int64(), "token_tree": _TREE_TYPE}


def _broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if rank_file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{rank_file} is too large for a vocabulary")
    return spark.sparkContext.broadcast(rank_file.read_bytes())


def make_token_counter(vocabulary: bytes) -> CountTokens:
    """Build a token counter from the contents of a tiktoken rank file. Special tokens are treated as plain text."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, and the ``token_tree`` that ``apply_edits`` needs.

    ``vocabulary_path`` is a tiktoken rank file on the driver and defaults to ``DEFAULT_VOCABULARY`` in the
    ``TOKENIZER_DIR`` directory. Null and empty texts have 0 tokens. All rows are preserved, including
    duplicates, and existing columns with the same names as the added ones are overwritten.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = make_token_counter(vocabulary.value)
        for texts in batches:
            for chunk in chunk_texts(texts):
                trees = (
                    TokenTree.of(text, counter) for text in decode_texts(texts[chunk])
                )
                yield pa.array(
                    [(tree.n_tokens, vars(tree)) for tree in trees],
                    pa.struct(_COUNT_TYPES),
                )

    return with_fields(docs, count_udf(F.col("text").cast("string")))


def _resolve_edit_offsets(ops: list[dict | None], length: int) -> list[Edit]:
    edits, end = [], 0
    for op in filter(None, ops):
        start = min(end + max(op["keep"] or 0, 0), length)
        end = min(start + max(op["delete"] or 0, 0), length)
        edits.append(Edit(start, end, op["insert"] or ""))
    return edits


def _edit_and_recount(
    text: str, stored_tree: dict | None, ops: list[dict | None], counter: CountTokens
) -> tuple:
    tree = stored_tree and TokenTree(**stored_tree)
    n_encoded = 0
    if not tree or tree.n_chars != len(text):
        tree = TokenTree.of(text, counter)
        n_encoded = len(text)
    edits = _resolve_edit_offsets(ops, len(text))
    n_encoded += tree.update(text, edits, counter)
    return apply_text_edits(text, edits), tree.n_tokens, vars(tree), n_encoded


def apply_edits(
    docs: DataFrame, edits: Column, vocabulary_path: str | None = None
) -> DataFrame:
    """Apply edits to ``text``, update ``n_tokens`` and ``token_tree``, and add ``n_reencoded_chars``.

    ``docs`` must come from ``count_tokens`` or this function, using the same vocabulary. ``edits`` is an array
    of sequential operations: ``keep`` n characters, ``delete`` m characters, then ``insert`` a string.
    Only texts with edits are sent to Python, and only the affected leaves are re-encoded.

    Null or negative lengths are treated as 0, and offsets are clamped to the end of the text. Insertions at the
    same offset keep their order. Null text is treated as empty if edited and stays null otherwise. An edited row
    is fully re-encoded if its tree is null or does not match the text length. All rows are preserved.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf(f"text string, {_COUNTS_SCHEMA}, n_reencoded_chars long")
    def edit_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        counter = make_token_counter(vocabulary.value)
        result_type = pa.struct(
            {"text": pa.string(), **_COUNT_TYPES, "n_reencoded_chars": pa.int64()}
        )
        for texts, trees, ops in batches:
            for chunk in chunk_texts(texts):
                rows = zip(
                    decode_texts(texts[chunk]),
                    trees[chunk].to_pylist(),
                    ops[chunk].to_pylist(),
                    strict=True,
                )
                yield pa.array(
                    [
                        _edit_and_recount(*row, counter) if row[2] else None
                        for row in rows
                    ],
                    result_type,
                )

    edits_col = unique_column_name(docs, "edits")
    text = F.col("text").cast("string")
    has_edits = F.size(edits_col) > 0
    changed = edit_udf(
        F.when(has_edits, text), F.when(has_edits, F.col("token_tree")), edits_col
    )
    unchanged = named_struct(
        text=text,
        n_tokens="n_tokens",
        token_tree="token_tree",
        n_reencoded_chars=F.lit(0).cast("long"),
    )
    return with_fields(
        docs.withColumn(edits_col, F.explode(F.array(edits))),
        F.coalesce(changed, unchanged),
    ).drop(edits_col)

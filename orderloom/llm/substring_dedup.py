"""Deduplicate substrings across documents using suffix automata built over reference shards.

Matching every document against an automaton for every shard of the corpus would take quadratic time. Instead,
n-gram fingerprints first narrow the *reference* set to passages that are likely to recur in later documents, and
identify the candidate spans that may duplicate them. Only exact matching on the words decides what is removed.

The most duplicated reference passages go into a broadcast automaton, up to a fixed size, so boilerplate shared
by a third of the corpus is matched without a shuffle. The remaining passages are sharded and shuffled together
with their candidate spans; heavily duplicated passages are replicated across shards to limit skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import is_true, alias_columns
from orderloom.llm.arrays import encode_texts, slice_batches
from orderloom.llm.frames import select_id_and_text, stored
from orderloom.llm.repeat_leads import repeat_leads
from orderloom.llm.suffix_automaton import Automaton, build_automaton, maximal_matches
from orderloom.llm.words import tokenize_on_whitespace
from orderloom.operators.joins import broadcast_if_small, skew_join

MAX_BROADCAST_SOURCES = 10_000

# Candidate text that a task matches against one shard replica, as a multiple of the shard size.
_STREAMED_PER_SHARD = 4

_CHUNK_SCHEMA = "doc_id long, version long, source long, is_reference boolean, start long, text binary"
_SPAN_SCHEMA = "doc_id long, version long, start long, end long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def _int64_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


def _as_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(types)))


def _merge_spans(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by ``start``."""
    merged: list[tuple[int, int]] = []
    for start, end in map(itemgetter("start", "end"), spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _split_into_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {
        **_int64_fields("doc_id", "version", "source"),
        "is_reference": pa.bool_(),
        "start": pa.int64(),
        "text": pa.binary(),
    }
    for docs in slice_batches(batches):
        chunks = []
        for doc, text in zip(
            docs.drop_columns("text").to_pylist(),
            encode_texts(docs["text"]),
            strict=True,
        ):
            words = text.split()
            for group_key, spans in groupby(
                doc["wanted"], itemgetter("source", "is_reference")
            ):
                for start, end in _merge_spans(spans):
                    chunks.append(
                        (
                            doc["doc_id"],
                            doc["version"],
                            *group_key,
                            start,
                            b" ".join(words[start:end]),
                        )
                    )
        yield _as_batch(chunks, types)


def _pieces(texts: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Extract the text chunks for the reference passages and the candidate spans to match against them."""
    passages = candidate_pairs.groupBy(
        *alias_columns(doc_id="source_id", source="source", start="source_start")
    )
    passages = passages.agg(F.max("source_end").alias("end")).withColumn(
        "is_reference", F.lit(True)
    )
    candidates = candidate_pairs.select(
        "doc_id", "source", "start", "end", F.lit(False).alias("is_reference")
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("source", "is_reference", "start", "end"))
    )
    spans_by_doc = (
        passages.unionByName(candidates)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("wanted"))
    )
    return skew_join(texts, spans_by_doc, "doc_id", "inner").mapInArrow(
        _split_into_chunks, _CHUNK_SCHEMA
    )


def _plan_source_distribution(chunks: DataFrame, shard_bytes: int) -> DataFrame:
    """Return the sources to broadcast and those that need multiple ``replicas``. Other sources are omitted."""
    size = F.octet_length("text")
    sources = chunks.groupBy("source").agg(
        F.sum(F.when(F.col("is_reference"), size)).alias("size"),
        F.sum(F.when(~F.col("is_reference"), size)).alias("demand"),
    )
    priority = [F.desc(F.try_divide("demand", "size")), "source"]
    fits = F.sum("size").over(Window.orderBy(*priority)) <= shard_bytes
    top_sources = (
        sources.orderBy(*priority)
        .limit(MAX_BROADCAST_SOURCES)
        .select("source", fits.alias("is_broadcast"))
    )
    replicas = F.ceil(
        F.col("demand") / (_STREAMED_PER_SHARD * F.greatest("size", F.lit(shard_bytes)))
    )
    plan = sources.select("source", replicas.alias("replicas")).join(
        F.broadcast(top_sources), "source", "left"
    )
    return plan.filter(F.col("is_broadcast") | (F.col("replicas") > 1))


def _build_passage_automaton(passages: pa.Table) -> Automaton:
    return build_automaton(
        zip(passages["doc_id"].to_pylist(), passages["text"].to_pylist(), strict=True)
    )


def _find_matching_spans(
    automaton: Automaton, candidates: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    spans = [
        (
            chunk["doc_id"],
            chunk["version"],
            chunk["start"] + start,
            chunk["start"] + end,
        )
        for chunk in candidates.to_pylist()
        for start, end in maximal_matches(
            automaton, chunk["text"], chunk["doc_id"], min_words
        )
    ]
    return _as_batch(spans, _int64_fields("doc_id", "version", "start", "end"))


def _match_by_broadcast(chunks: DataFrame, min_words: int) -> DataFrame:
    passages = chunks.filter("is_reference").select("doc_id", "text").toArrow()
    automaton = chunks.sparkSession.sparkContext.broadcast(
        _build_passage_automaton(passages)
    )

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_matching_spans(automaton.value, candidates, min_words)
            for candidates in slice_batches(batches)
        )

    return chunks.filter(~F.col("is_reference")).mapInArrow(match_batches, _SPAN_SCHEMA)


def _match_by_shuffle(chunks: DataFrame, min_words: int, shard_bytes: int) -> DataFrame:
    n_shards = (
        chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    n_replicas = F.coalesce("replicas", F.lit(1))
    assigned_replica = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_replicas))
    replicas = F.when(
        F.col("is_reference"), F.sequence(F.lit(0), n_replicas - 1)
    ).otherwise(assigned_replica)
    salted = chunks.withColumn("replica", F.explode(replicas))

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_passage_automaton(shard.filter(shard["is_reference"]))
        return pa.table(
            _find_matching_spans(
                automaton, shard.filter(pc.invert(shard["is_reference"])), min_words
            )
        )

    shard_id = F.pmod(F.xxhash64("source", "replica"), F.lit(n_shards))
    return (
        salted.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(match_shard, _SPAN_SCHEMA)
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct(_int64_fields("start", "end")))
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **_int64_fields("n_words", "n_removed"),
        "spans": spans_type,
    }
    for docs in slice_batches(batches):
        words, results = tokenize_on_whitespace(docs["text"]), []
        for row, text in enumerate(encode_texts(docs["text"])):
            spans = _merge_spans(docs["spans"][row].as_py() or ())
            bounds = [
                0,
                *(offset for span in spans for offset in words.extent(row, *span)),
                len(text),
            ]
            head, *rest = (
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
            deduped_text = b"".join([head, *map(bytes.lstrip, rest)]).decode(
                errors="replace"
            )
            n_removed = sum(end - start for start, end in spans)
            deduped_text = deduped_text if docs["text"][row].is_valid else None
            results.append(
                (
                    docs["doc_id"][row].as_py(),
                    deduped_text,
                    words.counts[row],
                    n_removed,
                    spans,
                )
            )
        yield _as_batch(results, types)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input rather than the
    deduplicated text. Returns one row per row of ``docs``: ``doc_id``, the remaining ``text``, ``n_words`` of
    the input, ``n_removed`` and the removed ``spans`` as word offsets. Whitespace after a span is removed with
    it; all other whitespace is preserved. ``shard_bytes`` caps the text indexed by the broadcast automaton and
    sets the mean size of the other shards; it does not affect the result.

    Null text stays null and has no words. Long texts are not truncated. Duplicates within a document or between
    rows with the same id are kept, since neither copy has a smaller id. Rows with a null id pass through unchanged
    and are never used as references. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_id_and_text(docs)
    candidate_pairs = stored(
        repeat_leads(texts.filter(F.col("doc_id").isNotNull()), min_words),
        "repeat-leads",
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    chunks = stored(_pieces(texts, candidate_pairs), "pieces")
    chunks = skew_join(
        chunks,
        broadcast_if_small(
            stored(_plan_source_distribution(chunks, shard_bytes), "placements")
        ),
        "source",
    )

    broadcast_spans = _match_by_broadcast(
        chunks.filter(is_true("is_broadcast")), min_words
    )
    shuffle_spans = _match_by_shuffle(
        chunks.filter(~is_true("is_broadcast")), min_words, shard_bytes
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans = stored(
        broadcast_spans.unionByName(shuffle_spans)
        .groupBy("doc_id", "version")
        .agg(sorted_spans.alias("spans")),
        "spans",
    )
    return skew_join(texts, spans, ["doc_id", "version"]).mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )

"""Identify languages with multinomial naive Bayes over hashed character n-grams.

A background class with a uniform feature distribution is scored alongside the trained languages. It absorbs the
posterior mass for text in an unseen script, which would otherwise go to the closest trained language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    SLICE_BYTES,
    decode_texts,
    runs,
    slice_batches,
    chunk_texts,
)
from orderloom.llm.frames import unique_column_name, with_fields
from orderloom.llm.words import SPACE, normalize_code_points, build_normalization_table

UNDETERMINED = "und"
MAX_ORDER = 3
FEATURE_BITS = 17
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_N_FEATURES = 1 << FEATURE_BITS
# Knuth's multiplier for hashing 32-bit integers.
_MULTIPLIER = np.uint32(2654435761)
_LETTERS_AND_MARKS = "LM"
_CHUNK_BYTES = SLICE_BYTES // MAX_ORDER
# Prior odds that a text is in none of the trained languages.
_UNKNOWN_ODDS = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted language labels, log priors and per-language feature log likelihoods."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def _sparse_counts(
    texts: pa.Array, norm_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse n-gram count matrix as (rows, features, counts) arrays, sorted by row.

    Counting is case-insensitive, and each run of non-word characters is collapsed to a single space.
    """
    code_points, offsets = normalize_code_points(
        [f" {text} " for text in decode_texts(texts)], norm_table
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    row_bits = np.repeat(np.arange(len(texts)) << FEATURE_BITS, np.diff(offsets))[
        keep_mask
    ]
    code_points = code_points[keep_mask]

    flat_indices = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(MAX_ORDER):
        hashes = (hashes[:-1] + code_points[shift:]) * _MULTIPLIER
        within_text = row_bits[: len(hashes)] == row_bits[shift:]
        flat_indices.append(
            (row_bits[shift:] | hashes >> 32 - FEATURE_BITS)[within_text]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return flat_indices >> FEATURE_BITS, flat_indices % _N_FEATURES, counts


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    norm_table = build_normalization_table(_LETTERS_AND_MARKS)
    totals = defaultdict(lambda: np.zeros(_N_FEATURES, np.int64))
    for batch in slice_batches(batches, _CHUNK_BYTES):
        for language in batch["lang"].unique():
            _, features, counts = _sparse_counts(
                batch["text"].filter(pc.equal(batch["lang"], language)), norm_table
            )
            np.add.at(totals[language.as_py()], features, counts)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "count": counts[nonzero],
            }
        )


def fit_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model on the n-gram counts of rows with a non-null ``lang`` and at least one letter in ``text``.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all features. Unlike
    a pseudocount, its effect does not depend on how much training text a language has. Rows are not deduplicated.
    More than ``MAX_LANGUAGES`` labels raise ``ValueError``, and empty input returns a model with no languages.
    """
    train_docs = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"),
        F.col("text").cast("string").alias("text"),
    )
    train_docs = train_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        sorted(train_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    partial_counts = train_docs.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    feature_counts = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), _N_FEATURES), np.float32)
    language_indices = pc.index_in(
        feature_counts["lang"], pa.array(doc_counts, pa.string())
    ).to_numpy()
    counts[language_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    likelihoods = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / _N_FEATURES
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(list(doc_counts), np.log(priors), np.log(likelihoods))


def _predict(
    texts: pa.Array, model: LanguageModel, norm_table: np.ndarray
) -> pa.StructArray:
    rows, features, counts = _sparse_counts(texts, norm_table)
    row_starts, _ = runs(rows)
    log_likelihoods = np.array(
        [
            np.add.reduceat(log_probs[features] * counts, row_starts)
            for log_probs in model.log_likelihoods
        ]
    )
    # Every n-gram order covers the same text, so average over the orders to avoid inflating confidence.
    scores = log_likelihoods / MAX_ORDER + model.log_priors[:, None]
    unknown_scores = (
        np.log(_UNKNOWN_ODDS)
        - np.log(_N_FEATURES) * np.add.reduceat(counts, row_starts) / MAX_ORDER
    )
    odds = np.exp(
        np.vstack([scores, unknown_scores])
        - np.maximum(scores.max(axis=0), unknown_scores)
    )
    posteriors = odds[:-1].max(axis=0) / odds.sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    languages = pc.if_else(
        has_letter, pa.array(model.languages).take(scores.argmax(axis=0)), UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [languages, pc.if_else(has_letter, posteriors, 0.0)], ["lang_pred", "score"]
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        norm_table = build_normalization_table(_LETTERS_AND_MARKS)
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                yield _predict(texts[chunk], local_model, norm_table)

    return predict(F.col("text").cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model has no languages. Text
    in an unseen script gets the closest language and a score near 0. Ties are broken by language sort order.
    All rows are preserved, and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, with only the input columns.

    A null ``lang`` is filled with the prediction. Texts with no letters are always dropped.
    """
    prediction_col = unique_column_name(docs, "prediction")
    prediction = F.col(prediction_col)
    scored_docs = docs.withColumn(
        prediction_col, F.explode(F.array(_prediction_column(docs.sparkSession, model)))
    )
    filtered_docs = scored_docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )
    return filtered_docs.withColumn(
        "lang", F.coalesce("lang", prediction.lang_pred)
    ).drop(prediction_col)

"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import alias_columns
from orderloom.llm.decontamination import find_leaks
from orderloom.llm.frames import stored
from orderloom.llm.host_reputation import classify_urls
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.jaccard_join import jaccard_components
from orderloom.llm.language_id import fit_language_model, identify_languages
from orderloom.llm.mixing import resample_documents, compute_sampling_rates
from orderloom.llm.pseudonyms import pseudonym_edits, pseudonymize
from orderloom.llm.quality import (
    common_words,
    evaluate_quality,
    language_references,
    profile_documents,
)
from orderloom.llm.substring_dedup import remove_repeated_spans
from orderloom.llm.token_counts import apply_edits, count_tokens
from orderloom.llm.urls import ALLOW, BLOCK, parse_host_and_path
from orderloom.operators.joins import skew_join

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

PSEUDONYM_KEY_CONF = "spark.orderloom.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "public key for trial runs"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's ``PSEUDONYM_KEY_CONF`` value, or an insecure, publicly known default if it is unset."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return _INSECURE_DEFAULT_KEY


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    Pages are joined to labels on the document ID at the end of the URL path. Low-quality or toxic pages count as bad.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        parse_host_and_path(F.col("url"))[1], r"/(\d+)(?:/|\.\w+)?$", 1
    ).try_cast("bigint")
    labelled = skew_join(
        pages.withColumn("doc_id", doc_id),
        read_table(spark, source_dir, "labels"),
        "doc_id",
        "inner",
    )
    url_labels = labelled.select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    )
    return classify_urls(pages, url_labels, URL_RULES).drop("url")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items and report the most similar item for each."""
    docs = read_table(spark, source_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    best_matches = leaks.groupBy("doc_id").agg(
        F.max(F.struct("similarity", "item_id")).alias("closest")
    )
    return skew_join(docs.select("doc_id"), best_matches, "doc_id").select(
        "doc_id",
        *alias_columns(
            contaminated=F.col("closest").isNotNull(),
            item_id="closest.item_id",
            similarity=F.zeroifnull("closest.similarity"),
        ),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    extracted = extract_main_text(read_table(spark, source_dir, "pages"), separator=" ")
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_blocks",
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates and its number of direct neighbors."""
    return jaccard_components(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, source_dir, "documents")
    return resample_documents(docs, compute_sampling_rates(docs))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's statistics and evaluate its quality against documents in the same language."""
    docs = read_table(spark, source_dir, "documents")
    profiles = profile_documents(
        docs.select("doc_id", "lang", "text"), common_words(docs)
    )
    profiles = stored(profiles.drop("text"), "profiles")
    return evaluate_quality(profiles, language_references(profiles)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("char_distance", "word_distance"),
    )


def repeated_span_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(read_table(spark, source_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's tokens before and after pseudonymization."""
    token_counts = count_tokens(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    edits = pseudonym_edits(F.col("text"), get_pseudonym_key(spark))
    edited = apply_edits(token_counts.withColumn("before", F.col("n_tokens")), edits)
    return edited.select(
        "doc_id",
        *alias_columns(n_tokens="before", n_tokens_edited="n_tokens"),
        "n_reencoded_chars",
    )


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    return pseudonymize(
        read_table(spark, source_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )

"""Tests that run the corpus jobs against the sample tables."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries, statements
from tests.llm import brute_force
from tests.support.comparison import values


def read_rows_by_key(sample_dir, table_name):
    """Read a sample table into a dict of rows keyed by the first column."""
    return {
        next(iter(row.values())): row
        for row in pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_rows_by_key(sample_dir, "documents")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.repeated_span_removal, statements.REPEATED_SPAN_REMOVAL),
    ],
    ids=["near duplicates", "repeated spans"],
)
def test_exact_jobs_match_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result = job(spark, sample_dir)
    expected = connection.sql(statement)
    assert result.columns == expected.columns
    assert values(result, *result.columns) == sorted(expected.fetchall())


def test_contamination_flags_match_benchmark_ngram_overlap(spark, sample_dir, docs):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    benchmark_ngrams = {
        ngram
        for item in read_rows_by_key(sample_dir, "benchmark").values()
        for ngram in brute_force.sliding_windows(normalize_text(item).split(), 13)
    }
    expected = [
        n
        for n, doc in docs.items()
        if benchmark_ngrams.intersection(
            brute_force.sliding_windows(normalize_text(doc).split(), 13)
        )
    ]
    actual = dict(
        values(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    assert expected and actual == {doc_id: doc_id in expected for doc_id in docs}


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (n, extract_article_text(page), len(extract_article_text(page)))
        for n, page in sorted(read_rows_by_key(sample_dir, "pages").items())
    ]
    assert (
        values(queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )


def test_classifies_every_page_url_using_labelled_hosts(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        read_rows_by_key(sample_dir, "pages")
    )
    assert all(
        row.verdict == queries.URL_RULES[row.rule] for row in verdicts if row.rule
    )
    assert any(row.n_labelled for row in verdicts)


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir, docs):
    held_out = (
        queries.language_predictions(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) > 0.98 * len(held_out)


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labels = read_rows_by_key(sample_dir, "labels")
    labelled_rows = [
        row
        for row in queries.quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        class_rows = [
            row for row in labelled_rows if labels[row.doc_id]["quality"] == quality
        ]
        matches = [row.kept == quality for row in class_rows if not row.base_failed]
        assert sum(matches) > min_recall * len(matches)


def test_token_counts_before_and_after_pseudonymization(spark, sample_dir, docs, count):
    pseudonymized_texts = dict(
        values(queries.pseudonymized_documents(spark, sample_dir), "doc_id", "text")
    )
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    assert not any(
        value in pseudonymized_texts[n]
        for n, doc in docs.items()
        for value in pii_pattern.findall(doc["text"])
    )
    assert all(
        pseudonymized_texts[n] == doc["text"]
        for n, doc in docs.items()
        if not re.search(r"\d", doc["text"])
    )

    counts = values(
        queries.pseudonymized_token_counts(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "n_tokens_edited",
    )
    assert counts == [
        (n, count(doc["text"]), count(pseudonymized_texts[n]))
        for n, doc in sorted(docs.items())
    ]
    assert any(before != after for _, before, after in counts)

"""Tests that operators that shuffle n-grams stay correct with many slices and buckets, in direct and relayed mode."""

import pytest

from orderloom.llm import exchange
from orderloom.llm.jaccard_join import jaccard_components
from orderloom.llm.substring_dedup import remove_repeated_spans
from orderloom.session import session_settings
from tests.llm import brute_force
from tests.llm.samples import generate_near_duplicates, table
from tests.support.comparison import values

TEXTS = generate_near_duplicates(seed=3, n_docs=120, n_originals=30, n_words=80) | {
    5000 + n: None for n in range(20)
}


@pytest.fixture(params=[1000, 2], ids=["direct", "relayed"])
def docs(request, spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_ENTRIES", 200)
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", request.param)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield table(spark, TEXTS.items())


def test_jaccard_components_match_brute_force(docs):
    result = jaccard_components(docs)
    assert values(result, *result.columns) == brute_force.components(TEXTS)


def test_substring_deduplication_matches_brute_force(docs):
    remaining_words = {
        row.doc_id: brute_force.split_words(row.text)
        for row in remove_repeated_spans(docs).collect()
    }
    assert remaining_words == brute_force.remove_duplicate_substrings(TEXTS)

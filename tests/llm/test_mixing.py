"""Tests that Poisson resampling is reproducible and reaches each source's target share."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm.mixing import resample_documents, compute_sampling_rates
from tests.llm.samples import table
from tests.support.comparison import physical_plan, values

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
RATE_SCHEMA = "source string, rate double"


@pytest.fixture(scope="module")
def docs(spark):
    """Return four-character documents: 9,000 from source ``big`` and 1,000 from ``small``."""
    source = F.when(F.col("id") % 10 == 0, "small").otherwise("big")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def poisson_quantile(rate, probability):
    count, cumulative = 0, math.exp(-rate)
    while cumulative <= probability:
        count += 1
        cumulative += math.exp(-rate) * rate**count / math.factorial(count)
    return count


def test_computes_rates_from_source_sizes_and_weights(docs):
    assert values(compute_sampling_rates(docs), "source", "target_share", "rate") == [
        ("big", pytest.approx(0.75), pytest.approx(0.75 / 0.9)),
        ("small", pytest.approx(0.25), pytest.approx(2.5)),
    ]
    assert values(
        compute_sampling_rates(docs, {"small": 3, "absent": 1.5}, epochs=2), "rate"
    ) == pytest.approx([0, 20])


def test_copy_counts_match_poisson_quantiles_of_row_hashes(docs):
    rates = compute_sampling_rates(docs, {"big": 1, "small": 1})
    resampled = resample_documents(docs, rates, seed=5)
    hashed_rows = (
        docs.join(rates, "source")
        .select("doc_id", "rate", F.xxhash64(F.lit(5), "doc_id", "text"))
        .collect()
    )
    counts = {
        doc_id: poisson_quantile(rate, row_hash % 2**64 / 2**64)
        for doc_id, rate, row_hash in hashed_rows
    }
    copies = [
        (doc_id, copy) for doc_id, count in counts.items() for copy in range(count)
    ]
    assert values(resampled, "doc_id", "copy") == sorted(copies)
    assert Counter(values(resampled, "source")) == pytest.approx(
        {"big": 5000, "small": 5000}, rel=0.05
    )
    assert "Python" not in physical_plan(resampled)


def test_row_order_is_random_and_depends_only_on_seed(spark, docs):
    rates = table(spark, [("small", 2.0)], RATE_SCHEMA)
    baseline, repartitioned, reseeded = (
        [row.doc_id for row in resample_documents(df, rates, seed).collect()]
        for df, seed in ((docs, 1), (docs.repartition(3), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded
    assert sum(
        prev_id < next_id for prev_id, next_id in zip(baseline, baseline[1:])
    ) == pytest.approx(len(baseline) / 2, rel=0.1)


def test_large_rate_does_not_underflow_or_get_capped(spark):
    copies = values(
        resample_documents(
            table(spark, [(1, "a", "s")], SOURCE_TEXT_SCHEMA),
            table(spark, [("s", 30_000.0)], RATE_SCHEMA),
        ),
        "copy",
    )
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        30_000, rel=0.03
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "x" * 300_000, None),
        (2, None, "s"),
        (None, "abc", "s"),
        (3, "", "s"),
        (3, "", "s"),
        (4, "", "blank"),
    ]
    docs = table(
        spark,
        [(*row, "a", "b") for row in rows],
        f"{SOURCE_TEXT_SCHEMA}, copy string, first string",
    )
    assert dict(values(compute_sampling_rates(docs), "source", "n_chars")) == {
        None: 300_000,
        "s": 3,
        "blank": 0,
    }
    rates = table(
        spark, [(None, 20.0), ("s", 0.0), ("s", 20.0), ("blank", None)], RATE_SCHEMA
    )

    resampled = resample_documents(docs, rates)

    assert resampled.columns == [*docs.columns, "shuffle_key"]
    counts_by_id = Counter(
        values(resampled.filter("copy = 0 AND first = 'b'"), "doc_id")
    )
    assert counts_by_id == {1: 1, 2: 1, None: 1, 3: 2}


def test_handles_empty_input_and_rejects_negative_weight(spark):
    empty_docs = table(spark, [], SOURCE_TEXT_SCHEMA)
    assert (
        resample_documents(empty_docs, compute_sampling_rates(empty_docs, {})).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(empty_docs, {"s": -1})

"""End-to-end tests for the five pipeline stages. All documents and PII are synthetic."""

import pytest

import corpus_pipeline
from orderloom.llm.frames import stored
from tests.llm.samples import DOCUMENT_SCHEMA, generate_prose, table
from tests.support.comparison import values

BENCHMARK_ITEM = generate_prose(1000, 30)
EMAIL_ADDRESS = "jo@example.org"


@pytest.fixture
def corpus(spark, tmp_path):
    """Provide a function that writes a corpus directory and returns its path.

    The documents get extra columns whose names collide with the stages' internal columns.
    """

    def write_corpus(rows):
        full_rows = [(*row, len(row[1] or ""), 1, 2) for row in rows]
        table(
            spark, full_rows, f"{DOCUMENT_SCHEMA}, rank int, prediction int"
        ).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    clean_rows = [
        (n, generate_prose(n, lang=lang), lang, f"source-{lang}")
        for n, lang in enumerate(["en"] * 30 + ["fi"] * 5, 100)
    ]
    edge_case_rows = [
        (1, None, "en", "s"),
        (2, "", None, None),
        (3, "0 1 2", "en", "s"),
        (4, generate_prose(4, 50_000), None, None),
        (5, f"{generate_prose(5)} {EMAIL_ADDRESS}", "en", "s"),
        (5, f"{generate_prose(5)} {EMAIL_ADDRESS}", "en", "s"),
        (6, f"{generate_prose(5)} and more", "en", "s"),
        (7, f"{generate_prose(7)} {BENCHMARK_ITEM}", "en", "s"),
        (None, generate_prose(8), "en", "s"),
    ]
    corpus_dir = corpus(edge_case_rows + clean_rows)
    docs = source = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids_by_stage = [
        [4, 5, 5, 6, 7, None],
        [4, 5, 7, None],
        [4, 5, None],
        [4, 5, None],
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs = stored(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == source.dtypes
        assert (
            values(docs.filter("doc_id < 100 OR doc_id IS NULL"), "doc_id") == expected
        )
        assert values(docs.filter("doc_id >= 100"), *docs.columns[:4]) == clean_rows

    texts = dict(values(docs, "doc_id", "text"))
    assert EMAIL_ADDRESS not in texts[5] and texts[5].startswith(generate_prose(5))
    mixed_rows = corpus_pipeline.mix_sources(spark, docs, corpus_dir).collect()
    assert all(
        row.text == texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert any(row.copy > 0 for row in mixed_rows)


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []

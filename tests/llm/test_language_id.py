"""Tests for language identification on synthetic languages."""

import numpy as np
import pytest

from orderloom.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.samples import generate_prose, table
from tests.support.comparison import values

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, lang=lang), lang)
        for n, lang in enumerate(["en"] * 40 + ["fi"] * 3)
    ]
    invalid_rows = [(50, None, "xx"), (51, "123", "yy"), (52, generate_prose(52), None)]
    return fit_language_model(table(spark, rows + invalid_rows, LABELLED_SCHEMA))


def test_model_has_distribution_for_each_valid_label(model):
    assert model.languages == ["en", "fi"]
    assert np.exp(model.log_priors) == pytest.approx([40 / 43, 3 / 43])
    assert np.exp(model.log_likelihoods).sum(axis=1) == pytest.approx([1, 1], abs=1e-4)


def test_classifies_short_unseen_texts_including_minority_language(spark, model):
    rows = [
        (n, generate_prose(n + 100, 6, lang).upper(), lang)
        for n, lang in enumerate(["en", "fi"] * 30)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(
            table(spark, rows, LABELLED_SCHEMA), model
        ).collect()
    )


def test_handles_edge_case_rows(spark, model):
    mostly_finnish = f"{generate_prose(1, 20_000)} {generate_prose(2, 150_000, 'fi')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ☺"),
        (4, mostly_finnish),
        (5, "the"),
        (5, "the"),
        (None, "hän"),
    ]
    docs = table(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id long, text string, SCORE string",
    )
    result = identify_languages(docs, model)
    assert result.columns == ["doc_id", "text", "lang_pred", "score"]
    predictions = values(result, "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in predictions] == [
        "und",
        "und",
        "und",
        "fi",
        "en",
        "en",
        "fi",
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 1], abs=0.01
    )


def test_rejects_unknown_scripts_unless_quoted_in_known_language(spark, model):
    unknown_script_texts = [
        "Это текст на другом языке.",
        "这是另一种语言的文本。",
        "هذا نص بلغة أخرى " * 5000,
    ]
    docs = table(
        spark,
        [
            (n, text, None)
            for n, text in enumerate(
                [
                    *unknown_script_texts,
                    f"{generate_prose(1)} {unknown_script_texts[0]}",
                ]
            )
        ],
        LABELLED_SCHEMA,
    )
    assert [
        score for _, score in values(identify_languages(docs, model), "doc_id", "score")
    ] == pytest.approx([0, 0, 0, 1], abs=0.001)
    assert values(filter_by_language_score(docs, model), "doc_id", "lang") == [
        (3, "en")
    ]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = table(
        spark, [(1, "same text", "nb"), (2, "same text", "da")], LABELLED_SCHEMA
    )
    tied_model = fit_language_model(docs)
    assert (
        values(identify_languages(docs, tied_model), "lang_pred", "score")
        == [("da", 0.5)] * 2
    )
    assert filter_by_language_score(docs, tied_model).collect() == []


def test_filter_preserves_columns_and_fills_null_language(spark, model):
    rows = [
        (1, generate_prose(1), "en-GB", 7),
        (2, generate_prose(2, lang="fi"), None, 8),
        (3, "404", "en", 9),
        (4, None, None, None),
    ]
    filtered = filter_by_language_score(
        table(spark, rows, f"{LABELLED_SCHEMA}, prediction int"), model
    )
    assert filtered.columns == ["doc_id", "text", "lang", "prediction"]
    assert values(filtered, "doc_id", "lang", "prediction") == [
        (1, "en-GB", 7),
        (2, "fi", 8),
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_docs = table(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_docs, model).collect() == []
    predictions = identify_languages(
        table(spark, [(1, "text")]), fit_language_model(empty_docs)
    )
    assert values(predictions, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_labels_before_allocating_matrix(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            table(
                spark,
                [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)],
                LABELLED_SCHEMA,
            )
        )

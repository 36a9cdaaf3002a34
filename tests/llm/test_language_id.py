"""Tests for language identification: held-out accuracy, mixed-language text and edge cases."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows
from winback.llm import language_id, queries
from winback.llm.tables import read_table
from winback.runtime import create_local_dataframe

# Synthetic languages with the same vowels.
ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeiouhjklm", "cc": "aeiouпрстф"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, word_count, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), word_count, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(language, 3000, seed=1), language) for language in ALPHABETS]
    rows += [
        rows[0],
        (None, "aa"),
        ("12345", "digits"),
        (generate_text("aa", 50), None),
    ]
    return language_id.train_language_model(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    )


def test_estimates_proportions_and_ignores_isolated_foreign_words(spark, model):
    texts = [
        f"{generate_text('aa', 300)} {generate_text('bb', 100)}",
        f"{generate_text('cc', 2000)} {generate_text('aa', 1)}",
        " ".join(generate_text(language, 100) for language in ALPHABETS),
    ]
    docs = create_documents_df(spark, texts)
    mixed, monolingual, balanced = (
        language_id.identify_languages(docs, model).orderBy("doc_id").collect()
    )
    assert model.languages == tuple(ALPHABETS)
    assert mixed.proportions == pytest.approx({"aa": 0.75, "bb": 0.25}, abs=0.03)
    assert (monolingual.lang_pred, monolingual.proportions) == ("cc", {"cc": 1.0})
    assert balanced.proportions == pytest.approx(
        dict.fromkeys(ALPHABETS, 1 / 3), abs=0.03
    )
    assert collect_sorted_rows(
        language_id.filter_by_language_score(docs, model), "doc_id"
    ) == [(0,), (1,)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, "42 + ½ …"]).withColumn(
        "score", lit("mine")
    )
    predictions = language_id.identify_languages(docs.union(docs), model).collect()
    assert len(predictions) == 2 * docs.count()
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert (
            (0 < row.score <= 1)
            if has_letter
            else (row.score, row.proportions) == (0, {})
        )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark):
    model = language_id.train_language_model(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    docs = create_documents_df(spark, ["words", "123", None])
    assert (
        collect_sorted_rows(language_id.identify_languages(docs, model), "lang_pred")
        == [("und",)] * 3
    )
    assert collect_sorted_rows(language_id.filter_by_language_score(docs, model)) == [
        (0, "words")
    ]


def test_held_out_accuracy(spark, small_shop):
    labels = read_table(spark, small_shop, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, small_shop).join(labels, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97

"""Tests for toxicity scoring: fuzzy matching, context and held-out accuracy.

The insults are synthetic test data.
"""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import brute_force_auc, collect_sorted_rows
from winback.llm import queries, toxicity
from winback.llm.lexicon import EDIT_LENGTH_THRESHOLDS, Lexicon
from winback.llm.tables import read_table
from winback.runtime import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"
TERM_STRATEGY = st.tuples(
    st.text("abé", min_size=1, max_size=11), st.sampled_from(["", "*"])
).map("".join)


def prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for term_char in term:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return row


@settings(max_examples=200, deadline=None)
@given(
    terms=st.lists(TERM_STRATEGY, max_size=6, unique=True),
    words=st.lists(
        st.text("abéx", min_size=1, max_size=12) | st.just("ab" * 20), max_size=20
    ),
)
def test_lexicon_matches_closest_term(terms, words):
    match_indices, edit_distances = Lexicon(terms).match(pa.array(words, pa.string()))
    for word, match_index, distance in zip(words, match_indices, edit_distances):
        candidates = []
        for term_index, term in enumerate(terms):
            stem = term.removesuffix("*")
            prefix_distances = prefix_edit_distances(stem, word)
            cost = prefix_distances[-1] if term == stem else min(prefix_distances)
            if cost <= sum(len(stem) >= length for length in EDIT_LENGTH_THRESHOLDS):
                candidates.append((cost, term_index))
        assert (
            (distance, match_index) == min(candidates)
            if candidates
            else match_index == -1
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    vocabulary = generate_random_words(rng, 500)
    texts = []
    labels = []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        injected_word = rng.choice(
            ["blockhead", "dunce"] if is_toxic else ["dance", "garden"]
        )
        texts.append(" ".join([*rng.choices(vocabulary, k=30), injected_word]))
        labels.append((doc_id, int(is_toxic)))
    # Many duplicates of one toxic text must not cause its other words to be learned as toxic.
    texts += [f"{texts[0]} harmless"] * 40
    labels += [(doc_id, 1) for doc_id in range(400, 440)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return toxicity.learn_toxicity(
        create_documents_df(spark, texts),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("what a DUNCE!", True),
        ("you dunnce", True),
        ("you d*nce", True),
        ("you bl0ckhed", True),
        ("shall we dance", False),
        ("quite harmless", False),
        ('they wrote "what a dunce" on it', False),
        ("the word “blockhead” is rude", False),
        ('"hello" you dunce "goodbye"', True),
        ('a stray " mark\nyou dunce\nand another "', True),
    ],
)
def test_flags_misspelled_terms_but_not_quoted_terms(model, text, toxic):
    assert (
        model.score(pa.array([text]))[0].as_py() >= queries.TOXICITY_THRESHOLD
    ) == toxic


def test_scores_full_text_of_edge_case_and_duplicate_rows(spark, model):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "You dunce, you blockhead."]
    )
    scored_df = toxicity.score_toxicity(
        docs.union(docs).withColumn("score", lit("mine")), model
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [
        len(EDGE_CASE_TEXTS)
    ] * 2


def test_detects_known_terms_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    model = toxicity.learn_toxicity(
        empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA), terms=["Numbskull"]
    )
    clean_score, misspelled_score = model.score(pa.array(["", "numskull"])).to_pylist()
    assert clean_score == pytest.approx(0.02, abs=0.005) and misspelled_score > 0.5
    assert toxicity.score_toxicity(empty_df, model).isEmpty()


def test_held_out_accuracy(spark, medium_shop):
    labels = read_table(spark, medium_shop, "labels")
    predictions = queries.document_toxicity(spark, medium_shop).join(labels, "doc_id")
    held_out = predictions.where("held_out").toPandas()
    assert brute_force_auc(held_out.toxic, held_out.score) >= 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9

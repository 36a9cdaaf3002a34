"""End-to-end tests for the corpus pipeline stages."""

import random

import pytest
from pyspark.sql.functions import col, lit, size

import corpus_pipeline
from tests.llm.support import generate_random_words
from tests.support import collect_sorted_rows
from winback.runtime import create_local_dataframe
from winback.sources.scratch import materialize

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("score", "kept", "n_dropped", "copies", "row", "decoded")
FOOTER = "a footer that two documents share"


def generate_corpus():
    rng = random.Random(8)
    first, second, third = (
        " ".join(generate_random_words(rng, n)) for n in (300, 300, 30_000)
    )
    rows = [
        (None, "a text without an id", "en", "a"),
        (1, f"{first}\n{FOOTER}", "en", "a"),
        (2, f"{second}\n{FOOTER}", None, None),
        (3, third, "en", "b"),
        (3, third, "en", "b"),
        (4, f"{first} and then some", "en", "a"),
        (5, first, "en", "a"),
        (6, "12 34", "en", "a"),
        (7, None, "en", "a"),
        (8, "", "en", "a"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def test_each_stage_processes_previous_stage_output(spark):
    docs = create_local_dataframe(spark, generate_corpus(), CORPUS_SCHEMA)
    docs = materialize(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "not read"))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
        assert docs.dtypes == input_dtypes
    assert ids_by_stage["language_id"] == [None, 1, 2, 3, 3, 4, 5]
    assert ids_by_stage["line_dedup"] == [None, 1, 2, 3, 3, 4]
    assert ids_by_stage["near_dedup"] == [None, 1, 2, 3]
    assert ids_by_stage["mixing"] == [None, None, 1, 1, 2, 2, 3]
    assert collect_sorted_rows(docs.filter(col("text").contains(FOOTER)), "doc_id") == [
        (1,),
        (1,),
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, "not read")
    summary = collect_sorted_rows(
        tokenized_df,
        "round_trips",
        size("token_ids") == col("n_tokens"),
        *CONFLICTING_COLUMNS,
    )
    assert summary == [(True, True, *["mine"] * len(CONFLICTING_COLUMNS))] * len(
        ids_by_stage["mixing"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "only one document", "en", "a", 17)]], ids=["0", "1"]
)
def test_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    create_local_dataframe(spark, rows, CORPUS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [(1, 3)] * len(rows)

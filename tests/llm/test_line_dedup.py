"""Tests that duplicate lines are kept only in their first document, regardless of batching."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENT_SCHEMA, assert_matches_sql
from tests.support import get_physical_plan, collect_sorted_rows
from winback.llm import queries, queries_sql
from winback.llm.line_dedup import LineIndex, deduplicate_lines
from winback.runtime import create_local_dataframe

LONG_TEXT = "\n".join(f"numbered line {i}" for i in range(20_000))

# (doc_id, input text, expected text or None if unchanged, expected number of dropped lines)
CASES = [
    (None, "Shared line", "Shared line", 0),
    (-1, "Shared line\nnine long\nÉcole normale\nshared line", None, 0),
    (
        2,
        "\t SHARED LINE\x0b\r\nnine long\nécole normale\n",
        "nine long\nécole normale\n",
        1,
    ),
    (3, "shared line\nÉCOLE NORMALE", "", 2),
    (3, "shared line\nÉCOLE NORMALE", "", 2),
    (4, "ééééééééé\n shared line\nonly in four", None, 0),
    (4, "only in four\nshared line", "only in four", 1),
    (5, "ééééééééé", None, 0),
    (6, None, None, 0),
    (7, "", None, 0),
    (8, LONG_TEXT, None, 0),
    (9, f"{LONG_TEXT}\nlast", "last", 20_000),
]


@pytest.mark.parametrize("batches", [1, 4])
def test_handles_edge_cases_and_conflicting_columns(spark, batches):
    docs = create_local_dataframe(spark, [case[:2] for case in CASES], DOCUMENT_SCHEMA)
    docs = docs.withColumns(dict.fromkeys(["n_dropped", "lines", "row"], lit("mine")))
    expected = [
        (
            doc_id,
            expected_text if n_dropped else text,
            (text or "").count("\n") + 1,
            n_dropped,
            "mine",
            "mine",
        )
        for doc_id, text, expected_text, n_dropped in CASES
    ]
    result_df = deduplicate_lines(docs, batches=batches)
    columns = ("doc_id", "text", "n_lines", "n_dropped", "lines", "row")
    assert sorted(collect_sorted_rows(result_df, *columns), key=str) == sorted(
        expected, key=str
    )


def test_index_persists_across_batches_and_compacts_runs(spark, tmp_path):
    def process_batch(batch_id):
        text = "\n".join(f"the line of batch {i}" for i in range(batch_id + 1))
        index = LineIndex(spark, str(tmp_path), fanout=2)
        deduped_df = index.deduplicate(
            create_local_dataframe(spark, [(-batch_id, text)], DOCUMENT_SCHEMA),
            f"b{batch_id}",
        )
        assert collect_sorted_rows(deduped_df, "text", "n_dropped") == [
            (f"the line of batch {batch_id}", batch_id)
        ]
        return index.run_counts()

    run_counts = [process_batch(batch_id) for batch_id in (0, 1, 2, 3, 4, 1)]
    assert run_counts == [[1], [2], [1, 1], [2, 1], [1, 0, 1], [1, 0, 1]]
    for file in tmp_path.glob("line_run*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert not spark.catalog.listTables(pattern="line_run*")


def test_sample_corpus_matches_reference_sql_without_python_udfs(spark, small_shop):
    result_df = queries.shared_line_removal(spark, small_shop)
    assert_matches_sql(result_df, queries_sql.LINES_AFTER_DEDUP, small_shop)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))

"""Tests that source mixing meets its targets, takes full epochs first and samples by quality."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from winback.llm import queries
from winback.llm.mixing import MixConfig, mix, plan_mix
from winback.runtime import create_local_dataframe

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id bigint, source string, text string"


def assert_targets_are_met(plan_pdf):
    for _, group in plan_pdf.groupby("source", dropna=False):
        [target], [source_size] = group.target.unique(), group.source_size.unique()
        assert source_size == group["size"].sum()
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2
        assert set(group.copies) <= {target // source_size, -(-target // source_size)}
        assert list(group.taken) == list(group["size"] * group.copies)


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_capped_source_budget_by_weight(spark):
    # Weights are 3, 1, 2, 3 and the budget is 3,000. B hits its cap first, then the null source.
    doc_counts = {"B": 10, "a": 100, "é": 40, None: 50}
    rows = [
        (source, "w " * 10)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    docs = create_local_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    plan_df = plan_mix(docs)
    targets = dict(collect_sorted_rows(plan_df, "source", "target"))
    assert targets == pytest.approx({"B": 200, "a": 1000, "é": 800, None: 1000})
    assert_targets_are_met(plan_df.toPandas())


def test_sample_corpus_mix_is_independent_of_partitioning(spark, small_shop):
    plan_df = queries.source_mix(spark, small_shop)
    plan_pdf = plan_df.toPandas()
    assert_targets_are_met(plan_pdf)
    sources = plan_pdf.groupby("source").first()
    assert sources.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    target_per_weight = sources.target / [(3, 1, 2)[i % 3] for i in range(len(sources))]
    uncapped_target_per_weight = target_per_weight[
        sources.target < 2 * sources.source_size
    ]
    assert uncapped_target_per_weight.min() == pytest.approx(target_per_weight.max())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            queries.source_mix(spark, small_shop)
        ) == collect_sorted_rows(plan_df)


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(20_000).toDF("doc_id").withColumn("text", lit("word"))
    docs = docs.withColumn(
        "source", when(col("doc_id") < 100, "unnamed").otherwise("web")
    )
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    sampled = (
        plan_mix(docs, MixConfig({"web": 1}, budget=0.05), quality)
        .where("copies > 0")
        .toPandas()
    )
    assert len(sampled) == 1000 and set(sampled.source) == {"web"}
    assert (sampled.doc_id % 2 == 0).mean() == pytest.approx(0.75, abs=0.04)


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "a", ""),
        (3, "a", "x y\x0bz"),
        (None, "b", "w " * 50_000),
    ]
    rows += [rows[2], (3, "a", "other text"), (4, "silent", " ")]
    docs = create_local_dataframe(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA).withColumns(
        dict.fromkeys(["size", "row"], lit(-1))
    )
    mixed_df = mix(docs, MixConfig(budget=5))
    assert mixed_df.columns == docs.columns
    non_blank_rows = [(*row, -1, -1) for row in rows if row[1] in ("a", "b")]
    assert Counter(map(tuple, mixed_df.collect())) == Counter(non_blank_rows * 2)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_mix_matches_planned_copy_counts(spark, broadcasts):
    doc_id = col("doc_id")
    source = when(doc_id % 3 == 0, "hot").when(
        doc_id % 7 > 0, (doc_id % 7).cast("string")
    )
    text = repeat(
        when(doc_id % 2 == 0, "word ").otherwise("w0rd! "), (doc_id % 11).cast("int")
    )
    docs = (
        spark.range(2_000).toDF("doc_id").withColumns({"source": source, "text": text})
    )
    config = MixConfig(budget=0.9)
    broadcast_threshold = "10MB" if broadcasts else "-1"
    planned_copies = Counter(
        dict(collect_sorted_rows(plan_mix(docs, config), "doc_id", "copies"))
    )
    assert set(planned_copies.values()) == {0, 1, 2}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        mixed_df = mix(docs, config)
        assert ("hashpartitioning" not in get_physical_plan(mixed_df)) == broadcasts
        assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights=(1, -1))

"""Tests for near-duplicate detection and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    generate_random_words,
    brute_force_components,
)
from tests.support import collect_sorted_rows
from winback.llm import minhash, queries, queries_sql
from winback.llm.components import connected_components
from winback.runtime import create_local_dataframe


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
    ]
    roots = brute_force_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def generate_near_threshold_texts():
    """Generate synthetic texts with Jaccard similarities at and around the threshold."""
    rng = random.Random(5)
    base, shared_prefix, window_source = (
        generate_random_words(rng, size) for size in (300, 60, 400)
    )
    variants = [base] * 15
    for _ in range(60):
        edited = list(base)
        for position in rng.sample(range(len(base)), rng.randint(1, 30)):
            [edited[position]] = generate_random_words(rng, 1)
        variants.append(edited)
    variants += [
        shared_prefix + generate_random_words(rng, rng.randint(3, 30))
        for _ in range(40)
    ]
    variants += [window_source[start : start + 100] for start in range(0, 300, 10)]
    for size in (5, 100, 1000):
        words = generate_random_words(rng, size + 1)
        variants += [words, words[: size * 4 // 5 + 1], words[size // 5 + 1 :]]
    texts = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É b",
        "é B",
        "é\tb\n",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_if_large")
def test_components_match_brute_force_with_skewed_posting_lists_and_tiling(
    spark, monkeypatch
):
    for name, size in {
        "TILE_DOCS": 7,
        "SHORT_LIST": 20,
        "BLOCK_SHINGLES": 3000,
    }.items():
        monkeypatch.setattr(minhash, name, size)
    texts = generate_near_threshold_texts()
    result_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), minhash.SimilarityConfig(2)
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(texts, 2)


def test_finds_edge_between_non_leader_documents(spark):
    # The first document leads every posting list the others share, but is too short to match them.
    core, extra = (
        [f"{letter}{n}" for n in range(size)] for letter, size in (("c", 30), ("e", 20))
    )
    filler_docs = [extra + [f"own{n}-{m}" for m in range(40)] for n in range(3)]
    texts = map(
        " ".join, [core, [*core, *extra, "one"], [*core, *extra, "other"], *filler_docs]
    )
    result_df = minhash.find_near_duplicates(
        create_documents_df(spark, list(texts)), minhash.SimilarityConfig(1)
    )
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(2, 1)]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    words = generate_random_words(random.Random(1), 200)
    text, similar, dissimilar = (" ".join(words[:size]) for size in (200, 170, 100))
    expected = [
        (None, text),
        (-4, text),
        (3, dissimilar),
        (5, None),
        (6, None),
        (7, ""),
        (8, "b"),
    ]
    rows = [
        *expected,
        (-4, text),
        (1, text.upper()),
        (2, similar),
        (2, similar),
        (8, "a"),
    ]
    docs = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["kept", "row"], lit(0))
    )
    deduped_df = minhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df) == [(*row, 0, 0) for row in expected]


def test_sample_corpus_matches_reference_sql(spark, small_shop):
    result_df = queries.near_duplicate_documents(spark, small_shop)
    assert_matches_sql(result_df, queries_sql.WORD_PAIR_COMPONENTS, small_shop)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        minhash.SimilarityConfig(min_percent=0)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(3).sample(range(-50, 150), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(200, 260)),
        (7, 7),
        (999, 200),
    ]
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_dataframe(spark, [*edges, (1, None)], "a bigint, b bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (n, root) for n, root in roots.items() if n != root
    )

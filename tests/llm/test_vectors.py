"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import assert_matches_sql, brute_force_components
from tests.support import collect_sorted_rows
from winback.llm import embedding_dedup, neighbours, queries, queries_sql, routing
from winback.llm.vectors import normalize_rows
from winback.runtime import create_local_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def exact_neighbours(ids, matrix, query_idx, k):
    scores = (matrix * matrix[query_idx]).sum(axis=1)
    ranked_indices = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx]
    return {ids[idx]: scores[idx] for idx in ranked_indices[:k]}


def assert_good_recall(result_pdf, ids, matrix):
    id_to_idx = {vec_id: idx for idx, vec_id in enumerate(ids)}
    hits = []
    assert set(result_pdf.query_id) == set(ids[ids % 20 == 0])
    for query_id, group in result_pdf.sort_values("rank").groupby("query_id"):
        indices = [id_to_idx[vec_id] for vec_id in group.vec_id]
        assert list(group["rank"]) == list(range(1, 21)) and query_id not in set(
            group.vec_id
        )
        assert list(group.score) == pytest.approx(
            matrix[indices] @ matrix[id_to_idx[query_id]], abs=1e-12
        )
        assert list(zip(-group.score, group.vec_id)) == sorted(
            set(zip(-group.score, group.vec_id))
        )
        hits += group.vec_id.isin(
            exact_neighbours(ids, matrix, id_to_idx[query_id], 20)
        ).tolist()
    assert np.mean(hits) >= 0.9


@pytest.mark.usefixtures("as_if_large")
def test_tiled_deduplication_matches_brute_force_near_threshold(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24)) * np.linspace(3, 0.3, 24)
    matrix = centres[rng.integers(40, size=600)] + rng.normal(0, 0.45, (600, 24))
    matrix[:200], matrix[200:260] = matrix[300], matrix[301] * rng.uniform(
        1, 9, (60, 1)
    )
    similarities = normalize_rows(matrix) @ normalize_rows(matrix).T
    adjacency = (similarities >= 0.95) & ~np.eye(600, dtype=bool)
    roots = brute_force_components(range(600), np.argwhere(adjacency).tolist())
    vectors_df = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicates(vectors_df, tile_rows=40)
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(600)
    ]


def test_cosine_similarity_threshold_boundary(spark):
    rng = np.random.default_rng(4)
    unit_vectors = normalize_rows(rng.normal(size=(200, 96)))
    noise = rng.normal(size=(200, 96))
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = 0.95 + np.resize([1e-12, -1e-12], (200, 1))
    matrix = np.vstack(
        [unit_vectors, cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    vectors_df = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicates(vectors_df)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        (n, 1 - n % 2) for n in range(400)
    ]


def test_invalid_vectors_are_not_matched_as_duplicates(spark):
    rows = [
        (1, [1e200, 0.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(INVALID_EMBEDDINGS * 2, start=10)
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA).withColumn(
        "kept", lit("mine")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, *range(10, 22))]
    duplicates = [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False)]
    result_df = embedding_dedup.find_near_duplicates(vectors_df)
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *duplicates,
        *singletons,
    ]


def test_sample_embedding_deduplication_matches_reference_sql(spark, small_shop):
    result_df = queries.near_duplicate_embeddings(spark, small_shop)
    assert_matches_sql(result_df, queries_sql.COSINE_COMPONENTS, small_shop)


def test_empty_input_returns_empty_result(spark):
    empty_df = create_local_dataframe(spark, [], VECTOR_SCHEMA)
    single_row_df = create_local_dataframe(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert embedding_dedup.find_near_duplicates(empty_df).isEmpty()
    assert neighbours.nearest_neighbours(empty_df, single_row_df).isEmpty()
    assert neighbours.nearest_neighbours(single_row_df, empty_df).isEmpty()


def test_recall_on_sample_embeddings(spark, medium_shop):
    table = pq.read_table(f"{medium_shop}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    assert_good_recall(
        queries.embedding_neighbours(spark, medium_shop).toPandas(), ids, matrix
    )


def test_recall_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))
    matrix[::3] = matrix[0] * 5
    vectors_df = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    )
    assert_good_recall(result_df.toPandas(), np.arange(1500), matrix)


def test_large_duplicate_group_returns_smallest_ids(spark):
    rows = [(vec_id, [2.0, 1.0]) for vec_id in range(300)] + [(300, [1.0, 1.0])]
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    index = neighbours.PartitionIndex.build(vectors_df)
    assert (index.sizes.sum(), index.contenders(3).sizes.sum()) == (301, 5)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (1, 299)"), k=3
    )
    expected = [(1, 0), (1, 2), (1, 3), (299, 0), (299, 1), (299, 2)]
    assert collect_sorted_rows(result_df, "query_id", "vec_id") == expected


def test_fewer_than_k_candidates_returns_all_with_ties_broken_by_id(spark):
    rows = [
        (0, [1.0, 2.0]),
        (5, [1.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (3, [0.0, -1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(INVALID_EMBEDDINGS, start=20)]
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA).withColumn(
        "score", lit("mine")
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 3, -2.0),
    ]


def test_graph_partitions_are_balanced_and_preserve_clusters():
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(16, 32)), 64, axis=0)
    points = normalize_rows(centres + rng.normal(0, 0.2, centres.shape))
    graph = routing.build_knn_graph(points)
    partition_ids = routing.partition_graph(points, graph, levels=3)
    assert list(np.bincount(partition_ids)) == [128] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    assert (
        routing.PartitionRouter.fit(points, 3).ranking(points)[:, 0] == partition_ids
    ).mean() > 0.9

"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is assigned to the partition that the router scores highest. A query probes its top
partitions and is scored exactly against their rows. The number of probes needed depends on the
data, so it is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from winback.llm.routing import PartitionRouter
from winback.llm.tasks import make_batch_udf, to_list_array
from winback.llm.vectors import VectorTable, to_matrix
from winback.reporting import logger
from winback.sources.scratch import materialize

# Maximum number of vectors used to fit the router, and minimum sample size per partition.
SAMPLE_SIZE = 16_384
SAMPLE_PER_PARTITION = 32
# Number of queries also run by brute force to calibrate the probe count.
CALIBRATION_QUERIES = 256
# Approximate limit on both the queries and the indexed rows scored in one task.
BLOCK_ROWS = 8_192

_QUERY_BLOCK_SIZE = 128
_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "partition": pa.int64(),
        "score": pa.float64(),
    }
)
_MATCHES_DDL = "query_id bigint, vec_id bigint, partition bigint, score double"


def nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, *, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the double-precision inner product, with ties broken by lowest id. A query never
    matches its own id, and returns fewer than ``k`` rows only if no more exist. Rows are skipped if
    the id is null, or if the vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded, and rows with the same id are deduplicated to the greatest vector.
    Other columns are ignored, and empty input on either side gives empty output.
    """
    index = PartitionIndex.build(corpus).contenders(k)
    query_vectors = VectorTable.of(queries)
    recalls = index.recall_by_probes(query_vectors, k)
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    logger.info(
        "%d of %d partitions give recall %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return index.search(query_vectors, k, probes)


@dataclass(frozen=True)
class PartitionIndex:
    """Index holding the vectors with their ``partition``, the router and the partition sizes."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray

    @classmethod
    def build(cls, corpus: DataFrame, sample_size: int = SAMPLE_SIZE) -> Self:
        """Fit the router on at most ``sample_size`` vectors and assign every vector a partition."""
        vectors = VectorTable.of(corpus)
        sample = to_matrix(vectors.sample(sample_size)["embedding"], vectors.dimensions)
        target_partitions = min(
            math.sqrt(vectors.count) / 2, len(sample) / SAMPLE_PER_PARTITION
        )
        router = PartitionRouter.fit(
            sample, levels=int(math.log2(max(target_partitions, 1)))
        )
        partition_udf = make_batch_udf(
            corpus.sparkSession, partial(_assign_partitions, router), "bigint"
        )
        rows = materialize(
            vectors.rows.withColumn("partition", partition_udf("embedding"))
        )
        return cls(rows, router, _get_partition_sizes(rows, len(router.biases)))

    def contenders(self, k: int) -> Self:
        """Prune duplicate vectors that cannot be in any query's top ``k``. Results are unchanged.

        Identical vectors always tie and ties are broken by lowest id, so only the first ``k + 1``
        are needed (one may be the query itself). A large group of duplicates therefore costs no
        more to search than a small one, and each task prunes its own rows before the shuffle.
        """
        duplicate_window = Window.partitionBy(
            xxhash64("embedding"), "embedding"
        ).orderBy("vec_id")
        numbered = self.rows.withColumn("copy", row_number().over(duplicate_window))
        rows = materialize(numbered.filter(col("copy") <= k + 1).drop("copy"))
        return replace(
            self, rows=rows, sizes=_get_partition_sizes(rows, len(self.sizes))
        )

    def recall_by_probes(self, queries: VectorTable, k: int) -> np.ndarray:
        """Measure the recall of sampled queries against brute force for 1, 2, ... probes."""
        sample = queries.sample(CALIBRATION_QUERIES)
        dimensions = len(self.router.weights)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_top_k(sample, batch, dimensions, k)

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _MATCHES_DDL), k
        ).toArrow()
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        partition_ranks = np.argsort(
            self.router.ranking(to_matrix(sample["embedding"], dimensions)), axis=1
        )
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        hit_ranks = partition_ranks[query_idx, ground_truth["partition"].to_numpy()]
        return (
            np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes)))
            / ground_truth.num_rows
        )

    def search(self, queries: VectorTable, k: int, probes: int) -> DataFrame:
        """Search ``probes`` partitions per query, or more if they contain too few rows.

        A partition with many rows or many queries is split into blocks on that side.
        """
        dimensions = len(self.router.weights)
        select_partitions = partial(
            _select_probe_partitions, self.router, self.sizes, probes, k
        )
        probe_udf = make_batch_udf(
            self.rows.sparkSession, select_partitions, "array<bigint>"
        )
        routed = materialize(
            queries.rows.withColumn("partition", probe_udf("embedding"))
        )
        query_probes = routed.withColumn("partition", explode("partition"))
        sizes = {
            "row_block": self.sizes,
            "query_block": _get_partition_sizes(query_probes, len(self.sizes)),
        }
        num_blocks = {
            name: lit(np.maximum(-(-counts // BLOCK_ROWS), 1))[
                col("partition").cast("int")
            ]
            for name, counts in sizes.items()
        }

        def group_by_block(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            replicated = df.withColumn(
                replica_col, explode(sequence(lit(0), num_blocks[replica_col] - 1))
            )
            salted = replicated.withColumn(
                salt_col, pmod(xxhash64("vec_id"), num_blocks[salt_col])
            )
            return salted.groupBy("partition", *sizes)

        def rerank(query_block: pa.Table, rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _exact_top_k(query_block, rows, dimensions, k), _MATCHES_SCHEMA
            )

        cogrouped = group_by_block(query_probes, "query_block", "row_block").cogroup(
            group_by_block(self.rows, "row_block", "query_block")
        )
        top_k = _top_k_per_query(cogrouped.applyInArrow(rerank, _MATCHES_DDL), k)
        return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(router: PartitionRouter, embeddings: pa.Array) -> pa.Array:
    return pa.array(
        router.scores(to_matrix(embeddings, len(router.weights))).argmax(axis=1)
    )


def _select_probe_partitions(
    router: PartitionRouter, sizes: np.ndarray, probes: int, k: int, queries: pa.Array
) -> pa.Array:
    ranking = router.ranking(to_matrix(queries, len(router.weights)))
    row_counts = sizes[ranking]
    preceding_rows = np.cumsum(row_counts, axis=1) - row_counts
    is_probed = (row_counts > 0) & (
        (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
    )
    return to_list_array(ranking[is_probed], is_probed.sum(axis=1))


def _get_partition_sizes(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = rows.groupBy("partition").count().toArrow()
    sizes = np.zeros(partitions, np.int64)
    sizes[counts["partition"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches. Spark applies the limit per task before shuffling."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _exact_top_k(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` matches in ``rows`` for each query."""
    if not rows.num_rows:
        return
    ids = rows["vec_id"].to_numpy()
    partitions = rows["partition"].to_numpy()
    corpus_matrix = np.ascontiguousarray(to_matrix(rows["embedding"], dimensions).T)
    max_abs = np.abs(corpus_matrix).max()
    effective_k = min(k, len(ids))
    for block in queries.combine_chunks().to_batches(_QUERY_BLOCK_SIZE):
        query_ids = block["vec_id"].to_numpy()
        query_matrix = to_matrix(block["embedding"], dimensions)
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, query_matrix @ corpus_matrix, -np.inf)
        tolerance = 1e-12 * max_abs * np.abs(query_matrix).sum(axis=1)
        threshold = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            not_self & (approx_scores >= threshold[:, None])
        )
        # Matmul may round identical vectors' scores differently. Sum in order so ties are exact.
        scores = np.zeros(len(query_idx))
        for query_values, corpus_values in zip(query_matrix.T, corpus_matrix):
            scores += query_values[query_idx] * corpus_values[row_idx]
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            partitions[row_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, schema=_MATCHES_SCHEMA)

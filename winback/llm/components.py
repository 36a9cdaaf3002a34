"""Connected components of an edge list.

Alternating large-star and small-star rounds reduce each component to a star centred on its minimum
id, in a number of rounds logarithmic in its size (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Each round is materialized, so executor loss costs at most one round.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from winback.llm.lookups import join_summary
from winback.llm.tasks import prepare_executors
from winback.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``root``, the minimum id in its component.

    Roots have no row of their own. Duplicate edges, self-loops and edges to null are ignored.
    """
    prepare_executors(edge_list.sparkSession)
    endpoints = [col(name).cast("bigint") for name in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("id"), least(*endpoints).alias("root")
    )
    # Edges often come from a Python UDF, and chaining another would double the Python workers.
    edges = materialize(edges.filter(col("id") != col("root")))
    while not _has_converged(edges):
        edges = _materialize_local_stars(
            _small_star(_materialize_local_stars(_large_star(edges)))
        )
    return edges.dropDuplicates(["id"])


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges by union-find, updating ``roots`` in place to each component's minimum index."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _materialize_local_stars(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_reduce_batches_to_stars, "id bigint, root bigint")
    )


def _reduce_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to a minimal set of edges with the same connectivity."""
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        union_components(roots, *np.split(indices, 2))
        is_leaf = ids != ids[roots]
        yield pa.record_batch({"id": ids[is_leaf], "root": ids[roots][is_leaf]})


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("id", "root")
    joined = join_summary(edges, min_neighbours, "root", by="id", how="left")
    return joined.select("id", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = join_summary(edges, _get_min_neighbours(edges), "id", by="root")
    leaf_id = when(col("root") == col("smallest"), col("id")).otherwise(col("root"))
    return joined.select(leaf_id.alias("id"), col("smallest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether, for every node, all incident edges have the same root."""
    endpoints = edges.select(explode(array("id", "root")).alias("end"), "root")
    conflict_flags = endpoints.groupBy("end").agg(
        (F.min("root") < F.max("root")).alias("differ")
    )
    return conflict_flags.filter("differ").count() == 0

"""Near-duplicate detection for embeddings using a tiled similarity join in PCA space.

Vectors are projected onto their principal axes and partitioned into tiles along the leading ones.
Each vector is compared only with tiles within its search radius. For each tile pair, dot products
are accumulated over the leading dimensions first. The remaining dimensions contribute at most the
product of the two suffix norms, so candidates are pruned once this upper bound falls below the
threshold. The rest are verified with exact cosine similarity, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from winback.llm.components import connected_components, union_components
from winback.llm.lookups import skew_join
from winback.llm.tasks import (
    make_batch_udf,
    to_list_array,
    ragged_ranges,
    ragged_offsets,
    ragged_sums,
)
from winback.llm.vectors import VectorTable, normalize_rows, rescale_rows, to_matrix
from winback.sources.scratch import materialize

# Cells are split at sample medians. Cells that are still too large are hash-partitioned into tiles.
MAX_CELL_DEPTH = 12
SAMPLE_PER_CELL = 16
MIN_SAMPLE = 2_048

# Cumulative explained variance ratios at which the upper bound is checked.
VARIANCE_THRESHOLDS = (0.3, 0.55, 0.8)

_BLOCK_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9
_MAX_FRONTIER_CELLS = 1 << 21


def find_near_duplicates(
    df: DataFrame, *, threshold: float = 0.95, tile_rows: int = 8_192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and that vector is kept. Vectors
    that are null, zero or contain a null or non-finite element have no links, and shorter vectors
    are zero-padded. Rows sharing an id are treated as one vector, the greatest. Rows with a null id
    are kept and have no component. Other columns are ignored, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold of {threshold} is not a cosine above 0")
    vectors = VectorTable.of(df)
    agg_exprs = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    distinct = materialize(vectors.rows.groupBy("embedding").agg(*agg_exprs))
    duplicate_groups = distinct.filter("copies > 1").withColumnRenamed(
        "vec_id", "original"
    )
    matched = skew_join(vectors.rows, duplicate_groups, "embedding", by="vec_id")
    duplicates = materialize(matched.drop("embedding"))

    tile_links = _links(
        VectorTable(distinct, distinct.count(), vectors.dimensions),
        threshold,
        tile_rows,
    )
    edges = tile_links.select("vec_id", "linked_id").union(
        duplicates.select("vec_id", "original")
    )
    components = connected_components(edges).toDF("vec_id", "root")
    link_counts = tile_links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    canonical_counts = link_counts.toDF("original", "others")
    duplicate_counts = skew_join(
        duplicates, canonical_counts, "original", by="vec_id", how="left"
    )
    duplicate_links = (coalesce("others", lit(0)) + col("copies") - 1).alias(
        "copy_links"
    )
    return (
        df.select(col("vec_id").cast("bigint"))
        .join(link_counts, "vec_id", "left")
        .join(duplicate_counts.select("vec_id", duplicate_links), "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("copy_links", "n_links", lit(0)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def _links(vectors: VectorTable, threshold: float, tile_rows: int) -> DataFrame:
    """Return each linked vector's link count and local component root, per tile pair."""
    spark = vectors.rows.sparkSession
    tree = _PcaTree.fit(vectors, threshold, tile_rows)
    cell_udf = make_batch_udf(spark, tree.cells, "bigint")
    tiles_per_cell = np.zeros(1 << tree.depth, np.int64)
    cell_sizes = (
        vectors.rows.select(cell_udf("embedding").alias("cell")).groupBy("cell").count()
    )
    for cell, size in cell_sizes.collect():
        tiles_per_cell[cell] = math.ceil(size / tile_rows)

    route_type = "struct<home: bigint, reach: array<bigint>>"
    route_udf = make_batch_udf(spark, partial(tree.tiles, tiles_per_cell), route_type)
    routed = vectors.rows.withColumn(
        "route", route_udf("embedding", xxhash64("vec_id"))
    )
    exploded = routed.select(
        "*", "route.home", explode("route.reach").alias("to")
    ).drop("route")
    pairs = exploded.withColumns(
        {"low": least("home", "to"), "high": greatest("home", "to")}
    )

    def compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return tree.compare(key[0].as_py(), key[1].as_py(), rows)

    schema = "vec_id bigint, n_links bigint, linked_id bigint"
    return materialize(
        pairs.drop("to").groupBy("low", "high").applyInArrow(compare_tiles, schema)
    )


@dataclass(frozen=True)
class _PcaTree:
    """A k-d tree over the principal axes, where level i splits along axis i.

    ``cuts`` holds the split values in heap order, and ``stops`` holds the checkpoints: the
    dimensions after which the upper bound is checked.
    """

    threshold: float
    axes: np.ndarray
    stops: np.ndarray
    depth: int
    cuts: np.ndarray

    @classmethod
    def fit(cls, vectors: VectorTable, threshold: float, tile_rows: int) -> Self:
        variances, axes = np.linalg.eigh(_compute_covariance(vectors))
        cum_var = np.cumsum(np.abs(variances[::-1]))
        axes = np.ascontiguousarray(axes[:, ::-1])
        checkpoints = np.unique(
            np.searchsorted(cum_var, np.multiply(VARIANCE_THRESHOLDS, cum_var[-1])) + 1
        )
        required_depth = math.ceil(math.log2(max(vectors.count / tile_rows, 1)))
        depth = min(required_depth, MAX_CELL_DEPTH, vectors.dimensions)
        split_values = np.zeros(1 << depth)
        if depth:
            sample = vectors.sample(max(MIN_SAMPLE, SAMPLE_PER_CELL << depth))[
                "embedding"
            ]
            points = (
                normalize_rows(to_matrix(sample, vectors.dimensions)) @ axes[:, :depth]
            )
            nodes = np.ones(len(points), np.int64)
            for coords in points.T:
                for node in np.unique(nodes):
                    split_values[node] = np.median(coords[nodes == node])
                nodes = 2 * nodes + (coords > split_values[nodes])
        return cls(threshold, axes, checkpoints, depth, split_values)

    def cells(self, embeddings: pa.Array) -> pa.Array:
        return pa.array(self._homes(self._leading(embeddings)))

    def tiles(
        self, tiles_per_cell: np.ndarray, embeddings: pa.Array, hashes: pa.Array
    ) -> pa.Array:
        """Return each vector's assigned tile and the candidate tiles within its search radius."""
        points = self._leading(embeddings)
        tile_offsets = ragged_offsets(tiles_per_cell)
        cell_ids = self._homes(points)
        batch_size = _MAX_FRONTIER_CELLS >> self.depth
        candidates = []
        for start in range(0, len(points), batch_size):
            nearby_cells, counts = self._cells_in_reach(
                points[start : start + batch_size]
            )
            tiles = ragged_ranges(
                tile_offsets[nearby_cells], tiles_per_cell[nearby_cells]
            )
            candidates.append(
                to_list_array(tiles, ragged_sums(tiles_per_cell[nearby_cells], counts))
            )
        tile_ids = pa.array(
            tile_offsets[cell_ids] + hashes.to_numpy() % tiles_per_cell[cell_ids]
        )
        return pa.StructArray.from_arrays(
            [tile_ids, pa.concat_arrays(candidates)], ["home", "reach"]
        )

    def compare(self, low_tile: int, high_tile: int, rows: pa.Table) -> pa.Table:
        """Count links between two tiles, or within one, and reduce them to one edge per vector."""
        ids, weights, tile_ids = (
            rows[name].to_numpy() for name in ("vec_id", "copies", "home")
        )
        vectors = rescale_rows(to_matrix(rows["embedding"], len(self.axes)))
        norms = np.linalg.norm(vectors, axis=1)
        segments = self._bound_steps(vectors / norms[:, None] @ self.axes)
        low_idx = np.flatnonzero(tile_ids == low_tile)
        high_idx = np.flatnonzero(tile_ids == high_tile)
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for i in range(0, len(low_idx), _BLOCK_SIZE):
            for j in range(
                i if low_tile == high_tile else 0, len(high_idx), _BLOCK_SIZE
            ):
                left = low_idx[i : i + _BLOCK_SIZE]
                right = high_idx[j : j + _BLOCK_SIZE]
                left, right = self._still_possible(segments, left, right)
                if not len(left):
                    continue
                cosines = (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                )
                is_linked = (cosines >= self.threshold) & (
                    (low_tile != high_tile) | (left[:, None] < right)
                )
                link_counts[left] += is_linked @ weights[right]
                link_counts[right] += weights[left] @ is_linked
                row_idx, col_idx = np.nonzero(
                    is_linked & (roots[left, None] != roots[right])
                )
                union_components(roots, left[row_idx], right[col_idx])
        result = pa.table(
            {"vec_id": ids, "n_links": link_counts, "linked_id": ids[roots]}
        )
        return result.filter(link_counts > 0)

    def _bound_steps(self, projected: np.ndarray) -> list[np.ndarray]:
        """Stack each checkpoint's new dimensions with the current and previous suffix norms."""
        segments = []
        prev_norms = np.zeros(len(projected))
        for start, stop in pairwise([0, *self.stops]):
            suffix_norms = np.linalg.norm(projected[:, stop:], axis=1)
            segments.append(
                np.column_stack(
                    [projected[:, start:stop], suffix_norms, prev_norms]
                ).astype(np.float32)
            )
            prev_norms = suffix_norms
        return segments

    def _still_possible(
        self, segments: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune two blocks to the vectors that have a candidate match at every checkpoint.

        One matrix product per checkpoint adds its dimensions and replaces the previous residual
        bound. Bounds are float32, so the cutoff is lowered by more than their rounding error.
        """
        num_terms = sum(segment.shape[1] for segment in segments)
        cutoff = self.threshold - 4 * num_terms * np.finfo(np.float32).eps
        bounds = None
        for segment in segments:
            left_segment = segment[left]
            left_segment[:, -1] *= -1
            delta = left_segment @ segment[right].T
            bounds = delta if bounds is None else bounds + delta
            row_mask = bounds.max(axis=1) >= cutoff
            col_mask = (bounds[row_mask] >= cutoff).any(axis=0)
            left = left[row_mask]
            right = right[col_mask]
            bounds = bounds[row_mask][:, col_mask]
            if not len(left):
                break
        return left, right

    def _leading(self, embeddings: pa.Array) -> np.ndarray:
        # Use row-wise sums instead of a matrix product so rounding does not depend on batching.
        normalized = normalize_rows(to_matrix(embeddings, len(self.axes)))
        coords = [(normalized * axis).sum(axis=1) for axis in self.axes.T[: self.depth]]
        return np.reshape(coords, (self.depth, len(normalized))).T

    def _homes(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for coords in points.T:
            nodes = 2 * nodes + (coords > self.cuts[nodes])
        return nodes - (1 << self.depth)

    def _cells_in_reach(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of the cells within each point's search radius."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_distances = np.zeros(len(points))
        for coords in points.T:
            point_idx = np.repeat(point_idx, 2)
            parents = np.repeat(nodes, 2)
            sides = np.arange(len(point_idx)) % 2
            deltas = coords[point_idx] - self.cuts[parents]
            child_sq_distances = np.repeat(sq_distances, 2) + deltas**2 * (
                (deltas > 0) != sides
            )
            in_radius = (
                child_sq_distances <= 2 - 2 * self.threshold + _ROUNDING_TOLERANCE
            )
            point_idx = point_idx[in_radius]
            nodes = (2 * parents + sides)[in_radius]
            sq_distances = child_sq_distances[in_radius]
        return nodes - (1 << self.depth), np.bincount(point_idx, minlength=len(points))


def _compute_covariance(vectors: VectorTable) -> np.ndarray:
    """Return the covariance of the normalized vectors. Each task emits one partial sum matrix."""
    dim = vectors.dimensions

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim))
        for batch in batches:
            normalized = normalize_rows(to_matrix(batch["embedding"], dim))
            sums += np.vstack([normalized.T @ normalized, normalized.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partials = vectors.rows.select("embedding").mapInArrow(
        sum_moments, "cell bigint, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    means = np.zeros((dim + 1, dim))
    means.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy() / max(
        vectors.count, 1
    )
    return means[:-1] - np.outer(means[-1], means[-1])

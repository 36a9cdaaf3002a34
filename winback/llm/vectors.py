"""Validation of embedding columns and conversion to NumPy matrices."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from winback.llm.lookups import bounded_sample
from winback.llm.tasks import prepare_executors, ragged_offsets
from winback.sources.scratch import materialize


@dataclass(frozen=True)
class VectorTable:
    """A materialized ``vec_id``/``embedding`` table with its row count and maximum dimension."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a table from the rows with a non-null id and a finite, nonzero embedding.

        Rows are deduplicated by id, keeping the lexicographically greatest embedding.
        """
        prepare_executors(df.sparkSession)
        is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
        is_nonzero = exists("embedding", lambda value: value != 0)
        valid_df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        vec_id = col("vec_id").cast("bigint").alias("vec_id")
        deduped_df = materialize(
            valid_df.groupBy(vec_id).agg(F.max("embedding").alias("embedding"))
        )
        count, dimensions = deduped_df.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        return cls(deduped_df, count, dimensions or 1)

    def sample(self, max_rows: int) -> pa.Table:
        """Sample at most ``max_rows`` rows by a hash of the id."""
        return (
            bounded_sample(self.rows, max_rows, "vec_id", self.count)
            .toArrow()
            .sort_by("vec_id")
        )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncated or zero-padded to ``dimensions`` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy().astype(np.int64)
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[
        row_indices, np.arange(len(values)) - ragged_offsets(lengths)[row_indices]
    ] = values
    return matrix[:, :dimensions]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    scaled = rescale_rows(matrix)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)

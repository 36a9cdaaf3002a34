"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import winback
from winback.sources import files
from winback.sources.scratch import make_scratch_path

# Keep batches small because intermediate arrays take roughly 20x the size of the input batch.
MAX_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_applications: set[str] = set()
_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make winback importable on executors and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_applications:
            archive_path = make_scratch_path(spark, "winback") + ".zip"
            files.create_file(spark, archive_path, _build_package_archive())
            sc.addPyFile(archive_path)
            _prepared_applications.add(sc.applicationId)


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``batch_fn`` to Arrow batches.

    ``batch_fn`` is broadcast along with its bound model, whose size must not depend on the data.
    The UDF is marked nondeterministic so the optimizer does not re-evaluate it for each filter on
    its result.
    """
    prepare_executors(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    def apply(*columns: pa.Array) -> pa.Array:
        result = broadcast_fn.value(*columns)
        # Python workers are reused across jobs and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply, return_type).asNondeterministic()


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = 2 * MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes``. Texts are never split, even if oversized."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff(ragged_offsets(sizes) // max_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def ragged_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in a ragged array."""
    return np.cumsum(lengths) - lengths


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - ragged_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def ragged_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence in a ragged integer array. Empty sequences sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _build_package_archive() -> bytes:
    package_dir = Path(winback.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()

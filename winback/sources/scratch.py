"""Scratch storage for intermediate results, in the shared ``spark.checkpoint.dir`` folder.

Nothing is stored on executor-local disks, so results survive executor loss.
"""

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from winback.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up on application exit."""
    with _lock:
        shared_folder = _get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_folder)
        if key not in _application_folders:
            _application_folders[key] = files.make_temporary_folder(
                spark, shared_folder, "winback"
            )
    return files.join(_application_folders[key], files.generate_unique_name(prefix))


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or a scratch path if it is unset.

    Jobs never write directly to ``output_dir``, so overwriting one output leaves the others intact.
    """
    return (
        files.join(output_dir, name) if output_dir else make_scratch_path(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    The table is Parquet, so later passes read only the columns they need, and Spark has
    accurate size statistics when deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = files.make_temporary_folder(spark, tempfile.gettempdir(), "winback")
    if sc.getCheckpointDir() is None:
        # Spark ML checkpoints here to truncate lineage when training gradient-boosted trees.
        sc.setCheckpointDir(folder)
    return folder

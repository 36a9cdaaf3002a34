"""Path and small-file helpers for Hadoop-compatible file systems: local, HDFS or object stores."""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FolderStatus:
    """The total size and last modification time of a folder's contents."""

    size_bytes: int
    modified_at: datetime | None


def join(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``. Unlike ``pathlib``, preserves schemes such as ``s3a://``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def generate_unique_name(prefix: str) -> str:
    """Generate a folder, file or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_folder_status(spark: SparkSession, folder: str) -> FolderStatus:
    """Return a folder's total size and the latest modification time of its entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return FolderStatus(0, None)
    mtimes = [entry.getModificationTime() for entry in fs.listStatus(hadoop_path)]
    modified_at = datetime.fromtimestamp(max(mtimes) // 1000, UTC) if mtimes else None
    return FolderStatus(fs.getContentSummary(hadoop_path).getLength(), modified_at)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a new folder in ``parent``. Only the new folder is deleted on application exit."""
    folder = join(parent, generate_unique_name(prefix))
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def claim(spark: SparkSession, folder: str) -> str:
    """Mark ``folder`` as an output that later runs may overwrite, and return it.

    A non-empty folder without a marker is not owned by winback and raises ``FileExistsError``.
    The marker file is stored next to the folder so that it survives an interrupted write.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_path = fs.makeQualified(hadoop_path)
    marker_path = join(
        hadoop_path.getParent().toString(), f".{hadoop_path.getName()}.winback"
    )
    if not exists(spark, marker_path):
        if list_names(spark, folder):
            raise FileExistsError(
                f"{folder} is not an output of winback and will not be replaced"
            )
        create_json(spark, marker_path, {"replaceable": hadoop_path.getName()})
    return folder


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file. Fails if it already exists."""
    create_file(spark, path, json.dumps(content, indent=2).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Fails if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(generate_unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

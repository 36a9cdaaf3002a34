"""A Parquet table with one row per key, maintained through upserts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from winback.runtime import create_local_dataframe
from winback.sources import files
from winback.sources.schemas import to_ddl
from winback.sources.versions import Versions

# At this many folders or more, an upsert also compacts the newest ones to keep reads cheap.
MAX_FOLDERS = 8
# A folder is compacted only once all newer folders combined reach this fraction of its size.
COMPACTION_THRESHOLD = 0.5

_VERSION_COLUMN = "row_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads take the latest per key.

    Upserted rows and the caller's progress metadata are committed atomically. An interrupted job
    therefore leaves the last committed version readable, with progress that matches its contents.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    def progress(self) -> dict:
        """Return the progress metadata recorded by committed upserts."""
        version = self._versions.latest()
        return version.content["progress"] if version else {}

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the keys in ``matching``."""
        version = self._versions.latest()
        folders = version.content["folders"] if version else []
        df = self._read_folders(folders)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return (self._newest(df) if len(folders) > 1 else df).select(*self.columns)

    def upsert(self, updates_df: DataFrame, **progress: object) -> None:
        """Upsert ``updates_df``, which must have one row per key, and record ``progress``."""
        version = self._versions.latest()
        manifest = version.content if version else {"folders": [], "progress": {}}
        folders = manifest["folders"]
        df = updates_df.select(
            *(col(name).cast(data_type) for name, data_type in self.columns.items()),
            lit(version.number if version else 0).alias(_VERSION_COLUMN),
        )
        if to_compact := self._due_for_merging(folders):
            df = self._newest(self._read_folders(to_compact).unionByName(df))
            folders = folders[: -len(to_compact)]
        folder = files.generate_unique_name("rows")
        df.write.parquet(files.join(self.path, folder))
        self._versions.publish(
            {
                "folders": [*folders, folder],
                "progress": manifest["progress"] | progress,
            },
            version,
        )

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def _due_for_merging(self, folders: list[str]) -> list[str]:
        if len(folders) < MAX_FOLDERS:
            return []
        to_compact, newer_bytes = [], 0
        for folder in reversed(folders):
            size = files.get_folder_status(
                self.spark, files.join(self.path, folder)
            ).size_bytes
            if to_compact and newer_bytes < COMPACTION_THRESHOLD * size:
                break
            to_compact = [folder, *to_compact]
            newer_bytes = newer_bytes + size
        return to_compact if len(to_compact) > 1 else []

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = to_ddl({**self.columns, _VERSION_COLUMN: "int"})
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = [files.join(self.path, folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        # A key has at most one row per folder, so window partitions stay small.
        version_window = Window.partitionBy(*self.key).orderBy(desc(_VERSION_COLUMN))
        ranked_df = rows.withColumn("age", row_number().over(version_window))
        return ranked_df.filter(col("age") == 1).drop("age")

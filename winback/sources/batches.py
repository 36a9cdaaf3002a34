"""Split a feed into consecutive batches and load them incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from winback.functions.dates import month_of
from winback.runtime import create_local_dataframe
from winback.sources import files
from winback.sources.dated_table import PARTITION_COLUMN, rebalance_and_sort
from winback.sources.schemas import TableSpec, to_ddl
from winback.sources.versions import Versions


@dataclass(frozen=True)
class Batch:
    """An inclusive range, ``first`` to ``last``, of a date or sequence number ``column``."""

    column: str
    first: date | int
    last: date | int

    @property
    def name(self) -> str:
        """The batch identifier used in the version log."""
        return f"{self.first}_to_{self.last}"

    @property
    def contains(self) -> Column:
        """A predicate that matches the rows in this batch."""
        return col(self.column).between(self.first, self.last)


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[Batch]:
    """Split ``column`` into ``num_batches`` equal ranges, or fewer if its range is too narrow."""
    if num_batches < 1:
        raise ValueError("A feed needs at least one batch")
    min_value, max_value, null_count = df.agg(
        F.min(column), F.max(column), count_if(col(column).isNull())
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} rows have no {column} and would fall in no batch"
        )
    if min_value is None:
        return []
    step = timedelta(days=1) if isinstance(min_value, date) else 1
    range_size = (max_value - min_value) // step + 1
    boundaries = sorted(
        {range_size * index // num_batches for index in range(num_batches + 1)}
    )
    return [
        Batch(column, min_value + start * step, min_value + (end - 1) * step)
        for start, end in pairwise(boundaries)
    ]


@dataclass(frozen=True)
class BatchedTable:
    """A month-partitioned table that supports resumable batch loads.

    Each batch is written to its own folder and becomes visible once committed to the version log.
    Output from an interrupted batch is never read, so no batch is lost or duplicated.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def load(
        self, df: DataFrame, batches: Sequence[Batch], stop_after: int | None = None
    ) -> int:
        """Load up to ``stop_after`` of ``batches`` from ``df`` and return the number remaining.

        Resumes an incomplete load of the same batches. Otherwise starts a new load, whose
        first batch overwrites the table and whose later batches are appended.
        """
        version_log = Versions(self.spark, self.path)
        version = version_log.latest()
        planned = [batch.name for batch in batches]
        resuming = (
            version
            and version.content["planned"] == planned
            and version.content["open"]
        )
        folders = version.content["folders"] if resuming else []
        for batch in batches[len(folders) :][:stop_after]:
            folders = [*folders, self._write(df, batch)]
            progress = {
                "planned": planned,
                "folders": folders,
                "open": len(folders) < len(planned),
            }
            version_log.publish(progress, version)
            version = version_log.latest()
        return len(batches) - len(folders)

    def read(self) -> DataFrame:
        """Read the committed batches, including ``PARTITION_COLUMN`` for pruning by month."""
        schema = to_ddl({**self.spec.columns, PARTITION_COLUMN: "date"})
        version = Versions(self.spark, self.path).latest()
        if version is None:
            return create_local_dataframe(self.spark, [], schema)
        paths = [files.join(self.path, folder) for folder in version.content["folders"]]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.spec.columns, PARTITION_COLUMN)

    def _write(self, df: DataFrame, batch: Batch) -> str:
        folder = files.generate_unique_name(f"batch={batch.name}")
        batch_df = df.filter(batch.contains).select(*self.spec.columns)
        sorted_df = rebalance_and_sort(
            batch_df, month_of(self.spec.date_column), self.spec.cluster_by
        )
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(
            files.join(self.path, folder)
        )
        return folder

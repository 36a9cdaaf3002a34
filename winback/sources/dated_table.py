"""An append-only Parquet table, partitioned by event month or day."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from winback.functions.dates import day_of, month_of
from winback.operators.skew import HotKeys, find_hot_keys
from winback.runtime import create_local_dataframe
from winback.sources import files
from winback.sources.schemas import TableSpec, to_ddl
from winback.sources.scratch import materialize

# The partition column of every stored table. It belongs to the storage layout, not the data model.
PARTITION_COLUMN = "partition_date"

# Months keep files large at modest volumes; days suit tables that grow by many gigabytes a day.
PARTITION_GRAINS = {"month": month_of, "day": day_of}

# String IDs make up most of a record and compress poorly with Spark's default codec.
COMPRESSION = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def rebalance_and_sort(
    df: DataFrame, partition: Column | None, cluster_by: Sequence[str]
) -> DataFrame:
    """Prepare ``df`` to be written as few files per partition, each sorted by ``cluster_by``.

    Rebalancing, unlike repartitioning, lets Spark split a partition that is too large for a task.
    """
    if partition is None:
        return df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by)
    df = df.withColumn(PARTITION_COLUMN, partition).hint("rebalance", PARTITION_COLUMN)
    return df.sortWithinPartitions(PARTITION_COLUMN, *cluster_by)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table that supports idempotent, deduplicating appends.

    Duplicates share the same date, so detecting new records reads only the key columns of the
    partitions that the incoming rows fall in; other partitions are not even listed. A period is
    identified by its start date, or None for rows with a null date. Without a ``date_column``, all
    rows belong to the None period and the table is unpartitioned.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    date_column: str | None
    cluster_by: tuple[str, ...] = ()
    grain: str = "month"

    @classmethod
    def for_spec(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        grain: str = "month",
        **extra_columns: str,
    ) -> Self:
        """Build a table from ``spec``, adding ``extra_columns`` given as ``name=type``."""
        columns = {**spec.columns, **extra_columns}
        return cls(
            spark, path, columns, spec.key, spec.date_column, spec.cluster_by, grain
        )

    def read(
        self, period_filter: Callable[[date | None], bool] = lambda period: True
    ) -> DataFrame:
        """Read the partitions that match ``period_filter``."""
        folders = [
            folder
            for period, folder in self._folders().items()
            if period_filter(period)
        ]
        if not folders:
            return create_local_dataframe(self.spark, [], to_ddl(self.columns))
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self.columns)

    def periods_of(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct partition periods of ``df``. The date range bounds their number."""
        if self.date_column is None:
            return {None}
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def missing(self, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct incoming records that are not yet in the table."""
        return self._unheld(incoming_df).distinct()

    def without(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in ``existing_df``."""
        return self._compare(df, existing_df, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating."""
        self._write(
            rebalance_and_sort(
                df.select(*self.columns), self._period(), self.cluster_by
            )
        )

    def append_missing(
        self,
        incoming_df: DataFrame,
        *,
        periods: set[date | None] | None = None,
        hot: HotKeys | None = None,
    ) -> None:
        """Append the incoming records that are not yet in the table. Safe to retry after a failure.

        A single range shuffle both co-locates duplicates and clusters the output files. A large
        period is split into many ranges. Passing the input's ``periods`` or ``hot`` keys, if
        already known, saves one pass over it each.
        """
        new_df = self._unheld(incoming_df.select(*self.columns), periods, hot)
        sort_columns = self.cluster_by
        key_columns = self.key
        if self.date_column:
            new_df = new_df.withColumn(PARTITION_COLUMN, self._period())
            sort_columns = (PARTITION_COLUMN, *sort_columns)
            key_columns = (*key_columns, self.date_column)
        partitioned_df = new_df.repartitionByRange(
            *dict.fromkeys([*sort_columns, *key_columns])
        )
        self._write(partitioned_df.distinct().sortWithinPartitions(*sort_columns))

    def _unheld(
        self,
        incoming_df: DataFrame,
        periods: set[date | None] | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Return incoming rows with new keys. Hot-key duplicates are reduced; others may remain."""
        reduced_df = (hot or find_hot_keys(incoming_df, self.key)).thin_copies(
            incoming_df
        )
        if not self._folders():
            return reduced_df
        periods = self.periods_of(incoming_df) if periods is None else periods
        existing_keys_df = self.read(periods.__contains__).select(*self.key)
        # A small input is broadcast to the stored keys, so only matching keys leave the scan.
        matched_keys_df = self._compare(existing_keys_df, reduced_df, "left_semi")
        # Materialize so Spark can broadcast a small match set instead of shuffling a large input.
        return self.without(reduced_df, materialize(matched_keys_df))

    def _write(self, sorted_df: DataFrame) -> None:
        partition_by = PARTITION_COLUMN if self.date_column else None
        sorted_df.write.parquet(self.path, "append", partition_by, COMPRESSION)

    def _period(self) -> Column | None:
        return (
            PARTITION_GRAINS[self.grain](self.date_column) if self.date_column else None
        )

    def _compare(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(
            *(col(name).alias(f"_other_{name}") for name in self.key)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_other_{name}")) for name in self.key
        ]
        return df.join(keys_df, join_condition, how)

    def _folders(self) -> dict[date | None, str]:
        names = files.list_names(self.spark, self.path)
        folders = {}
        if self.date_column is None:
            return {None: self.path} if names else {}
        for name in names:
            column, _, value = name.partition("=")
            if column == PARTITION_COLUMN:
                period = None if value == _NULL_PARTITION else date.fromisoformat(value)
                folders[period] = files.join(self.path, name)
        return folders

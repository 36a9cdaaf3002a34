"""Manage the shop's tables as a database in the Spark session catalog."""

import threading
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from winback.sources import files
from winback.sources.dated_table import (
    PARTITION_COLUMN,
    PARTITION_GRAINS,
    rebalance_and_sort,
)
from winback.sources.schemas import TABLES, TableSpec, to_ddl
from winback.sources.shop import Shop

_current_database_lock = threading.Lock()


@dataclass(frozen=True)
class TableInfo:
    """Catalog and file system metadata for a table. Optional fields are None if it is missing."""

    table_name: str
    found: bool
    size_bytes: int | None = None
    created: str | None = None
    modified_at: datetime | None = None


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables in the folder of ``database``, partitioned by date and sorted by lookup keys.

    Date-partitioned tables have a ``partition_date`` column in addition to their declared schema.
    Filtering on it enables partition pruning.
    """

    spark: SparkSession
    database: str

    @property
    def shop(self) -> Shop:
        """The stored tables with their declared columns, for use with any operator."""

        def read_table(spec: TableSpec) -> DataFrame:
            return self.spark.table(self.qualified(spec.name)).drop(PARTITION_COLUMN)

        return Shop(self.spark, read_table)

    def qualified(self, name: str) -> str:
        """Return the quoted, fully qualified name of a table or view in this database."""
        return f"{_quote(self.database)}.{_quote(name)}"

    def has(self, name: str) -> bool:
        """Return whether the database has a table or view with this name."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def exists(self, location: str | None = None) -> bool:
        """Return whether the database is in the catalog or its target location contains files."""
        default_path = files.join(
            self.spark.conf.get("spark.sql.warehouse.dir"), self.database.lower()
        )
        in_catalog = self.spark.catalog.databaseExists(_quote(self.database))
        return in_catalog or bool(
            files.list_names(self.spark, location or f"{default_path}.db")
        )

    def ensure_database(self, location: str | None = None) -> None:
        """Create the database if it is missing, at ``location`` or the catalog's default."""
        location_clause = " LOCATION :location" if location else ""
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{location_clause}"
        )
        self.spark.sql(statement, args={"location": location} if location else None)

    def create_tables(self, specs: Iterable[TableSpec] = TABLES.values()) -> None:
        """Register tables missing from the catalog, picking up any existing data files."""
        for spec in specs:
            if self.has(spec.name):
                continue
            name = self.qualified(spec.name)
            folder = self._folder(spec)
            files.make_folder(self.spark, folder)
            partition_clause = (
                f"PARTITIONED BY ({PARTITION_COLUMN} date)" if spec.date_column else ""
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(spec.columns)}) "
                f"USING parquet {partition_clause} LOCATION :folder",
                args={"folder": folder},
            )
            if spec.date_column:
                self.spark.catalog.recoverPartitions(name)

    def attach_stored_tables(self) -> list[str]:
        """Re-register fully written tables and return the names of all registered shop tables.

        A catalog without a metastore loses its table definitions when the application ends.
        """
        self.create_tables(
            spec
            for spec in TABLES.values()
            if files.exists(self.spark, files.join(self._folder(spec), "_SUCCESS"))
        )
        return [name for name in TABLES if self.has(name)]

    def save_table(
        self,
        df: DataFrame,
        spec: TableSpec,
        *,
        mode: str = "overwrite",
        grain: str = "month",
    ) -> bool:
        """Overwrite a table with ``df``, or append to it. Return whether any rows were written.

        Empty input leaves the table unchanged, because it usually indicates a failed delivery.
        """
        if grain not in PARTITION_GRAINS:
            raise ValueError(
                f"Unknown grain {grain!r}; choose from {', '.join(PARTITION_GRAINS)}"
            )
        if df.isEmpty():
            return False
        partition_expr = (
            PARTITION_GRAINS[grain](spec.date_column) if spec.date_column else None
        )
        rebalance_and_sort(
            df.select(*spec.columns), partition_expr, spec.cluster_by
        ).write.saveAsTable(
            self.qualified(spec.name),
            format="parquet",
            mode=mode,
            partitionBy=PARTITION_COLUMN if spec.date_column else None,
            path=files.claim(self.spark, self._folder(spec)),
            partitionOverwriteMode="static",
        )
        return True

    def table_info(self, name: str) -> TableInfo:
        """Return a table's size on disk, creation time and last modification time."""
        if not self.has(name):
            return TableInfo(name, found=False)
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        status = files.get_folder_status(self.spark, details["Location"])
        created = details.get("Created Time")
        return TableInfo(name, True, status.size_bytes, created, status.modified_at)

    def query(
        self,
        statement: str,
        views: Mapping[str, str] | None = None,
        /,
        **parameters: object,
    ) -> DataFrame:
        """Run SQL with ``:name`` parameters, resolving unqualified table names in this database.

        ``views`` maps names to SQL statements, registered as temporary views for this query only.
        """
        catalog, views = self.spark.catalog, views or {}
        with _current_database_lock, ExitStack() as cleanup:
            cleanup.callback(catalog.setCurrentDatabase, catalog.currentDatabase())
            catalog.setCurrentDatabase(_quote(self.database))
            for name, view_sql in views.items():
                self.spark.sql(view_sql).createTempView(name)
                cleanup.callback(catalog.dropTempView, name)
            return self.spark.sql(statement, args=parameters or None)

    def _folder(self, spec: TableSpec) -> str:
        database = self.spark.catalog.getDatabase(_quote(self.database))
        return files.join(unquote(database.locationUri), spec.name)


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

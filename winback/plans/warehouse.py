"""Warehouse jobs that load, query and export the source tables."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from winback.defaults import AS_OF
from winback.operators import checks, orders, profiling
from winback.operators.coercion import coerce_types, drop_internal_columns
from winback.plans.quality import review_quality
from winback.reporting import logger, report
from winback.runtime import create_local_dataframe, map_concurrently
from winback.sources import files, schemas
from winback.sources.csv_files import read_csv, write_csv
from winback.sources.schemas import CORE_TABLE_NAMES, table_spec
from winback.sources.scratch import resolve_output_path, make_scratch_path
from winback.sources.shop import Shop
from winback.sources.warehouse import Warehouse

ACTIVE_CUSTOMERS_VIEW = "active_customers_summary"

# Pre-aggregate orders so the join stays one-to-one even when orders are skewed by customer.
_ACTIVE_CUSTOMERS = """
    SELECT customer_id, customer_segment, registration_date, account_status,
           coalesce(total_orders, 0) AS total_orders, total_spent, last_order_date,
           CAST(datediff(DATE '{as_of}', last_order_date) AS BIGINT) AS days_since_last_order
    FROM {customers}
    LEFT JOIN (
        SELECT customer_id, count(DISTINCT order_id) AS total_orders,
               CAST(sum(order_value) AS DECIMAL(18, 2)) AS total_spent,
               max(order_date) AS last_order_date
        FROM {orders}
        GROUP BY customer_id
    ) USING (customer_id)
    WHERE account_status = 'active'
"""

# Default query for ``warehouse_sql_query``: active customers' spend and refunds by segment.
SEGMENT_REVENUE = """
    WITH refunds AS (
        SELECT customer_id, sum(refund_amount) AS refunded
        FROM (SELECT DISTINCT return_id, order_id, refund_amount FROM order_returns)
        JOIN (SELECT DISTINCT order_id, customer_id FROM customer_orders) USING (order_id)
        GROUP BY customer_id
    )
    SELECT customer_segment, count(*) AS active_customers,
           CAST(sum(total_orders) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(total_spent), 0) AS DECIMAL(18, 2)) AS total_spent,
           CAST(coalesce(sum(refunded), 0) AS DECIMAL(18, 2)) AS total_refunded
    FROM active_customers_summary LEFT JOIN refunds USING (customer_id)
    GROUP BY customer_segment
"""


def open_warehouse(
    spark: SparkSession, database: str | None, location: str | None
) -> Warehouse:
    """Open or create the named database, or create a scratch database if no name is given."""
    if database is None:
        database = files.generate_unique_name("winback")
        location = location or make_scratch_path(spark, "warehouse")
    warehouse = Warehouse(spark, database)
    warehouse.ensure_database(location)
    return warehouse


def load_tables(
    shop: Shop, warehouse: Warehouse, tables: Sequence[str], grain: str = "month"
) -> dict[str, bool]:
    """Overwrite the given tables with type-coerced feeds and return whether each feed had rows."""

    def load_table(name: str) -> bool:
        spec = table_spec(name)
        return warehouse.save_table(
            coerce_types(shop.read(spec), spec), spec, grain=grain
        )

    return dict(zip(tables, map_concurrently(shop.spark, load_table, tables)))


def publish_views(warehouse: Warehouse, as_of: date) -> None:
    """Create or replace the view of active customers, once the warehouse has its two tables."""
    if not (
        warehouse.has(schemas.CUSTOMERS.name) and warehouse.has(schemas.ORDERS.name)
    ):
        return
    view = warehouse.qualified(ACTIVE_CUSTOMERS_VIEW)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_active_customers(warehouse, as_of)}"
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    location: str | None = None,
    tables: Sequence[str] = CORE_TABLE_NAMES,
    grain: str = "month",
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the source tables into a typed, date-partitioned database and return table statistics.

    Each table is overwritten, so an interrupted load is safe to rerun. Empty feeds are skipped.
    After the load, table sizes, timestamps and data quality results for the stored tables are
    logged. The returned statistics exclude ``partition_date``, which is only used for partitioning.
    """
    warehouse = open_warehouse(spark, database, location)
    was_loaded = load_tables(
        Shop.from_folder(spark, data_dir), warehouse, tables, grain
    )
    publish_views(warehouse, as_of)

    def collect_table_stats(name: str) -> tuple:
        if not was_loaded[name]:
            return name, "skipped", None, None, None
        [size] = profiling.compute_table_size(
            warehouse.shop.read(table_spec(name))
        ).collect()
        return name, "loaded", *size

    stats_df = create_local_dataframe(
        spark,
        map_concurrently(spark, collect_table_stats, tables),
        "table_name string, status string, num_rows bigint, num_columns bigint, null_cells bigint",
    )
    report({"stored tables": describe_tables(warehouse, tables)})
    if not _run_quality_checks(warehouse, as_of):
        report({"row counts": stats_df.select("table_name", "num_rows")})
    return stats_df


def describe_tables(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return each table's existence flag, size in bytes, and creation and modification times."""
    table_infos = map_concurrently(warehouse.spark, warehouse.table_info, tables)
    return create_local_dataframe(
        warehouse.spark,
        [astuple(info) for info in table_infos],
        "table_name string, found boolean, size_bytes bigint, "
        "created string, modified_at timestamp",
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = SEGMENT_REVENUE,
    database: str | None = None,
    location: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run an analyst's SQL statement over the warehouse's tables and views.

    With ``database``, it runs on what an earlier load stored there. Without one, the delivered
    tables are first loaded into a scratch database. Views count days up to ``as_of`` if that is
    given, and otherwise up to the date of their load.
    """
    no_tables_error = ValueError(
        f"The database {database!r} holds no tables; run warehouse_load first"
    )
    if database is not None and not Warehouse(spark, database).exists(location):
        raise no_tables_error
    warehouse = open_warehouse(spark, database, location)
    if database is None:
        load_tables(Shop.from_folder(spark, data_dir), warehouse, CORE_TABLE_NAMES)
        warehouse.create_tables()
    elif not warehouse.attach_stored_tables():
        raise no_tables_error
    if not warehouse.has(ACTIVE_CUSTOMERS_VIEW):
        publish_views(warehouse, AS_OF)
    if as_of is None or not warehouse.has(ACTIVE_CUSTOMERS_VIEW):
        return warehouse.query(statement)
    return warehouse.query(
        statement, {ACTIVE_CUSTOMERS_VIEW: _active_customers(warehouse, as_of)}
    )


def active_customers_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Publish each active customer's order count, spend and recency as a global temp view.

    Using ``global_temp.active_customers_summary`` avoids shadowing the persistent view of the
    same name created by ``warehouse_load``. Spend is summed over all rows, including duplicates.
    """
    shop = Shop.from_folder(spark, data_dir)
    statement = _ACTIVE_CUSTOMERS.replace("{as_of}", as_of.isoformat())
    summary = spark.sql(statement, customers=shop.customers, orders=shop.orders)
    summary.createOrReplaceGlobalTempView(ACTIVE_CUSTOMERS_VIEW)
    return summary


def tables_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = CORE_TABLE_NAMES,
) -> DataFrame:
    """Export each non-empty table as CSV to ``<output_dir>/<table>`` and return column checksums.

    Checksums are computed by reading the exported files back. Internal columns are dropped, and
    any previous export of a table is overwritten.
    """
    shop = Shop.from_folder(spark, data_dir)

    def export_table(name: str) -> list[tuple]:
        df = drop_internal_columns(shop.read(table_spec(name)))
        if df.isEmpty():
            return []
        output_path = resolve_output_path(spark, output_dir, name)
        write_csv(df, output_path)
        checksums = profiling.compute_column_checksums(
            read_csv(spark, output_path, df.schema)
        )
        return [(name, *row) for row in checksums.collect()]

    return create_local_dataframe(
        spark,
        [row for rows in map_concurrently(spark, export_table, tables) for row in rows],
        "table_name string, column_name string, row_count bigint, "
        "missing_count bigint, text_length bigint",
    )


def returns_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and amount strings in the returns feed; unparseable values become null."""
    return coerce_types(Shop.from_folder(spark, data_dir).returns, schemas.RETURNS)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's size, mean order value, return rate and payment methods."""
    shop = Shop.from_folder(spark, data_dir)
    return orders.compute_summary_metrics(shop.customers, shop.orders, shop.returns)


def _active_customers(warehouse: Warehouse, as_of: date) -> str:
    return _ACTIVE_CUSTOMERS.format(
        customers=warehouse.qualified(schemas.CUSTOMERS.name),
        orders=warehouse.qualified(schemas.ORDERS.name),
        as_of=as_of.isoformat(),
    )


def _run_quality_checks(warehouse: Warehouse, as_of: date) -> bool:
    """Run data quality checks on the stored tables and return whether every check could run."""
    try:
        results, _ = review_quality(warehouse.shop, as_of)
    except checks.SPARK_ERRORS:
        logger.exception("The data checks could not run")
        return False
    return results.filter("value IS NULL").isEmpty()

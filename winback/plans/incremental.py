"""Jobs that update stored tables incrementally.

Each load has a step that applies one batch, for a scheduler to call as data arrives, and a job that
runs a full source table through that step. Every step is idempotent and safe to interrupt.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    xxhash64,
)

from winback.defaults import AS_OF
from winback.functions.dates import day_of
from winback.functions.numbers import MONEY_TYPE, to_flag
from winback.operators import accounts, orders, prices
from winback.operators.coercion import coerce_types, first_missing_column, is_incomplete
from winback.operators.joins import union_all
from winback.operators.skew import find_hot_keys
from winback.runtime import map_concurrently
from winback.sources import files, schemas
from winback.sources.batches import Batch, BatchedTable, split_into_batches
from winback.sources.dated_table import DatePartitionedTable
from winback.sources.keyed_table import KeyedTable
from winback.sources.schemas import BATCH_DATE, TableSpec
from winback.sources.scratch import materialize, resolve_output_path
from winback.sources.shop import Shop

ACCOUNT_COLUMNS = {
    **schemas.CUSTOMERS.columns,
    "status_date": "date",
    "status_id": "bigint",
}
PRICE_COLUMNS = {
    "product_id": "bigint",
    "effective_date": "date",
    **schemas.PRICING.columns,
}
TOTALS_COLUMNS = {
    "customer_id": "bigint",
    "order_count": "bigint",
    "total_spent": MONEY_TYPE,
    "last_order_date": "date",
}
LEDGER_COLUMNS = {
    **{
        name: schemas.ORDERS.columns[name]
        for name in ("order_id", *schemas.REQUIRED_ORDER_COLUMNS)
    },
    "delivered_on": "date",
    "merge_number": "int",
}


def load_validated(
    source_df: DataFrame,
    spec: TableSpec,
    folder: str,
    required: Sequence[str] | None = None,
    *,
    side_by_side: bool = True,
) -> DataFrame:
    """Append new complete records to ``accepted`` and new incomplete ones to ``quarantine``.

    A record is complete if it has a value in every ``required`` column (default:
    ``spec.required``). Returns all rows of both tables in ``folder``, with ``accepted`` and
    ``missing_column`` columns. ``side_by_side`` writes the two tables concurrently, which uses
    extra memory for no benefit if many sources are already being loaded in parallel.
    """
    spark = source_df.sparkSession
    quarantine_path = files.join(folder, "quarantine")
    tables = {
        True: DatePartitionedTable.for_spec(
            spark, files.join(folder, "accepted"), spec
        ),
        False: DatePartitionedTable.for_spec(
            spark, quarantine_path, spec, missing_column="string"
        ),
    }
    required = required or spec.required
    missing_column = first_missing_column(required)
    incomplete = is_incomplete(required)
    validated_df = coerce_types(source_df, spec).withColumn(
        "missing_column", missing_column
    )
    hot_keys = find_hot_keys(validated_df, spec.key)

    def write_records(accepted: bool) -> DataFrame:
        # Appending takes several passes, so materialize rejected rows to avoid source rescans.
        incoming_df = (
            validated_df.filter(~incomplete)
            if accepted
            else materialize(validated_df.filter(incomplete))
        )
        tables[accepted].append_missing(incoming_df, hot=hot_keys)
        return tables[accepted].read().withColumn("accepted", lit(accepted))

    return union_all(
        map_concurrently(spark, write_records, tables)
        if side_by_side
        else map(write_records, tables)
    )


def orders_validated_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load deduplicated orders, quarantining those without a customer, date or value."""
    orders_df = Shop.from_folder(spark, data_dir).orders
    path = resolve_output_path(spark, output_dir, "validated_orders")
    return load_validated(
        orders_df, schemas.ORDERS, path, schemas.REQUIRED_ORDER_COLUMNS
    )


def warehouse_validated_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables: Sequence[str] = schemas.CORE_TABLE_NAMES,
) -> DataFrame:
    """Deduplicate and load each table, quarantine incomplete rows, and count rows by outcome.

    Each table has an ``accepted`` and a ``quarantine`` folder in ``<output_dir>/validated``.
    Distinct rows that share an ID are kept. A rejected row's outcome is its first missing column.
    """
    shop = Shop.from_folder(spark, data_dir)
    base_path = resolve_output_path(spark, output_dir, "validated")

    def load_table(spec: TableSpec) -> DataFrame:
        full_row_spec = replace(spec, key=tuple(spec.columns))
        path = files.join(base_path, spec.name)
        return load_validated(
            shop.read(spec), full_row_spec, path, side_by_side=False
        ).select(
            lit(spec.name).alias("table_name"),
            coalesce("missing_column", lit("accepted")).alias("outcome"),
            sum(to_flag(isnull(name)) for name in spec.columns).alias("nulls"),
        )

    loaded_df = union_all(
        map_concurrently(spark, load_table, list(map(schemas.table_spec, tables)))
    )
    return loaded_df.groupBy("table_name", "outcome").agg(
        count("*").alias("stored_rows"), F.sum("nulls").alias("null_cells")
    )


def views_batch_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Load product views in batches by batch date and return a daily summary of the stored table.

    The first batch overwrites existing data. The load stops after every batch and resumes from its
    checkpoint, exactly as it would after a failure.
    """
    views = Shop.from_folder(spark, data_dir).views
    table = BatchedTable(
        spark, resolve_output_path(spark, output_dir, "loaded_views"), schemas.VIEWS
    )
    planned_batches = split_into_batches(views, BATCH_DATE, batches)
    remaining = len(planned_batches)
    while remaining:
        remaining = table.load(views, planned_batches, stop_after=1)
    return (
        table.read()
        .groupBy(day_of("view_timestamp").alias("view_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("view_id").alias("distinct_views"),
            F.min("view_timestamp").alias("first_view_at"),
            F.max("view_timestamp").alias("last_view_at"),
        )
    )


def get_account_table(spark: SparkSession, output_dir: str | None) -> KeyedTable:
    """Return the accounts table: customers with the date and ID of their current status change."""
    path = resolve_output_path(spark, output_dir, "accounts")
    return KeyedTable(spark, path, ACCOUNT_COLUMNS, ("customer_id",))


def insert_new_accounts(table: KeyedTable, customers: DataFrame) -> None:
    """Insert customers that are not yet in the table, using their profile status."""
    new_customers = customers.join(table.read(), "customer_id", "left_anti")
    table.upsert(
        new_customers.withColumns({"status_date": lit(None), "status_id": lit(None)})
    )


def merge_status_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Apply a batch of status history entries, upserting only the accounts that change."""
    affected_accounts = table.read(matching=changes.select("customer_id").distinct())
    table.upsert(accounts.apply_status_changes(affected_accounts, changes))


def customer_status_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Merge the status history into the accounts table so each account has its latest status."""
    shop = Shop.from_folder(spark, data_dir)
    table = get_account_table(spark, output_dir)
    insert_new_accounts(table, shop.customers)
    for batch in split_into_batches(shop.status_history, "status_id", batches):
        merge_status_changes(table, shop.status_history.filter(batch.contains))
    profiles = shop.customers.select(
        "customer_id", col("account_status").alias("profile_status")
    )
    return (
        table.read()
        .join(profiles, "customer_id", "left")
        .withColumn("changed", col("account_status") != col("profile_status"))
        .select(
            "customer_id",
            "customer_segment",
            "account_status",
            "status_date",
            "changed",
        )
    )


def capture_status_changes(
    history: DatePartitionedTable, customers: DataFrame, run_date: date
) -> DataFrame:
    """Append unrecorded profile status changes to ``history`` and return them."""
    changes = accounts.detect_status_changes(customers, history.read(), run_date)
    null_columns = {
        name: lit(None).cast(history.columns[name])
        for name in ("reason", "changed_by_user_id")
    }
    history.append(changes.withColumns(null_columns))
    return changes


def status_change_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = AS_OF,
) -> DataFrame:
    """Add a history entry for every account whose profile status differs from its recorded status.

    The first run stores a copy of the source history, which then becomes the system of record.
    Raises ``ValueError`` if the source reuses a ``status_id`` for a different entry.
    """
    shop = Shop.from_folder(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "status_history")
    history = DatePartitionedTable.for_spec(spark, path, schemas.STATUS_HISTORY)
    entries_by_id = (
        history.read().unionByName(shop.status_history).distinct().groupBy("status_id")
    )
    if conflict := entries_by_id.count().filter("count > 1").first():
        raise ValueError(
            f"The status_id {conflict.status_id} stands for two different entries"
        )
    history.append_missing(shop.status_history)
    return capture_status_changes(history, shop.customers, run_date)


def get_price_table(spark: SparkSession, output_dir: str | None) -> KeyedTable:
    """Return the price history table, keyed by product and effective date."""
    path = resolve_output_path(spark, output_dir, "price_history")
    return KeyedTable(spark, path, PRICE_COLUMNS, ("product_id", "effective_date"))


def upsert_prices(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert a batch of prices into the history, writing only the products in the batch."""
    affected_prices = table.read(matching=updates.select("product_id").distinct())
    table.upsert(prices.close_price_intervals(affected_prices.unionByName(updates)))


def price_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Maintain a gapless SCD Type 2 history: each price ends the day before the next one starts."""
    pricing = Shop.from_folder(spark, data_dir).pricing
    table = get_price_table(spark, output_dir)
    for batch in split_into_batches(pricing, "pricing_id", batches):
        upsert_prices(table, pricing.filter(batch.contains))
    return table.read()


def get_totals_table(spark: SparkSession, output_dir: str | None) -> KeyedTable:
    """Return the order totals table, keyed by customer."""
    path = resolve_output_path(spark, output_dir, "order_totals")
    return KeyedTable(spark, path, TOTALS_COLUMNS, ("customer_id",))


def merge_order_totals(table: KeyedTable, orders_df: DataFrame, batch: Batch) -> None:
    """Merge the unprocessed orders in a range of batch dates into the customer totals.

    A batch replayed with the same orders is skipped. Otherwise, its new orders are appended to a
    ledger under the next merge number, which is committed together with the updated totals. This
    allows late-arriving orders for dates that were already merged, and ledger entries from an
    interrupted merge are picked up by the next one.
    """
    progress = table.progress()
    merged_batches = progress.get("merged_batches", {})
    merge_number = progress.get("merges", 0) + 1
    batch_df = orders_df.filter(batch.contains).withColumnRenamed(
        BATCH_DATE, "delivered_on"
    )
    checksum = F.sum(xxhash64("order_id").cast("decimal(38,0)")).cast("string")
    fingerprint = list(batch_df.agg(count("*"), checksum).first())
    if merged_batches.get(batch.name) == fingerprint:
        return
    path = files.join(table.path, "ledger")
    ledger = DatePartitionedTable(
        table.spark, path, LEDGER_COLUMNS, schemas.ORDERS.key, "delivered_on"
    )
    ledger.append_missing(batch_df.withColumn("merge_number", lit(merge_number)))
    increments = materialize(
        orders.compute_order_totals(
            ledger.read().filter(col("merge_number") == merge_number)
        )
    )
    totals = orders.increment_order_totals(
        table.read(matching=increments.select("customer_id")), increments
    )
    table.upsert(
        totals,
        merges=merge_number,
        merged_batches=merged_batches | {batch.name: fingerprint},
    )


def customer_order_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally refresh each customer's order count, total spend and last order date."""
    orders_df = Shop.from_folder(spark, data_dir).orders
    table = get_totals_table(spark, output_dir)
    for batch in split_into_batches(orders_df, BATCH_DATE, batches):
        merge_order_totals(table, orders_df, batch)
    return table.read()

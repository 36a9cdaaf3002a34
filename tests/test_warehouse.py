"""Loading, describing and querying the warehouse."""

import logging
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    create_df,
    make_records,
    collect_sorted_rows,
    session_settings,
    write_shop_tables,
)
from winback.plans import warehouse as jobs
from winback.sources import files, schemas
from winback.sources.shop import Shop

ORDERS = make_records(
    "order_id customer_id order_date",
    ("a", 3, "2024-01-31"),
    ("b", 1, "2024-01-01"),
    ("c", 2, "2024-01-15"),
    ("d", 1, "2024-02-01"),
    ("e", 1, None),
)
ONLY_ORDERS = ["customer_orders"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return jobs.open_warehouse(
        spark, files.generate_unique_name("test"), str(tmp_path / "the warehouse")
    )


@pytest.fixture
def delivery(spark, tmp_path):
    def create_shop(**tables):
        return Shop.from_folder(
            spark,
            write_shop_tables(tmp_path / files.generate_unique_name("feed"), **tables),
        )

    return create_shop


def test_tables_are_typed_partitioned_and_sorted(warehouse, delivery, tmp_path):
    jobs.load_tables(delivery(customer_orders=ORDERS), warehouse, ONLY_ORDERS)
    [january_file] = tmp_path.glob(
        "the warehouse/customer_orders/partition_date=2024-01-01/*.parquet"
    )
    table = pq.ParquetFile(january_file).read()
    assert table.column_names == list(schemas.ORDERS.columns)
    assert table["customer_id"].to_pylist() == [1, 2, 3]
    assert set(table["discount_applied"].to_pylist()) == {Decimal(0)}
    assert warehouse.shop.orders.count() == len(ORDERS)


def test_load_overwrites_table_unless_source_is_empty(spark, warehouse, delivery):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for orders in (ORDERS, ORDERS[3:4], ORDERS[3:4], []):
            loaded = jobs.load_tables(
                delivery(customer_orders=orders), warehouse, ONLY_ORDERS
            )
            assert loaded == {"customer_orders": bool(orders)}
    assert collect_sorted_rows(warehouse.shop.orders, "order_id") == [("d",)]


def test_appends_rows_to_daily_partitions(spark, warehouse, tmp_path):
    for orders in (ORDERS[:2], ORDERS[1:3]):
        orders_df = create_df(spark, schemas.ORDERS, orders)
        warehouse.save_table(orders_df, schemas.ORDERS, mode="append", grain="day")
    assert collect_sorted_rows(warehouse.shop.orders, "order_id") == [
        ("a",),
        ("b",),
        ("b",),
        ("c",),
    ]
    assert (
        len(list(tmp_path.glob("the warehouse/customer_orders/partition_date=*"))) == 3
    )


def test_non_default_tables_load_when_requested(warehouse, delivery):
    methods = make_records(
        "payment_method_id customer_id created_date", (1, 1, "2024-01-01")
    )
    jobs.load_tables(delivery(payment_methods=methods), warehouse, ["payment_methods"])
    assert collect_sorted_rows(
        warehouse.query("SELECT failure_count FROM payment_methods")
    ) == [(0,)]


def test_describe_tables_reports_metadata_and_missing_tables(warehouse, delivery):
    jobs.load_tables(delivery(customer_orders=ORDERS), warehouse, ONLY_ORDERS)
    existing, missing = jobs.describe_tables(
        warehouse, ["customer_orders", "products"]
    ).collect()
    assert (
        existing.found
        and existing.size_bytes > 0
        and existing.created
        and existing.modified_at
    )
    assert tuple(missing) == ("products", False, None, None, None)


def test_new_catalog_discovers_existing_table_files(
    spark, warehouse, delivery, tmp_path
):
    shop = delivery(customers=[{"customer_id": 1}], customer_orders=ORDERS)
    jobs.load_tables(shop, warehouse, ["customers", "customer_orders"])
    original_database = spark.catalog.currentDatabase()
    result = jobs.warehouse_sql_query(
        spark,
        "not read",
        statement="SELECT total_orders, days_since_last_order FROM active_customers_summary",
        database=files.generate_unique_name("test"),
        location=str(tmp_path / "the warehouse"),
        as_of=date(2024, 2, 11),
    )
    assert collect_sorted_rows(result) == [(3, 10)]
    assert spark.catalog.currentDatabase() == original_database


def test_invalid_database_table_or_grain_raises(spark, warehouse, empty_shop):
    with pytest.raises(ValueError, match="holds no tables"):
        jobs.warehouse_sql_query(spark, empty_shop, database=warehouse.database)
    with pytest.raises(ValueError, match="Unknown table"):
        jobs.warehouse_load(spark, empty_shop, tables=["orders"])
    with pytest.raises(ValueError, match="Unknown grain"):
        jobs.warehouse_load(spark, empty_shop, tables=ONLY_ORDERS, grain="week")


def test_query_binds_named_parameters(warehouse, delivery):
    jobs.load_tables(delivery(customer_orders=ORDERS), warehouse, ONLY_ORDERS)
    statement = "SELECT order_id FROM customer_orders WHERE partition_date = :month"
    assert collect_sorted_rows(warehouse.query(statement, month=date(2024, 2, 1))) == [
        ("d",)
    ]


def test_load_falls_back_to_row_counts_on_quality_check_error(
    spark, tmp_path, monkeypatch, caplog
):
    def raise_analysis_error(*args):
        raise AnalysisException("the checks are broken")

    monkeypatch.setattr(jobs, "review_quality", raise_analysis_error)
    with caplog.at_level(logging.INFO, "winback"):
        data_dir = write_shop_tables(tmp_path, customer_orders=ORDERS)
        result = jobs.warehouse_load(spark, data_dir, tables=ONLY_ORDERS)
    assert collect_sorted_rows(result, "status", "num_rows") == [("loaded", 5)]
    assert caplog.messages[-1].startswith("row counts\n")


def test_as_of_override_applies_only_to_current_query(spark, warehouse, delivery):
    shop = delivery(customers=[{"customer_id": 1}], customer_orders=ORDERS)
    jobs.load_tables(shop, warehouse, ["customers", "customer_orders"])
    jobs.publish_views(warehouse, date(2024, 2, 11))
    statement = "SELECT days_since_last_order FROM active_customers_summary"
    for as_of, days in ((date(2024, 2, 21), 20), (None, 10)):
        options = {
            "statement": statement,
            "database": warehouse.database,
            "as_of": as_of,
        }
        assert collect_sorted_rows(
            jobs.warehouse_sql_query(spark, "not read", **options)
        ) == [(days,)]


def test_query_does_not_create_unknown_database(spark):
    with pytest.raises(ValueError, match="no tables"):
        jobs.warehouse_sql_query(spark, "not read", database="mistyped")
    assert not spark.catalog.databaseExists("mistyped")

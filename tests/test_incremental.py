"""Incremental loads are idempotent and independent of batch boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    with_read_counter,
    create_df,
    get_physical_plan,
    make_records,
    collect_sorted_rows,
    write_shop_tables,
)
from winback.plans import incremental, incremental_sql, warehouse_sql
from winback.sources import schemas
from winback.sources.batches import split_into_batches
from winback.sources.scratch import materialize
from winback.sources.shop import Shop
from winback.sources.versions import Versions


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.views_batch_append, incremental_sql.DAILY_VIEWS),
        (incremental.customer_status_merge, incremental_sql.MERGED_STATUSES),
        (incremental.price_history_upsert, incremental_sql.PRICE_HISTORY),
        (incremental.customer_order_totals_refresh, incremental_sql.ORDER_TOTALS),
    ],
    ids=["views", "statuses", "prices", "totals"],
)
def test_rerun_with_different_batch_boundaries_is_idempotent(
    spark, awkward_shop, tmp_path, job, statement
):
    for num_batches in (4, 1):
        result = job(spark, awkward_shop, output_dir=str(tmp_path), batches=num_batches)
        assert_matches_sql(result, statement, awkward_shop)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.orders_validated_load, incremental_sql.VALIDATED_ORDERS),
        (incremental.warehouse_validated_load, warehouse_sql.VALIDATION_RESULTS),
        (incremental.views_batch_append, incremental_sql.DAILY_VIEWS),
        (incremental.customer_status_merge, incremental_sql.MERGED_STATUSES),
        (incremental.price_history_upsert, incremental_sql.PRICE_HISTORY),
        (incremental.customer_order_totals_refresh, incremental_sql.ORDER_TOTALS),
    ],
    ids=["orders", "warehouse", "views", "statuses", "prices", "totals"],
)
def test_rerun_loads_all_rows_added_to_source(
    spark, awkward_shop, tmp_path, job, statement
):
    partial_tables = {
        name: rows[::2] for name, rows in generate_edge_case_tables(seed=7).items()
    }
    for data_dir in (
        write_shop_tables(tmp_path / "earlier", **partial_tables),
        awkward_shop,
    ):
        result = job(spark, data_dir, output_dir=str(tmp_path / "stored"))
    assert_matches_sql(result, statement, awkward_shop)


def test_next_merge_recovers_from_interrupted_merge(spark, awkward_shop, monkeypatch):
    def failing_publish(*args):
        raise InterruptedError

    orders = Shop.from_folder(spark, awkward_shop).orders
    table = incremental.get_totals_table(spark, None)
    first_batch, second_batch = split_into_batches(orders, schemas.BATCH_DATE, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", failing_publish)
        incremental.merge_order_totals(table, orders, first_batch)
    for batch in (second_batch, first_batch):
        incremental.merge_order_totals(table, orders, batch)
    assert_matches_sql(table.read(), incremental_sql.ORDER_TOTALS, awkward_shop)


def test_captured_status_ids_do_not_collide_with_later_source_ids(spark, tmp_path):
    def run_capture(run_date, status, *history_rows):
        data_dir = write_shop_tables(
            tmp_path / str(run_date),
            customers=make_records(
                "customer_id account_status", (1, status), (2, "active")
            ),
            account_status_history=make_records(
                "status_id customer_id status status_date", *history_rows
            ),
        )
        captured_df = incremental.status_change_capture(
            spark, data_dir, output_dir=str(tmp_path), run_date=run_date
        )
        return collect_sorted_rows(captured_df, "customer_id")

    active_row = (1, 1, "active", "2024-07-01")
    closed_row = (2, 1, "closed", "2024-08-02")
    assert run_capture(date(2024, 7, 31), "active", active_row) == [(2,)]
    assert run_capture(date(2024, 8, 31), "closed", active_row, closed_row) == []
    with pytest.raises(ValueError, match="status_id 2"):
        run_capture(
            date(2024, 9, 30), "closed", active_row, (2, 1, "banned", "2024-09-02")
        )


def test_validated_load_appends_only_new_orders(spark, awkward_shop, tmp_path):
    orders = Shop.from_folder(spark, awkward_shop).orders
    for source_df in (orders.filter("order_id < 'order-2'"), orders, orders):
        stored_df = incremental.load_validated(source_df, schemas.ORDERS, str(tmp_path))
    assert_matches_sql(stored_df, incremental_sql.VALIDATED_ORDERS, awkward_shop)


def test_initial_validated_load_scans_source_at_most_four_times(
    spark, awkward_shop, tmp_path
):
    orders = Shop.from_folder(spark, awkward_shop).orders
    source_df, read_counter = with_read_counter(orders)
    incremental.load_validated(
        source_df, schemas.ORDERS, str(tmp_path), schemas.REQUIRED_ORDER_COLUMNS
    )
    # One scan detects hot keys, one finds rejected rows, and two range-partition the valid rows.
    assert read_counter.value <= 4 * orders.count()


def test_rejected_row_filter_is_pushed_down(spark, awkward_shop, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    incremental.warehouse_validated_load(spark, awkward_shop, tables=["product_views"])
    [pushed_filters] = [
        line for line in "".join(plans).splitlines() if line.startswith("PushedFilters")
    ]
    assert all(f"IsNull({name})" in pushed_filters for name in schemas.VIEWS.required)


def test_heavily_duplicated_valid_and_invalid_rows_are_stored_once(
    spark, as_if_large, tmp_path
):
    views = make_records(
        " ".join(schemas.VIEWS.columns),
        ("shared id", 1, 1, "2024-03-01 10:00", "visit"),
        ("shared id", 1, 1, "2024-03-01 10:00", ""),
        ("shared id", 1, None, "2024-03-01 10:00", None),
        ("undated", 1, 1, None, "visit"),
        (None, None, None, None, None),
    )
    for name, rows in (("first", views[::2] * 30), ("second", views * 30)):
        data_dir = write_shop_tables(tmp_path / name, product_views=rows)
        validation_df = incremental.warehouse_validated_load(
            spark,
            data_dir,
            output_dir=str(tmp_path),
            tables=["product_views", "products"],
        )
    assert collect_sorted_rows(validation_df) == [
        ("product_views", "accepted", 2, 0),
        ("product_views", "product_id", 1, 2),
        ("product_views", "view_id", 1, 5),
        ("product_views", "view_timestamp", 1, 1),
    ]
    assert (tmp_path / "validated/products/quarantine").is_dir()


def test_overlapping_order_batches_count_each_day_once(spark, awkward_shop):
    orders = Shop.from_folder(spark, awkward_shop).orders
    table = incremental.get_totals_table(spark, None)
    middle_batch = split_into_batches(orders, schemas.BATCH_DATE, 3)[1]
    for batch in (
        middle_batch,
        middle_batch,
        *reversed(split_into_batches(orders, schemas.BATCH_DATE, 2)),
    ):
        incremental.merge_order_totals(table, orders, batch)
    assert_matches_sql(table.read(), incremental_sql.ORDER_TOTALS, awkward_shop)


def test_status_change_capture_appends_to_history_once(spark, awkward_shop, tmp_path):
    source_df = Shop.from_folder(spark, awkward_shop).status_history
    captured_df = incremental.status_change_capture(
        spark, awkward_shop, output_dir=str(tmp_path)
    )
    rerun_df = incremental.status_change_capture(
        spark, awkward_shop, output_dir=str(tmp_path)
    )
    new_rows = [
        (*row, None, None)
        for row in collect_sorted_rows(captured_df, *source_df.columns[:4])
    ]
    stored_df = spark.read.parquet(str(tmp_path / "status_history"))
    assert new_rows and rerun_df.isEmpty()
    assert (
        collect_sorted_rows(stored_df, *source_df.columns)
        == collect_sorted_rows(source_df) + new_rows
    )


def test_backdated_status_does_not_overwrite_newer_status(spark):
    table = incremental.get_account_table(spark, None)
    profile = {"customer_id": 1, "geographic_region": "north"}
    incremental.insert_new_accounts(
        table, create_df(spark, schemas.CUSTOMERS, [profile])
    )
    for change in ((1, 1, "closed", "2024-03-01"), (2, 1, "active", "2024-02-01")):
        records = make_records("status_id customer_id status status_date", change)
        incremental.merge_status_changes(
            table, create_df(spark, schemas.STATUS_HISTORY, records)
        )
    assert collect_sorted_rows(table.read(), "account_status", "geographic_region") == [
        ("closed", "north")
    ]


def test_late_arriving_price_splits_existing_interval(spark):
    table = incremental.get_price_table(spark, None)
    columns = "pricing_id product_id effective_date price"
    initial_records = make_records(
        columns, (1, 1, "2024-01-01", "5.00"), (2, 1, "2024-03-01", "7.00")
    )
    late_records = make_records(
        columns, (3, 1, "2024-02-01", "6.00"), (4, 1, "2024-02-01", None)
    )
    for records in (initial_records, late_records, initial_records):
        incremental.upsert_prices(table, create_df(spark, schemas.PRICING, records))
    assert collect_sorted_rows(table.read(), "pricing_id", "price", "end_date") == [
        (1, Decimal(5), date(2024, 1, 31)),
        (2, Decimal(7), None),
        (4, None, date(2024, 2, 29)),
    ]

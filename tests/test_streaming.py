"""Streaming jobs match their batch results regardless of arrival order or failures."""

import random
import re
import threading
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    with_read_counter,
    days_ago,
    create_df,
    get_physical_plan,
    make_records,
    collect_sorted_rows,
    session_settings,
    write_shop_tables,
)
from winback.runtime import get_shuffle_partitions
from winback.sources import keyed_table, schemas
from winback.sources.dated_table import DatePartitionedTable
from winback.sources.shop import Shop
from winback.streaming import customers_sql, quality_sql, views_sql
from winback.streaming.customers import (
    CustomerRecency,
    PurchaseAggregates,
    stream_customer_recency,
)
from winback.streaming.quality import OrderQualityMonitor
from winback.streaming.views import SessionViewJoin, ViewsIngest

REFERENCE_QUERIES = {
    ViewsIngest: views_sql.INGESTED_VIEWS,
    SessionViewJoin: views_sql.VIEWS_WITH_SESSIONS,
    CustomerRecency: customers_sql.RECENCY_FLAGS,
    PurchaseAggregates: customers_sql.PURCHASE_FEATURES,
    OrderQualityMonitor: quality_sql.ORDER_ERRORS_BY_BATCH_DATE,
}


@pytest.mark.parametrize("job_class", REFERENCE_QUERIES)
def test_stream_matches_reference_despite_out_of_order_data_and_failure(
    spark, tmp_path, job_class
):
    class FailAfterWriteJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError

    tables = generate_edge_case_tables(seed=11)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    data_dir = write_shop_tables(tmp_path / "shop", **tables)
    stream_dir = str(tmp_path / "stream")
    shop = Shop.from_folder(spark, data_dir)

    for batch_index in range(3):
        job = job_class(shop, stream_dir)
        for source in job.feeds:
            job.deliver(
                source, create_df(spark, source, tables[source.name][batch_index::3])
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException):
                FailAfterWriteJob(shop, stream_dir).drain()
        else:
            job.drain()
    assert_matches_sql(job.read(), REFERENCE_QUERIES[job_class], data_dir)


@pytest.mark.parametrize("job_class", [ViewsIngest, SessionViewJoin])
def test_late_view_reads_only_its_date_partition(
    spark, empty_shop, tmp_path, monkeypatch, job_class
):
    def make_view(view_id, age):
        return view_id, 1, 1, f"{days_ago(age)} 10:05", "visit"

    view_columns = " ".join(schemas.VIEWS.columns)
    job = job_class(Shop.from_folder(spark, empty_shop), str(tmp_path))
    history = {
        "product_views": make_records(
            view_columns, *(make_view(f"view-{age}", age) for age in range(9))
        ),
        "website_sessions": make_records(
            "session_id customer_id session_start session_duration_minutes",
            *(("visit", 1, f"{days_ago(age)} 10:00", 30) for age in range(9)),
        ),
    }
    for source in job.feeds:
        job.deliver(source, create_df(spark, source, history[source.name]))
    job.drain()

    scanned_partitions = set()
    original_read = DatePartitionedTable.read

    def read_spy(*args):
        df = original_read(*args)
        scanned_partitions.update(Path(file).parent.name for file in df.inputFiles())
        return df

    job.deliver(
        schemas.VIEWS,
        create_df(
            spark, schemas.VIEWS, make_records(view_columns, make_view("late", 6))
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, "read", read_spy)
        job.drain()
    assert scanned_partitions == {f"partition_date={days_ago(6)}"}
    assert job.read().count() == 10


def test_incoming_rows_are_shuffled_once_and_zstd_compressed(
    spark, empty_shop, tmp_path, monkeypatch
):
    job = SessionViewJoin(Shop.from_folder(spark, empty_shop), str(tmp_path))
    shuffle_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet
    explain_lock = threading.Lock()

    def write_spy(writer, path, *args, **kwargs):
        with explain_lock:
            shuffle_counts[path].append(
                len(re.findall(r"\(\d+\) Exchange", get_physical_plan(writer._df)))
            )
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    for ids in ((1, 1, 2), (2, 3, 3)):
        views = make_records(
            " ".join(schemas.VIEWS.columns),
            *((f"view-{n}", n, 1, f"{days_ago(1)} 10:05", f"visit-{n}") for n in ids),
        )
        sessions = make_records(
            "session_id customer_id session_start session_duration_minutes",
            *((f"visit-{n}", n, f"{days_ago(1)} 10:00", 30) for n in ids),
        )
        for source, rows in zip(job.feeds, (views, sessions)):
            job.deliver(source, create_df(spark, source, rows))
        job.drain()
    assert collect_sorted_rows(job.read(), "view_id", "customer_id") == [
        (f"view-{n}", n) for n in (1, 2, 3)
    ]
    assert shuffle_counts[job.views.path] == shuffle_counts[job.visits.path] == [1, 1]
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_micro_batch_is_read_once_per_source_and_unpersisted(
    spark, empty_shop, tmp_path
):
    job = SessionViewJoin(Shop.from_folder(spark, empty_shop), str(tmp_path))
    spark_context = spark.sparkContext
    initial_cached_ids = set(spark_context._jsc.getPersistentRDDs())

    # Each batch contains the session that matches the other batch's view.
    for batch_id in (0, 1):
        view = (f"view-{batch_id}", 1, 1, "2024-03-01 10:05", f"visit-{batch_id}")
        session = (f"visit-{1 - batch_id}", 1, "2024-03-01 10:00", 30, 1, "phone", None)
        source_dfs = [
            create_df(spark, source, make_records(" ".join(source.columns), row))
            for source, row in zip(job.feeds, (view, session))
        ]
        batch_df, read_counter = with_read_counter(job.transform(*source_dfs))
        job.store(batch_df, batch_id)
        assert read_counter.value == 2 * len(job.feeds)
    assert set(spark_context._jsc.getPersistentRDDs()) <= initial_cached_ids
    assert collect_sorted_rows(job.read(), "view_id") == [("view-0",), ("view-1",)]


def test_null_keys_and_duplicates_produce_no_extra_matches(spark, empty_shop, tmp_path):
    job = SessionViewJoin(Shop.from_folder(spark, empty_shop), str(tmp_path))
    session_start = "2024-02-29 23:50"
    view_timestamp = "2024-03-01 00:05"
    views = [
        ("whole", 1, 1, view_timestamp, "visit"),
        ("whole", 1, None, view_timestamp, "visit"),
        (None, 1, 1, view_timestamp, "visit"),
        ("no customer", None, 1, view_timestamp, "visit"),
        ("no time", 1, 1, None, "visit"),
        ("no session", 1, 1, view_timestamp, None),
    ]
    sessions = [
        ("visit", 1, session_start, 30, 1, "phone", None),
        ("visit", 1, session_start, 30, 1, "tablet", ""),
        ("visit", 1, None, 30, 1, "no start", None),
        ("visit", None, session_start, 30, 1, "no customer", None),
        (None, 1, session_start, 30, 1, "no session", None),
    ]
    for batch in ((views * 2, []), ([], []), (views, sessions * 2)):
        for source, rows in zip(job.feeds, batch):
            job.deliver(
                source,
                create_df(spark, source, make_records(" ".join(source.columns), *rows)),
            )
        job.drain()
    assert collect_sorted_rows(job.read(), "view_id", "product_id", "device_type") == [
        ("whole", product_id, device_type)
        for product_id in (None, 1)
        for device_type in ("phone", "tablet")
    ]


def test_recency_advances_when_only_other_customers_order(
    spark, empty_shop, tmp_path, monkeypatch
):
    # Lower the folder limit so the test also exercises compaction.
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 1)
    job = CustomerRecency(Shop.from_folder(spark, empty_shop), str(tmp_path))
    recency_rows = []
    for customer_id, age in ((1, 90), (2, 29), (2, 0)):
        orders = make_records("customer_id order_date", (customer_id, days_ago(age)))
        job.deliver(schemas.ORDERS, create_df(spark, schemas.ORDERS, orders))
        recency_df = stream_customer_recency(
            spark, empty_shop, stream_dir=str(tmp_path)
        )
        recency_rows += collect_sorted_rows(
            recency_df.filter("customer_id = 1").drop("customer_id", "last_order_date")
        )
    assert recency_rows == [(0, 0, 0), (61, 1, 0), (90, 1, 1)]


def test_replay_scales_state_store_partitions_to_input_size(
    spark, awkward_shop, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(50 * num_cores)}):
        CustomerRecency(Shop.from_folder(spark, awkward_shop), str(tmp_path)).replay(
            deliveries=1
        )
        assert get_shuffle_partitions(spark) == 50 * num_cores
    assert (
        len(list(tmp_path.glob("customer_recency/checkpoint/state/0/[0-9]*")))
        == num_cores
    )
    assert "RocksDB" in (tmp_path / "customer_recency/checkpoint/offsets/0").read_text()


def test_running_query_processes_new_files_on_arrival(spark, empty_shop, tmp_path):
    job = PurchaseAggregates(Shop.from_folder(spark, empty_shop), str(tmp_path))
    query = job.start(interval="100 milliseconds")
    gap_stats = []
    try:
        # The second batch holds a late-arriving purchase that splits the gap between the first two.
        for ages in ((20, 0), (5,)):
            purchases = make_records(
                "customer_id purchase_date", *((1, days_ago(age)) for age in ages)
            )
            job.deliver(
                schemas.PURCHASES, create_df(spark, schemas.PURCHASES, purchases)
            )
            query.processAllAvailable()
            gap_stats += collect_sorted_rows(job.read(), "gap_mean", "gap_std")
    finally:
        query.stop()
    assert gap_stats == [(20.0, None), (10.0, pytest.approx(50**0.5))]

"""Table writes are fault-tolerant and idempotent, and scratch data uses shared storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.awkward_shop import generate_edge_case_tables
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from winback.runtime import create_local_dataframe
from winback.sources import keyed_table, schemas
from winback.sources.batches import BatchedTable, split_into_batches
from winback.sources.dated_table import DatePartitionedTable
from winback.sources.keyed_table import KeyedTable
from winback.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    make_scratch_path,
)
from winback.sources.versions import Versions


@pytest.fixture
def names(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), {"id": "bigint", "name": "string"}, ("id",))


def create_id_name_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id bigint, name string")


def test_upserts_replace_by_key_and_survive_compaction(spark, names):
    expected = {}
    for step in range(keyed_table.MAX_FOLDERS + 2):
        updates = {0: f"step {step}", step % 4 + 1: None if step % 2 else "even"}
        names.upsert(create_id_name_df(spark, *updates.items()), step=step)
        expected |= updates
    assert collect_sorted_rows(names.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in names.read().inputFiles()}) == 2
    assert names.progress() == {"step": step}


def test_small_upserts_do_not_rewrite_base_files(spark, names):
    names.upsert(spark.range(50_000).withColumn("name", md5(col("id").cast("string"))))
    base_files = set(names.read().inputFiles())
    for step in range(20):
        names.upsert(create_id_name_df(spark, (step, "changed")))
    current_df = names.read()
    assert base_files < set(current_df.inputFiles())
    assert (
        len({Path(file).parent for file in current_df.inputFiles()})
        <= keyed_table.MAX_FOLDERS
    )
    assert (current_df.count(), current_df.filter("name = 'changed'").count()) == (
        50_000,
        20,
    )

    # Plans print root first, so this order means the key semi join precedes the window's shuffle.
    plan = get_physical_plan(
        names.read(matching=create_id_name_df(spark, (3, None)).select("id"))
    )
    assert plan.index("Window") < plan.index(" Exchange") < plan.index("LeftSemi")


def test_failed_upsert_preserves_last_committed_version(spark, names):
    names.upsert(create_id_name_df(spark, (1, "kept")), batch=1)
    failing_df = spark.range(9).withColumn(
        "name", when(col("id") > 7, raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        names.upsert(failing_df, batch=2)
    assert collect_sorted_rows(names.read()) == [(1, "kept")]
    assert names.progress() == {"batch": 1}


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    version_log = Versions(spark, str(tmp_path))
    version_log.publish({"by": "first"}, after=None)
    with pytest.raises(FileExistsError):
        version_log.publish({"by": "second"}, after=None)
    assert version_log.latest().content == {"by": "first"}


def test_date_partitioned_table_deduplicates_rows_including_null_dates(spark, tmp_path):
    path = tmp_path / "table"
    table = DatePartitionedTable(
        spark, str(path), {"id": "bigint", "day": "date"}, ("id",), "day"
    )
    initial_rows = [(1, date(2024, 1, 31)), (1, date(2024, 1, 31)), (2, None)]
    for rows in (
        [],
        initial_rows,
        [*initial_rows, (3, date(2024, 2, 1))],
        initial_rows,
    ):
        table.append_missing(create_local_dataframe(spark, rows, "id bigint, day date"))
    assert collect_sorted_rows(table.read()) == [
        (1, date(2024, 1, 31)),
        (2, None),
        (3, date(2024, 2, 1)),
    ]
    assert (path / "partition_date=2024-01-01").is_dir()


def test_date_partitioned_table_splits_large_partition_and_deduplicates(
    spark, as_if_large, tmp_path
):
    path, day = tmp_path / "table", date(2024, 1, 31)
    table = DatePartitionedTable(
        spark, str(path), {"id": "bigint", "day": "date"}, ("id",), "day"
    )
    for ids in ([*range(80), *[7, None] * 50], [*range(40, 120), *[7, None, 100] * 50]):
        table.append_missing(
            create_local_dataframe(
                spark, [(n, day) for n in ids], "id bigint, day date"
            )
        )
        assert len(table.read().inputFiles()) > 2
    assert collect_sorted_rows(table.read()) == [(n, day) for n in (None, *range(120))]


@pytest.mark.parametrize(
    ("values", "count"), [(range(5, 105), 3), ([7, 8], 3), ([7], 2), ([], 3)]
)
def test_batches_cover_every_value_once(spark, values, count):
    batches = split_into_batches(
        create_local_dataframe(spark, [(v,) for v in values], "id bigint"), "id", count
    )
    assert len(batches) == min(count, len(values))
    assert [v for batch in batches for v in range(batch.first, batch.last + 1)] == list(
        values
    )


def test_null_batch_key_raises_error(spark):
    with pytest.raises(ValueError, match="no id"):
        split_into_batches(
            create_local_dataframe(spark, [(1,), (None,)], "id bigint"), "id", 2
        )


def test_batched_load_overwrites_then_appends_and_resumes(spark, tmp_path, monkeypatch):
    views = create_df(
        spark, schemas.VIEWS, generate_edge_case_tables(seed=1)["product_views"]
    )
    table = BatchedTable(spark, str(tmp_path), schemas.VIEWS)
    batches = split_into_batches(views, schemas.BATCH_DATE, 3)
    table.load(views.withColumn("view_id", lit("earlier")), batches[-1:])

    assert table.load(views, batches, stop_after=1) == 2
    first_batch_rows = collect_sorted_rows(views.filter(batches[0].contains), "view_id")
    assert collect_sorted_rows(table.read(), "view_id") == first_batch_rows

    def failing_publish(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Versions, "publish", failing_publish)
        table.load(views, batches)
    assert collect_sorted_rows(table.read(), "view_id") == first_batch_rows

    assert table.load(views, batches) == 0
    assert collect_sorted_rows(
        table.read(), *schemas.VIEWS.columns
    ) == collect_sorted_rows(views, *schemas.VIEWS.columns)


def test_materialize_writes_to_checkpoint_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    materialized_df = materialize(spark.range(5))
    checkpoint_dir = (
        configured_dir or spark.sparkContext.getCheckpointDir()
    ).removeprefix("file:")
    assert materialized_df.count() == 5
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        make_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )

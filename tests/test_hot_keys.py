"""Skew-aware operators match naive reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, when

from tests.support import collect_sorted_rows
from winback.operators.joins import (
    RangeBins,
    find_unmatched_parent_keys,
    interval_join,
    salted_join,
)
from winback.operators.sequences import (
    POSITION_COLUMN,
    with_sequence_columns,
    with_global_row_number,
    running_max,
    running_sum,
)
from winback.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from winback.runtime import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events():
    """Return skewed (id, key, value) rows: key 1 and the null key each account for a third."""
    rng = random.Random(3)
    return [
        (n, (1, None, rng.randint(2, 60))[n % 3], rng.choice([None, -2, 5, 9]))
        for n in rng.sample(range(10_000), 450)
    ]


@pytest.fixture
def table(spark, events):
    return create_local_dataframe(spark, events, "id bigint, key bigint, value bigint")


def test_only_high_frequency_keys_are_hot(table):
    hot_keys = find_hot_keys(table, ["key"])
    assert collect_sorted_rows(
        table.filter(hot_keys.matches).select("key").distinct()
    ) == [(None,), (1,)]
    assert table.filter(hot_keys.matches != (hot_keys.shares > 1)).isEmpty()
    assert find_hot_keys(table, ["id"]).matches is None


def test_salt_bucket_count_scales_with_key_frequency(spark):
    id_col = col("id")
    df = spark.range(1100).select(
        when(id_col < 1000, 0).when(id_col < 1020, 1).alias("key")
    )
    num_buckets = find_hot_keys(df, ["key"]).shares
    assert collect_sorted_rows(df.select("key", num_buckets).distinct()) == [
        (None, 16),
        (0, 256),
        (1, 4),
    ]


def test_default_threshold_flags_only_keys_that_cause_stragglers(spark):
    spark.conf.unset(HOT_KEY_ROWS_CONF)
    # Key 1 has a third of the 900,000 rows. Key 2 has 50,000, below the average of 8 partitions.
    id_col = col("id")
    key = when(id_col < 300_000, 1).when(id_col < 350_000, 2).otherwise(id_col)
    df = spark.range(900_000).select(key.alias("key"))
    assert collect_sorted_rows(
        df.filter(find_hot_keys(df, ["key"]).matches).distinct()
    ) == [(1,)]


@pytest.mark.parametrize("reach", [1, 29])
def test_window_functions_span_hot_key_blocks(table, events, reach):
    def build_lag_lead(window):
        return {
            "back": lag("id", reach).over(window),
            "ahead": lead("id", reach).over(window),
        }

    running_aggs = {
        "total": running_sum(col("value")),
        "peak": running_max(col("value")),
    }
    key = find_hot_keys(table, ["key"])
    result = with_sequence_columns(
        table,
        key,
        [desc("id")],
        running=running_aggs,
        nearby=build_lag_lead,
        reach=reach,
    )

    sequences, expected = defaultdict(list), []
    for event_id, key, value in sorted(events, reverse=True):
        sequences[key].append((event_id, value))
    for sequence in sequences.values():
        ids = dict(enumerate(event_id for event_id, _ in sequence))
        for index, event_id in ids.items():
            frame_values = [
                value for _, value in sequence[: index + 1] if value is not None
            ]
            aggregates = (
                (sum(frame_values), max(frame_values)) if frame_values else (None, None)
            )
            lag_lead_ids = (ids.get(index - reach), ids.get(index + reach))
            expected.append((event_id, index + 1, *aggregates, *lag_lead_ids))
    assert collect_sorted_rows(
        result, "id", POSITION_COLUMN, "total", "peak", "back", "ahead"
    ) == sorted(expected)


def test_hot_key_is_split_across_partitions(table):
    sequenced_df = with_sequence_columns(table, find_hot_keys(table, ["key"]), ["id"])
    rows = sequenced_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == 1}) > 1


def test_global_row_numbers_are_consecutive_across_partitions(table, events):
    numbered_rows = collect_sorted_rows(
        with_global_row_number(table, ["id"]), POSITION_COLUMN, "id"
    )
    assert numbered_rows == list(
        enumerate(sorted(event_id for event_id, _, _ in events), start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    # The join key has a narrower type in the lookup table than in the fact table.
    lookup_df = create_local_dataframe(
        spark, [(key, f"name {key}") for key in range(30)], "key int, name string"
    )
    salted_df = salted_join(
        table, lookup_df, find_hot_keys(table, ["key"]), by=["id"], how=how
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        table.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("only_hot", [False, True])
def test_interval_join_matches_each_containing_interval_once(spark, only_hot):
    rng = random.Random(5)
    points = [(n, n % 3, rng.choice([None, *range(-60, 60)])) for n in range(200)]
    starts = [rng.randint(-70, 70) for _ in range(40)]
    lengths = [rng.choice([None, -1, 0, 3, 20, 90]) for _ in starts]
    intervals = [
        (n, n % 3, start, None if length is None else start + length)
        for n, (start, length) in enumerate(zip(starts, lengths))
    ]
    joined_df = interval_join(
        create_local_dataframe(spark, points, "point int, key int, at int"),
        create_local_dataframe(
            spark, intervals, "span int, key int, first int, last int"
        ),
        on=["key"],
        at=col("at"),
        start=col("first"),
        end=col("last"),
        slots=RangeBins(width=4, count=5, only=(col("key") == 1) if only_hot else None),
        how="left",
    )
    expected = []
    for point_id, key, value in points:
        matching_ids = [
            interval_id
            for interval_id, interval_key, start, end in intervals
            if interval_key == key
            and value is not None
            and start <= value
            and (end is None or value <= end)
        ]
        expected += [(point_id, interval_id) for interval_id in matching_ids or [None]]
    assert collect_sorted_rows(joined_df, "point", "span") == expected


def test_unmatched_parent_keys_are_deduplicated(spark):
    parent_df = create_local_dataframe(spark, [(1,), (2,), (2,), (3,)], "id int")
    child_df = create_local_dataframe(spark, [(1,), (1,), (9,), (None,)], "id int")
    assert collect_sorted_rows(
        find_unmatched_parent_keys(parent_df, child_df, "id")
    ) == [(2,), (3,)]

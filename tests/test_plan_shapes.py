"""Physical plans avoid unnecessary reads and shuffles."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_sorted_rows, session_settings
from winback.jobs import JOBS
from winback.operators import accounts, extract, prices, visits
from winback.operators.skew import HOT_KEY_ROWS_CONF
from winback.runtime import create_local_dataframe
from winback.sources.shop import Shop


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (
            "active_customers_summary",
            "EqualTo(account_status,active)",
            "payment_method",
        ),
        ("gap_statistics", "In(order_status", "promotion_id"),
        (
            "customer_engagement_features",
            "LessThan(view_timestamp,2024-05-03",
            "campaign_type",
        ),
        (
            "clv_forecast_errors",
            "GreaterThanOrEqual(purchase_date,2022-08-01)",
            "customer_name",
        ),
        ("price_elasticity", "GreaterThan(quantity,0)", "discount_rate"),
        ("date_order_violations", "IsNotNull(end_date)", "_clerk_note"),
    ],
)
def test_filters_are_pushed_down_and_columns_pruned(
    spark, awkward_shop, job, pushed, unread
):
    plan = get_physical_plan(JOBS[job](spark, awkward_shop))
    assert any(
        pushed in line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert unread not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("churn_hazard_score", 0),
        ("customer_aggregates", 1),
        ("purchase_journey_features", 1),
        ("views_outside_sessions", 1),
        ("orphan_records", 5),
    ],
)
def test_number_of_shuffles(spark, awkward_shop, job, shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_physical_plan(JOBS[job](spark, awkward_shop))
            )
        )
        == shuffles
    )


def test_extract_shuffles_line_items_once_by_product(spark, awkward_shop, as_if_large):
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "1000000"}):
        plan = get_physical_plan(
            extract.build_extract(Shop.from_folder(spark, awkward_shop))
        )
    # One shuffle for each side of the join.
    assert plan.count("hashpartitioning(product_id") == 2
    assert "RoundRobinPartitioning" not in plan


def test_small_extract_has_at_least_one_partition_per_core(spark, awkward_shop):
    extract_df = extract.build_extract(Shop.from_folder(spark, awkward_shop))
    assert extract_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_deduplicate_with_counts_partitions_by_customer(spark):
    df = create_local_dataframe(
        spark, [(1, 5), (1, 5), (1, 6), (2, 5)], "customer_id bigint, price int"
    )
    deduplicated_df = extract.deduplicate_with_counts(df)
    [partition_exprs] = re.findall(
        r"hashpartitioning\((.*), \d+\)", get_physical_plan(deduplicated_df)
    )
    assert re.findall(r"(\w+)#", partition_exprs) == ["customer_id"]
    assert collect_sorted_rows(deduplicated_df) == [
        (1, 5, 2, 1),
        (1, 6, 1, 1),
        (2, 5, 1, 1),
    ]


@pytest.mark.parametrize(("hot", "other"), [(1, None), (None, 1)])
def test_deduplicate_with_counts_splits_hot_key_across_partitions(
    spark, as_if_large, hot, other
):
    rows = [(hot, n % 40) for n in range(100)] + [(other, None), (other, None), (2, 7)]
    deduplicated_df = extract.deduplicate_with_counts(
        create_local_dataframe(spark, rows, "customer_id bigint, price int")
    )
    actual = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert len(actual) == len(set(rows))
    assert {(row.customer_id, row.price): row.copies for row in actual} == Counter(rows)
    assert len({row.task for row in actual if row.customer_id == hot}) > 4


def test_latest_rows_use_partial_window_limit_before_shuffle(spark, awkward_shop):
    shop = Shop.from_folder(spark, awkward_shop)
    assert "1, Partial" in get_physical_plan(
        accounts.get_latest_statuses(shop.status_history)
    )
    assert "1, Partial" in get_physical_plan(prices.close_price_intervals(shop.pricing))


@pytest.mark.parametrize(
    "join",
    [
        extract.build_extract,
        extract.build_extract_asof,
        lambda shop: visits.join_views_to_visits(shop.views, shop.sessions),
    ],
    ids=["extract", "prices", "visits"],
)
def test_exploded_rows_of_unknown_size_are_never_broadcast(spark, awkward_shop, join):
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "12"}):
        plan_tree = get_physical_plan(
            join(Shop.from_folder(spark, awkward_shop))
        ).partition("\n\n")[0]
    ancestors = []
    for indent, node in re.findall(r"^([ :+*-]*)(\w+)", plan_tree, re.MULTILINE):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        assert node != "Generate" or all(
            name != "BroadcastExchange" for _, name in ancestors
        )
        ancestors.append((len(indent), node))

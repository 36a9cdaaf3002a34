"""Tests that approximate aggregation jobs stay within their error bounds."""

from itertools import product

import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql
from winback.operators.engagement import estimate_monthly_audience
from winback.plans import retention_sql, value_sql
from winback.plans.retention import estimate_monthly_unique_visitors
from winback.plans.value import estimate_value_thresholds

VALUE_QUERIES = {
    "order_value": value_sql.ORDER_VALUES,
    "customer_value": value_sql.CUSTOMER_VALUES,
}
SHOP_FIXTURES = ["medium_shop", "awkward_shop", "empty_shop"]


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_estimated_thresholds_are_input_values_within_rank_error(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    estimates = collect_sorted_rows(estimate_value_thresholds(spark, data_dir))
    assert [row[:2] for row in estimates] == list(
        product(sorted(VALUE_QUERIES), (40, 50, 80, 99))
    )
    for measure, percentile, count, estimate in estimates:
        values = run_sql(VALUE_QUERIES[measure], data_dir)[0].to_pylist()
        target_rank = len(values) * percentile / 100
        tolerance = len(values) / 1000 + 1
        assert count == len(values)
        assert estimate in (values or [None])
        assert sum(value < estimate for value in values) <= target_rank + tolerance
        assert sum(value <= estimate for value in values) >= target_rank - tolerance


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_distinct_counts_are_exact_within_sketch_capacity(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    estimates_df = estimate_monthly_unique_visitors(spark, data_dir)
    assert_matches_sql(
        estimates_df, retention_sql.EXACT_MONTHLY_UNIQUE_VISITORS, data_dir
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    # January has customers 0 to 199,999 and February 100,000 to 299,999.
    is_february = col("id") >= 200_000
    views_df = spark.range(400_000).select(
        (col("id") - when(is_february, 100_000).otherwise(0)).alias("customer_id"),
        (col("id") % 50_000).alias("product_id"),
        when(is_february, "2024-02-01").otherwise("2024-01-31").alias("view_timestamp"),
    )
    views_df = views_df.withColumn(
        "view_timestamp", col("view_timestamp").cast("timestamp_ntz")
    )
    estimates = collect_sorted_rows(
        estimate_monthly_audience(views_df.coalesce(1)).drop("view_rows")
    )
    assert estimates[0][1:] == pytest.approx((200_000, 50_000, 200_000), rel=0.05)
    assert estimates[1][1:] == pytest.approx((200_000, 50_000, 300_000), rel=0.05)
    duplicated_df = views_df.union(views_df).repartition(13)
    assert (
        collect_sorted_rows(estimate_monthly_audience(duplicated_df).drop("view_rows"))
        == estimates
    )

"""Tests for error isolation and scoring in the data quality checks."""

from decimal import Decimal

import pytest

from tests.support import make_records, collect_sorted_rows, write_shop_tables
from winback.defaults import AS_OF
from winback.operators.checks import quality_score
from winback.plans.quality import data_quality_score, review_quality
from winback.runtime import create_local_dataframe
from winback.sources import schemas
from winback.sources.shop import Shop


def test_missing_table_or_column_fails_only_dependent_checks(
    spark, awkward_shop, tmp_path
):
    def read_table(spec):
        data_dir = str(tmp_path) if spec is schemas.PRODUCTS else awkward_shop
        return Shop.from_folder(spark, data_dir).read(spec).drop("discount_rate")

    checks_df, reports = review_quality(Shop(spark, read_table), AS_OF)
    assert collect_sorted_rows(
        checks_df.filter("status = 'ERROR'"), "check_name", "value"
    ) == [
        ("invalid_discount_rates", None),
        ("negative_prices", None),
        ("orphaned_product_views", None),
        ("products", None),
        ("products_never_viewed", None),
        ("products_null_essentials", None),
    ]
    assert checks_df.filter("value IS NOT NULL").count() == 17
    assert set(reports) == {"checks", "customer_segments", "order_value_stats", "score"}


def test_empty_data_dir_is_rated_needs_attention(spark, tmp_path):
    score_df = data_quality_score(spark, str(tmp_path))
    assert collect_sorted_rows(score_df, "verdict", "quality_score") == [
        ("NEEDS ATTENTION", None)
    ]


@pytest.mark.parametrize(
    ("records", "issues", "verdict", "score"),
    [
        (0, 0, "EXCELLENT", "100.0"),
        (2000, 3, "GOOD", "99.9"),
        (1000, 99, "GOOD", "90.1"),
        (1000, 100, "NEEDS ATTENTION", "90.0"),
        (10, 25, "GOOD", "0.0"),
    ],
)
def test_quality_score_ignores_anomalies_and_rounds_half_up(
    spark, records, issues, verdict, score
):
    rows = [("record_counts", records), ("business_rules", issues), ("anomalies", 500)]
    checks_df = create_local_dataframe(spark, rows, "category string, value bigint")
    assert collect_sorted_rows(quality_score(checks_df)) == [
        (records, issues, 500, verdict, Decimal(score))
    ]


def test_high_cardinality_distribution_is_not_truncated(spark, tmp_path):
    products = make_records(
        "product_id category", *((n, f"category {n}") for n in range(350))
    )
    shop = Shop.from_folder(spark, write_shop_tables(tmp_path, products=products))
    _, reports = review_quality(shop, AS_OF)
    assert reports["product_category_distribution"].count() == 350

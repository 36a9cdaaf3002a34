"""Small test cases with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    days_ago,
    create_df,
    make_records,
    collect_sorted_rows,
    write_shop_tables,
)
from winback.jobs import JOBS
from winback.operators import scenarios
from winback.plans.extract_sql import EXTRACT_WITH_PRICE_IN_EFFECT
from winback.runtime import create_local_dataframe
from winback.sources import schemas

ORDER_COLUMNS = "order_id customer_id order_date order_value"
ORDER_ITEM_COLUMNS = "order_id order_item_id product_id quantity"
PRODUCT_COLUMNS = "product_id category base_price"
PRICE_COLUMNS = "pricing_id product_id effective_date price"
PURCHASE_COLUMNS = (
    "purchase_id customer_id purchase_date purchase_amount sustainability_score"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        tables.setdefault(
            "customers", [{"customer_id": customer_id} for customer_id in range(1, 5)]
        )
        return JOBS[name](spark, write_shop_tables(tmp_path / name, **tables))

    return run_job


def test_plain_price_join_fans_out_but_asof_join_does_not(run):
    tables = {
        "customers": [{"customer_id": 1}, {"customer_id": 2}],
        "customer_orders": make_records(ORDER_COLUMNS, ("a", 1, "2024-02-01", "9.00")),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS, ("a", "1", 1, 1), ("a", "2", 404, 2)
        ),
        "products": [{"product_id": 1}],
        "product_pricing": make_records(
            PRICE_COLUMNS,
            (1, 1, "2024-01-01", "5.00"),
            (2, 1, "2024-02-01", "6.00"),
            (3, 1, "2024-02-02", "7.00"),
            (4, 404, "2024-01-01", "8.00"),
        ),
    }
    unpriced_rows = [(1, 2, None), (2, None, None)]
    columns = ("customer_id", "quantity", "price")
    plain_df = run("master_extract", **tables)
    asof_df = run("master_extract_asof", **tables)
    assert collect_sorted_rows(plain_df, *columns) == [
        (1, 1, 5),
        (1, 1, 6),
        (1, 1, 7),
        *unpriced_rows,
    ]
    assert collect_sorted_rows(asof_df, *columns) == [(1, 1, 6), *unpriced_rows]


def test_asof_join_matches_one_price_for_frequently_repriced_product(spark, tmp_path):
    ages = [None, -9000, *range(0, 1300, 7)]
    orders = [
        (f"{age}", 1, None if age is None else days_ago(age), "1.00") for age in ages
    ]
    prices = [(age, 1, days_ago(age), Decimal(age)) for age in range(2, 1200, 2)]
    data_dir = write_shop_tables(
        tmp_path,
        customers=[{"customer_id": 1}],
        customer_orders=make_records(ORDER_COLUMNS, *orders),
        order_items=make_records(
            ORDER_ITEM_COLUMNS,
            *((f"{age}", f"{n}", n, 1) for age in ages for n in (1, 2)),
        ),
        products=[{"product_id": 1}, {"product_id": 2}],
        product_pricing=make_records(
            PRICE_COLUMNS, *prices, (1, 2, days_ago(500), "3.00")
        ),
    )
    result = JOBS["master_extract_asof"](spark, data_dir)
    assert_matches_sql(result, EXTRACT_WITH_PRICE_IN_EFFECT, data_dir)


def test_keeps_order_exactly_at_outlier_threshold(run):
    values = ["10.00"] * 299 + ["100.00", "100.01"]
    orders = make_records(
        ORDER_COLUMNS,
        *((f"{n}", 1, "2024-01-01", value) for n, value in enumerate(values)),
    )
    audit_df = run("master_cleaning_audit", customer_orders=orders + orders[:2])
    assert collect_sorted_rows(
        audit_df.filter("rows_removed > 0"), "step", "rows_removed", "rows_left"
    ) == [
        (1, 2, 304),
        (2, 3, 301),
        (6, 1, 300),
    ]


def test_products_with_identical_attributes_deduplicate_only_on_shared_prices(run):
    # Products 1 and 2 share one price and each have another; product 1's other price is duplicated.
    # Product 3 has no attributes or prices, so its row is identical to that of an unknown product.
    tables = {
        "customers": [{"customer_id": 1}],
        "customer_orders": make_records(
            ORDER_COLUMNS, *[("a", 1, "2024-02-01", "10.00")] * 2
        ),
        "order_items": make_records(
            ORDER_ITEM_COLUMNS, *(("a", f"{n}", n, 1) for n in (1, 2, 3, 404))
        ),
        "products": [{"product_id": product_id} for product_id in (1, 2, 3)],
        "product_pricing": make_records(
            PRICE_COLUMNS,
            (1, 1, "2024-01-01", "5.00"),
            (2, 2, "2024-01-01", "5.00"),
            (3, 1, "2024-01-02", None),
            (4, 1, "2024-01-02", None),
            (5, 2, "2024-01-03", "7.00"),
        ),
    }
    dedup_audit_df = run("master_cleaning_audit", **tables).filter("step = 1")
    assert collect_sorted_rows(dedup_audit_df, "rows_removed", "rows_left") == [(10, 4)]
    assert run("master_clean", **tables).count() == 4
    assert collect_sorted_rows(
        run("churn_features", **tables), "order_frequency", "total_revenue"
    ) == [(4, 40)]


def test_churn_threshold_is_inclusive_for_orders_and_exclusive_for_purchases(run):
    recency = dict(enumerate((0, 89, 90, 91), start=1))
    orders = make_records(
        ORDER_COLUMNS,
        *((f"{n}", n, days_ago(days), "1.00") for n, days in recency.items()),
    )
    purchases = make_records(
        PURCHASE_COLUMNS,
        *((n, n, days_ago(days), "1.00", None) for n, days in recency.items()),
    )
    order_labels = collect_sorted_rows(
        run("churn_labels", customer_orders=orders), "customer_id", "churned"
    )
    purchase_labels = collect_sorted_rows(
        run("clv_model_features", purchases=purchases), "customer_id", "churned"
    )
    assert order_labels == [(1, 0), (2, 0), (3, 1), (4, 1)]
    assert purchase_labels == [(1, 0), (2, 0), (3, 0), (4, 1)]


def test_segment_bounds_are_exclusive_and_profile_bounds_are_inclusive(run):
    # Values 1 to 11 put the quantile thresholds exactly at 5 and 9.
    scores = {5: 0.9, 6: 0.4, 7: 0.41, 9: 0.9, 10: 0.6, 11: 0.61}
    purchases = make_records(
        PURCHASE_COLUMNS,
        *((n, n, days_ago(0), Decimal(n), scores.get(n)) for n in range(1, 12)),
    )
    segments = dict(
        collect_sorted_rows(
            run("value_segments", purchases=purchases), "customer_id", "segment"
        )
    )
    assert [segments[customer_id] for customer_id in scores] == [
        "low_value",
        "traditional_medium",
        "eco_adopters",
        "eco_adopters",
        "traditional_premium",
        "eco_champions",
    ]
    profiles_df = run("segment_profiles", purchases=purchases)
    assert collect_sorted_rows(
        profiles_df, "segment_id", "customer_count", "clv_min", "clv_max"
    ) == [
        ("eco_adopters", 3, 5, 9),
        ("eco_champions", 1, 11, 11),
        ("traditional_premium", 0, None, None),
    ]


def test_identical_gaps_fall_in_middle_bin_of_widened_histogram(run):
    orders = make_records(
        ORDER_COLUMNS, *((f"{n}", 1, days_ago(7 * n), "1.00") for n in range(4))
    )
    bins = collect_sorted_rows(run("gap_histogram", customer_orders=orders))
    assert (len(bins), bins[0][1], bins[-1][2]) == (30, 6.5, 7.5)
    assert [(bin_number, count) for bin_number, _, _, count in bins if count] == [
        (16, 3)
    ]


def test_monthly_trends_use_half_even_rounding(run):
    orders = make_records(
        ORDER_COLUMNS, ("a", 1, "2024-01-01", "1.02"), ("b", 1, "2024-01-02", "1.03")
    )
    trends_df = run("purchase_interval_study", customer_orders=orders)
    assert collect_sorted_rows(trends_df) == [
        ("Always Frequent", "2024-01", 1, 1, 1, Decimal("1.02"))
    ]


def test_reactivated_customer_can_churn_again(run):
    # 30 April is the 89th day after 31 January 2023, so the customer first churns in May.
    orders = make_records(
        ORDER_COLUMNS, ("a", 1, "2023-01-31", "10.00"), ("b", 1, "2024-01-01", "5.00")
    )
    monthly_churn_df = run("monthly_segment_churn", customer_orders=orders)
    assert collect_sorted_rows(monthly_churn_df, "year_month", "lost_value") == [
        ("2023-02", 0),
        ("2023-03", 0),
        ("2023-04", 0),
        ("2023-05", 10),
        ("2024-02", 0),
        ("2024-03", 15),
    ]


def test_elasticity_is_log_log_slope_and_null_without_price_variation(run):
    # Product ID -> (category, base price, effective price, quantity).
    sales = {
        1: ("varied", "4.00", "4.00", 1),
        2: ("varied", "4.00", "2.00", 4),
        3: ("varied", "8.00", "2.00", 16),
        4: ("steady", "0.10", "0.30", 1),
        5: ("steady", "1.00", "3.00", 5),
    }
    result = run(
        "price_elasticity",
        customer_orders=make_records(ORDER_COLUMNS, ("a", 1, "2024-01-01", "1.00")),
        order_items=make_records(
            ORDER_ITEM_COLUMNS,
            *(("a", f"{n}", n, sale[3]) for n, sale in sales.items()),
        ),
        products=make_records(
            PRODUCT_COLUMNS, *((n, *sale[:2]) for n, sale in sales.items())
        ),
        product_pricing=make_records(
            PRICE_COLUMNS, *((n, n, date(2024, 1, 1), s[2]) for n, s in sales.items())
        ),
    )
    elasticities = dict(collect_sorted_rows(result, "category", "elasticity"))
    assert elasticities == {"steady": None, "varied": pytest.approx(-2)}


def test_equal_scores_get_same_segment_regardless_of_purchase_count(run):
    # Customers 1 and 2 are exactly at the threshold; 5 and 6 have out-of-range scores.
    purchases = [
        (1, "9.00", 0.4),
        *[(2, "3.00", 0.4)] * 3,
        (3, "9.00", 0.4000001),
        (4, "99.00", None),
    ]
    purchases += [(5, "1.00", 1e300), (6, "1.00", float("inf")), (7, "1.00", 0.0)]
    rows = [
        (n, customer_id, "2024-01-01", *rest)
        for n, (customer_id, *rest) in enumerate(purchases)
    ]
    result = run("value_segments", purchases=make_records(PURCHASE_COLUMNS, *rows))
    assert collect_sorted_rows(
        result, "customer_id", "sustainability_engagement", "segment"
    )[:5] == [
        (1, 0.4, "traditional_medium"),
        (2, 0.4, "traditional_medium"),
        (3, 0.4000001, "eco_adopters"),
        (4, None, "traditional_premium"),
        (5, 1e300, "low_value"),
    ]


def test_rfm_scores_are_higher_for_better_values_and_equal_for_ties(run):
    orders = [(f"{n}", n, days_ago(10 * n), f"{n}0.00") for n in range(1, 6)]
    result = run(
        "rfm_scores", customer_orders=make_records(ORDER_COLUMNS, *orders, orders[0])
    )
    scores = collect_sorted_rows(
        result, "customer_id", "recency_score", "frequency_score", "monetary_score"
    )
    assert scores == [(n, 6 - n, 1, n) for n in range(1, 6)]


def test_cohort_retention_includes_months_without_orders(run):
    orders = [
        ("a", 1, "2024-05-31"),
        ("b", 2, "2024-05-01"),
        *[("c", 1, "2024-07-01")] * 2,
    ]
    order_records = make_records("order_id customer_id order_date", *orders)
    assert collect_sorted_rows(
        run("cohort_retention", customer_orders=order_records)
    ) == [
        ("2024-05", 0, 2, 2, 1.0, 20),
        ("2024-05", 1, 2, 0, 0.0, 0),
        ("2024-05", 2, 2, 1, 0.5, 10),
    ]


def test_mailing_list_excludes_non_contactable_customers(run):
    # Customers 1 to 4 are eco champions. 2 is closed, 3 has unsubscribed and 4 has no account.
    purchases = [
        (n, n, "2024-01-01", "99.00" if n < 5 else "1.00", 0.9) for n in range(1, 25)
    ]
    accounts = enumerate(["active", "Closed ", "active"], start=1)
    result = run(
        "campaign_mailing_list",
        purchases=make_records(PURCHASE_COLUMNS, *purchases),
        customers=make_records("customer_id account_status", *accounts),
        email_campaigns=make_records(
            "customer_id unsubscribed_date", (1, None), (3, "2024-02-01")
        ),
    )
    assert collect_sorted_rows(result, "customer_id", "segment") == [
        (1, "eco_champions")
    ]


def test_added_revenue_combines_spend_uplift_and_prevented_churn(spark):
    buyers_df = create_local_dataframe(
        spark,
        [(n, "eco_champions", True, 0.75, 200.0, 4.0) for n in (1, 2)],
        "customer_id bigint, segment string, targeted boolean, staying_chance double, "
        "revenue_if_staying double, purchases_if_staying double",
    )
    emails = make_records(
        "campaign_record_id customer_id opened_date unsubscribed_date",
        ("a", 1, "2024-01-01", None),
        ("b", 2, None, "2024-01-01"),
    )
    result = scenarios.project_scenarios(
        buyers_df,
        create_df(spark, schemas.EMAILS, emails),
        scenarios.ScenarioAssumptions(),
    )
    # The only contactable customer adds 22% of the 150 retained revenue and 10% of the 50 at risk.
    assert collect_sorted_rows(
        result, "scenario", "baseline_revenue", "added_revenue", "roi"
    )[1:] == [
        ("no_contact", 300, 0, None),
        ("targeted", 300, pytest.approx(38), pytest.approx(18)),
        ("targeted_cautious", 300, pytest.approx(19), pytest.approx(8.5)),
    ]


def test_order_is_attributed_to_last_click_within_seven_days(run):
    order_dates = ("2024-01-01", "2024-01-03", "2024-01-10", "2024-01-11")
    result = run(
        "campaign_realized_roi",
        customer_orders=make_records(
            ORDER_COLUMNS, *((day, 1, day, "20.00") for day in order_dates)
        ),
        email_campaigns=make_records(
            "campaign_record_id campaign_id customer_id clicked_date",
            ("c", "early", 1, "2024-01-01 23:00"),
            ("a", "tied", 1, "2024-01-03 08:00"),
            ("b", "late", 1, "2024-01-03 08:00"),
        ),
        campaign_costs=make_records(
            "cost_id campaign_id amount", *[(1, "late", "10.00")] * 2
        ),
    )
    assert collect_sorted_rows(
        result, "campaign_id", "credited_orders", "revenue", "roi", "meets_target"
    ) == [
        ("early", 1, 20, None, None),
        ("late", 2, 40, 3.0, True),
        ("tied", 0, 0, None, None),
    ]


def test_recap_counts_reactivations_and_refunds_in_month_they_occur(run):
    orders = [("a", 1, "2024-01-01"), ("b", 1, "2024-04-01"), ("c", 1, "2024-06-30")]
    returns = [(return_id, "a", "2024-02-02", "1.50") for return_id in ("x", "x", "y")]
    result = run(
        "monthly_business_recap",
        customer_orders=make_records("order_id customer_id order_date", *orders),
        order_returns=make_records(
            "return_id order_id return_date refund_amount", *returns
        ),
    )
    columns = ("year_month", "buyers", "new_buyers", "won_back_buyers", "net_revenue")
    assert collect_sorted_rows(result, *columns) == [
        ("2024-01", 1, 1, 0, 10),
        ("2024-02", 0, 0, 0, -3),
        ("2024-04", 1, 0, 1, 10),
        ("2024-06", 1, 0, 0, 10),
    ]

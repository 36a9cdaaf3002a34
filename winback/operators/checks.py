"""Post-load data quality checks and the overall quality score.

Each check is an aggregate over a *source*, a function that builds a DataFrame from the shop's
tables. Checks with the same source share one scan, and sources are evaluated concurrently.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import attrgetter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    stddev_samp,
    when,
)

from winback.functions.dates import day_of
from winback.functions.numbers import null_to_zero
from winback.functions.shapes import case_when
from winback.operators.coercion import first_missing_column
from winback.operators.joins import count_by_key
from winback.reporting import logger
from winback.runtime import create_local_dataframe, map_concurrently
from winback.sources import schemas
from winback.sources.shop import Shop

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Anomaly thresholds: standard deviations above the mean order value, and orders per customer.
OUTLIER_STDDEVS = 3
MAX_PLAUSIBLE_ORDERS = 100

# A load with at least this many issues is flagged as needing attention.
ISSUE_COUNT_THRESHOLD = 100

RECORD_COUNTS = "record_counts"
INTEGRITY = "data_integrity"
BUSINESS = "business_rules"
TEMPORAL = "temporal_consistency"
REFERENTIAL = "referential_integrity"
ANOMALIES = "anomalies"

CheckSource = Callable[[Shop], DataFrame]


@dataclass(frozen=True)
class QualityCheck:
    """A named data quality check that evaluates the aggregate ``value`` over ``source``."""

    category: str
    name: str
    source: CheckSource
    value: Column

    def status(self, value: int | None) -> str:
        """Return the check status for ``value``, where None means the check could not run."""
        if value is None:
            return "ERROR"
        if self.category == RECORD_COUNTS:
            return "INFO"
        if self.category == ANOMALIES:
            return "REVIEW" if value else "NORMAL"
        return "FAIL" if value else "PASS"


def with_registration(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``registration_date`` and ``known_customer`` (true, or null if unmatched)."""
    registrations = customers.select(
        "customer_id", "registration_date", lit(True).alias("known_customer")
    )
    return activity.join(registrations, "customer_id", "left")


def order_violation_conditions() -> dict[str, Column]:
    """Return order violation predicates by name. The last two require ``with_registration``."""
    return {
        "null_values": first_missing_column(schemas.REQUIRED_ORDER_COLUMNS).isNotNull(),
        "non_positive_values": col("order_value") <= 0,
        "orphaned": col("known_customer").isNull(),
        "before_registration": col("order_date") < col("registration_date"),
    }


def is_high_outlier(orders: DataFrame) -> Column:
    """Flag an ``order_value`` over ``OUTLIER_STDDEVS`` standard deviations above the mean.

    The result is never null.
    """
    mean = avg(col("order_value").cast("decimal(20,10)"))
    threshold = orders.agg(mean + OUTLIER_STDDEVS * stddev_samp("order_value")).scalar()
    return coalesce(col("order_value") > threshold, lit(False))


def build_standard_checks(
    as_of: date, max_orders: int = MAX_PLAUSIBLE_ORDERS
) -> list[QualityCheck]:
    """Build the full set of data quality checks in reporting order."""
    customers, products, promotions, orders, items, sessions, views = map(
        attrgetter,
        (
            "customers",
            "products",
            "promotions",
            "orders",
            "order_items",
            "sessions",
            "views",
        ),
    )
    violations = order_violation_conditions()
    row_count = count("*")
    registration_date = col("registration_date")
    incomplete_product_count = _count_rows_with_nulls(
        "product_id", "category", "base_price"
    )
    orphan_count = _sum_where("children", col("parents") == 0)
    early_order_count = _sum_where("count", violations["before_registration"])
    early_session_count = _sum_where("count", col("day") < registration_date)

    def count_where(condition: str) -> Column:
        return count_if(expr(condition))

    checks_by_category = {
        RECORD_COUNTS: {
            "customers": (customers, row_count),
            "products": (products, row_count),
            "promotions": (promotions, row_count),
            "customer_orders": (orders, row_count),
            "order_items": (items, row_count),
            "website_sessions": (sessions, row_count),
            "product_views": (views, row_count),
        },
        INTEGRITY: {
            "customers_null_ids": (
                customers,
                _count_rows_with_nulls("customer_id", "registration_date"),
            ),
            "orders_null_values": (orders, count_if(violations["null_values"])),
            "products_null_essentials": (products, incomplete_product_count),
        },
        BUSINESS: {
            "negative_order_values": (
                orders,
                count_if(violations["non_positive_values"]),
            ),
            "negative_prices": (products, count_where("base_price <= 0")),
            "invalid_discount_rates": (
                items,
                count_where("discount_rate NOT BETWEEN 0 AND 1"),
            ),
            "future_registration_dates": (
                customers,
                count_if(registration_date > as_of),
            ),
        },
        TEMPORAL: {
            "orders_before_registration": (_daily_order_counts, early_order_count),
            "sessions_before_registration": (
                _daily_session_counts,
                early_session_count,
            ),
            "invalid_promotion_dates": (
                promotions,
                count_where("start_date > end_date"),
            ),
        },
        REFERENTIAL: {
            "orphaned_orders": (
                _daily_order_counts,
                _sum_where("count", violations["orphaned"]),
            ),
            "orphaned_order_items": (_items_per_order, orphan_count),
            "orphaned_product_views": (_views_per_product, orphan_count),
        },
        ANOMALIES: {
            "unusually_high_order_values": (_outlier_orders, row_count),
            "customers_with_too_many_orders": (
                _orders_per_customer,
                count_if(col("count") > max_orders),
            ),
            "products_never_viewed": (_views_per_product, count_where("children = 0")),
        },
    }
    return [
        QualityCheck(category, name, source, value)
        for category, checks_by_name in checks_by_category.items()
        for name, (source, value) in checks_by_name.items()
    ]


def run_checks(shop: Shop, checks: Sequence[QualityCheck]) -> DataFrame:
    """Run the checks and return one result row per check.

    A check that cannot run gets the status 'ERROR' and does not stop the others.
    """
    checks_by_source = defaultdict(list)
    for check in checks:
        checks_by_source[check.source].append(check)
    metrics = {}
    for source_metrics in map_concurrently(
        shop.spark, partial(_evaluate_checks, shop), checks_by_source.values()
    ):
        metrics |= source_metrics
    results = [
        (
            check.category,
            check.name,
            metrics[check.name],
            check.status(metrics[check.name]),
        )
        for check in checks
    ]
    schema = "category string, check_name string, value bigint, status string"
    return create_local_dataframe(shop.spark, results, schema)


def quality_score(results: DataFrame) -> DataFrame:
    """Aggregate ``run_checks`` results into one row with totals, a verdict and a 0-100 score.

    Anomalies need review but are not failures, so they affect neither the verdict nor the score.
    If any check could not run, the score is null and the verdict is 'NEEDS ATTENTION',
    regardless of the other results.
    """

    def sum_categories(*categories: str) -> Column:
        return _sum_where("value", col("category").isin(*categories))

    totals = results.agg(
        sum_categories(RECORD_COUNTS).alias("total_records"),
        sum_categories(INTEGRITY, BUSINESS, TEMPORAL, REFERENTIAL).alias(
            "total_issues"
        ),
        sum_categories(ANOMALIES).alias("total_anomalies"),
        bool_or(isnull("value")).alias("incomplete"),
    )
    issue_count = col("total_issues")
    record_count = greatest("total_records", lit(1))
    needs_attention = col("incomplete") | (issue_count >= ISSUE_COUNT_THRESHOLD)
    verdict = case_when(
        [(needs_attention, "NEEDS ATTENTION"), (issue_count > 0, "GOOD")], "EXCELLENT"
    )
    score = (greatest(record_count - issue_count, lit(0)) * 100).cast(
        "decimal(20,0)"
    ) / record_count
    quality_score = when(~col("incomplete"), score.cast("decimal(4,1)"))
    return totals.withColumns(
        {"verdict": verdict, "quality_score": quality_score}
    ).drop("incomplete")


def _evaluate_checks(
    shop: Shop, checks: Sequence[QualityCheck]
) -> dict[str, int | None]:
    """Evaluate checks that share a source in one scan, retrying each individually on failure."""
    try:
        source_df = checks[0].source(shop)
        [metrics] = source_df.agg(
            *(check.value.alias(check.name) for check in checks)
        ).collect()
        return metrics.asDict()
    except SPARK_ERRORS as error:
        if len(checks) > 1:
            return {
                check.name: _evaluate_checks(shop, [check])[check.name]
                for check in checks
            }
        logger.error(
            "The check %s could not run: %s", checks[0].name, str(error).splitlines()[0]
        )
        return {checks[0].name: None}


def _count_rows_with_nulls(*columns: str) -> Column:
    return count_if(greatest(*map(isnull, columns)))


def _sum_where(column: str, condition: Column) -> Column:
    return null_to_zero(F.sum(when(condition, col(column))))


def _daily_order_counts(shop: Shop) -> DataFrame:
    daily_counts = shop.orders.groupBy("customer_id", "order_date").count()
    return with_registration(daily_counts, shop.customers)


def _daily_session_counts(shop: Shop) -> DataFrame:
    daily_counts = shop.sessions.groupBy(
        "customer_id", day_of("session_start").alias("day")
    ).count()
    return with_registration(daily_counts, shop.customers)


def _items_per_order(shop: Shop) -> DataFrame:
    return count_by_key("order_id", parents=shop.orders, children=shop.order_items)


def _views_per_product(shop: Shop) -> DataFrame:
    return count_by_key("product_id", parents=shop.products, children=shop.views)


def _outlier_orders(shop: Shop) -> DataFrame:
    return shop.orders.filter(is_high_outlier(shop.orders))


def _orders_per_customer(shop: Shop) -> DataFrame:
    return shop.orders.groupBy("customer_id").count()

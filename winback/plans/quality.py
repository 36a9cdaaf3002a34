"""Data quality jobs: post-load checks and record-level violation reports."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from winback.defaults import AS_OF
from winback.operators import catalog, checks, profiling, promotions, violations, visits
from winback.operators.coercion import coerce_types
from winback.operators.joins import union_all
from winback.reporting import Reports, logger, report
from winback.runtime import map_concurrently
from winback.sources import schemas
from winback.sources.shop import Shop

# Source tables that may contain duplicate records.
FEEDS = (
    "customer_orders",
    "order_items",
    "order_returns",
    "website_sessions",
    "product_views",
    "email_campaigns",
)

DISTRIBUTIONS: dict[str, Callable[[Shop], DataFrame]] = {
    "customer_segments": lambda shop: profiling.segment_distribution(shop.customers),
    "product_category_distribution": lambda shop: profiling.category_distribution(
        shop.products
    ),
    "order_value_stats": lambda shop: profiling.order_value_statistics(shop.orders),
}


def review_quality(shop: Shop, as_of: date) -> tuple[DataFrame, Reports]:
    """Run all checks and report their results, the distributions and the overall quality score."""
    results = checks.run_checks(shop, checks.build_standard_checks(as_of))

    def report_distribution(section: str) -> Reports:
        try:
            return report(
                {section: DISTRIBUTIONS[section](shop).orderBy(desc("row_count"))}
            )
        except checks.SPARK_ERRORS as error:
            logger.error(
                "The section %s could not run: %s", section, str(error).splitlines()[0]
            )
            return {}

    reports = report({"checks": results})
    for section_report in map_concurrently(
        shop.spark, report_distribution, DISTRIBUTIONS
    ):
        reports |= section_report
    return results, reports | report({"score": checks.quality_score(results)})


def data_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Run all data quality checks and return the count and status of each.

    A check that cannot run (e.g. due to a missing table) is marked 'ERROR' without stopping the
    others. Logs the check results, the distributions and the overall quality score.
    """
    results, _ = review_quality(Shop.from_folder(spark, data_dir), as_of)
    return results


def data_quality_score(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate check results into a score and a status showing if a load is fit for analysis."""
    shop = Shop.from_folder(spark, data_dir)
    return checks.quality_score(
        checks.run_checks(shop, checks.build_standard_checks(as_of))
    )


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile customer segments, product categories and order values, largest groups first."""
    shop = Shop.from_folder(spark, data_dir)
    sections = union_all(
        profile_fn(shop).select(lit(section).alias("section"), "*")
        for section, profile_fn in DISTRIBUTIONS.items()
    )
    return sections.orderBy("section", desc("row_count"), "label")


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys across all table relationships."""
    return violations.find_orphaned_keys(Shop.from_folder(spark, data_dir))


def duplicate_row_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = FEEDS
) -> DataFrame:
    """Count duplicate rows and key conflicts per table, since primary keys are not enforced."""
    shop = Shop.from_folder(spark, data_dir)

    def count_table_duplicates(spec: schemas.TableSpec) -> DataFrame:
        counts = profiling.count_duplicates(shop.read(spec), spec.key)
        return counts.select(lit(spec.name).alias("table_name"), "*")

    return union_all(
        count_table_duplicates(schemas.table_spec(name)) for name in tables
    )


def activity_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and sessions dated before the customer's registration."""
    shop = Shop.from_folder(spark, data_dir)
    return violations.find_activity_before_registration(
        shop.customers, shop.orders, shop.sessions
    )


def order_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's value with its line item total, and flag orders with no items."""
    shop = Shop.from_folder(spark, data_dir)
    return violations.reconcile_orders(shop.orders, shop.order_items)


def views_outside_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product views that match none of the customer's sessions, with the reason for each."""
    shop = Shop.from_folder(spark, data_dir)
    return visits.find_unmatched_views(shop.views, shop.sessions)


def emails_with_inactive_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails advertising a promotion that was inactive on the send date."""
    shop = Shop.from_folder(spark, data_dir)
    return promotions.find_emails_outside_promotion(shop.emails, shop.promotions)


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns, promotions, prices and status changes with out-of-order dates.

    A return must not precede its order, a price must not end before it starts, a promotion must
    end after it starts, and a status change must not predate the previously recorded one.
    """
    shop = Shop.from_folder(spark, data_dir)
    returns = coerce_types(shop.returns, schemas.RETURNS)
    return violations.find_date_order_violations(
        returns, shop.orders, shop.promotions, shop.pricing, shop.status_history
    )


def order_anomalies(
    spark: SparkSession, data_dir: str, *, max_orders: int = checks.MAX_PLAUSIBLE_ORDERS
) -> DataFrame:
    """Find high-value outlier orders and orders from customers with implausibly many orders."""
    return violations.find_anomalous_orders(
        Shop.from_folder(spark, data_dir).orders, max_orders
    )


def products_never_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog products with no recorded views."""
    shop = Shop.from_folder(spark, data_dir)
    return catalog.find_unviewed_products(shop.products, shop.views)

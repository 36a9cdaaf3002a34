"""Purchase interval analysis jobs.

Only valid orders are included: those with an order date, a status of shipped, delivered or
processing, and an active customer. ``purchase_interval_study`` and ``frequency_trend_summary``
count extract rows; the other jobs count deduplicated orders.
"""

from pyspark.sql import DataFrame, SparkSession

from winback.operators import gaps
from winback.operators.extract import build_counted_extract
from winback.plans.extract import export_extract
from winback.reporting import Reports, report
from winback.sources.csv_files import read_extract_csv
from winback.sources.scratch import materialize
from winback.sources.shop import Shop


def run_interval_analysis(
    spark: SparkSession, extract_path: str
) -> tuple[DataFrame, Reports]:
    """Return monthly trends and purchase gap reports for a CSV extract, reading it only once."""
    daily_orders = materialize(
        gaps.aggregate_extract_daily_orders(read_extract_csv(spark, extract_path))
    )
    reports = report(
        {
            "gap statistics": gaps.describe_gaps(daily_orders),
            "gaps by interval": gaps.count_gaps_by_interval(daily_orders),
            "gap histogram": gaps.compute_gap_histogram(daily_orders).orderBy(
                "bin_number"
            ),
            "buyer groups": gaps.count_buyer_groups(daily_orders),
        }
    )
    return gaps.compute_monthly_trends(daily_orders), reports


def purchase_interval_study(
    spark: SparkSession,
    data_dir: str,
    *,
    extract_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the interval analysis and return monthly trends for always-frequent and mixed buyers.

    Reads the CSV extract at ``extract_path``, or first exports one from the source tables if no
    path is given. Logs gap statistics, gap counts by interval, a histogram and buyer group sizes.
    """
    extract_path = extract_path or export_extract(
        Shop.from_folder(spark, data_dir), output_dir
    )
    trends, _ = run_interval_analysis(spark, extract_path)
    return trends


def frequency_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the monthly metrics for always-frequent and mixed buyers."""
    extract = build_counted_extract(Shop.from_folder(spark, data_dir))
    daily_orders = gaps.aggregate_extract_daily_orders(extract, weight="copies")
    return gaps.describe_trends(gaps.compute_monthly_trends(daily_orders))


def days_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid order with the number of days since the customer's previous one."""
    shop = Shop.from_folder(spark, data_dir)
    return gaps.compute_order_gaps(shop.customers, shop.orders)


def gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the days between purchases."""
    return gaps.describe_gaps(_load_daily_orders(spark, data_dir))


def gap_interval_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase gaps in seven business-defined bins, from 0-7 days to over 365 days."""
    return gaps.count_gaps_by_interval(_load_daily_orders(spark, data_dir))


def gap_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = gaps.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of the days between purchases."""
    return gaps.compute_gap_histogram(_load_daily_orders(spark, data_dir), bins)


def interval_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase intervals for each customer who has ever reordered within a week."""
    return gaps.find_frequent_buyers(_load_daily_orders(spark, data_dir))


def short_interval_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the per-customer share of short gaps (0-7 days) across frequent buyers."""
    return gaps.describe_short_gap_shares(_load_daily_orders(spark, data_dir))


def frequency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers who always, sometimes or never reorder within a week."""
    return gaps.count_buyer_groups(_load_daily_orders(spark, data_dir))


def long_gap_customers(
    spark: SparkSession, data_dir: str, *, min_days: int = gaps.LONG_GAP_DAYS
) -> DataFrame:
    """Find customers who reordered after a long gap, and flag previously frequent buyers.

    By default, a long gap is more than a year.
    """
    return gaps.find_long_gaps(_load_daily_orders(spark, data_dir), min_days)


def _load_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop.from_folder(spark, data_dir)
    return gaps.aggregate_valid_daily_orders(shop.customers, shop.orders)

"""Jobs that analyze account status history, customer retention and pre-churn activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from winback.defaults import AS_OF
from winback.operators import accounts, engagement, recap, retention
from winback.operators.coercion import coerce_types
from winback.sources.schemas import RETURNS
from winback.sources.shop import Shop


def status_transitions(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's status history with the previous status and days in each status."""
    return accounts.compute_status_durations(
        Shop.from_folder(spark, data_dir).status_history, as_of
    )


def segment_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the retention and repeat-purchase rates of each customer segment."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.compute_retention_by_segment(shop.customers, shop.orders, as_of)


def monthly_segment_churn(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention and the value of churned customers for each segment."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.compute_monthly_churn(shop.customers, shop.orders, as_of)


def monthly_business_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new buyers, reactivated buyers and revenue net of refunds by month and segment."""
    shop = Shop.from_folder(spark, data_dir)
    return recap.summarize_monthly_sales(
        shop.customers, shop.orders, coerce_types(shop.returns, RETURNS)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.compute_cohort_activity(shop.customers, shop.orders, as_of)


def activity_before_churn(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare the intervals and values of the latest orders for churned and retained customers."""
    return retention.profile_last_orders(
        Shop.from_folder(spark, data_dir).orders, as_of
    )


def estimate_monthly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor counts per month and per trailing three-month window."""
    return engagement.estimate_monthly_audience(Shop.from_folder(spark, data_dir).views)

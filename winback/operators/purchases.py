"""Purchase-level and customer-level features from the purchase log. Rows are not deduplicated."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_set,
    lag,
    lit,
    max_by,
    month,
    quarter,
    regr_slope,
    size,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
    zip_with,
)

from winback.functions.dates import days_between, is_holiday_season
from winback.functions.numbers import (
    MONEY_TYPE,
    to_cents,
    decimal_mean,
    fixed_point_mean,
    to_flag,
    null_to_zero,
    safe_divide,
    sample_std,
    sum_money,
    nan_to_null,
)
from winback.operators.sequences import (
    POSITION_COLUMN,
    with_sequence_columns,
    running_count,
    running_sum,
)
from winback.operators.skew import find_hot_keys

# Window sizes: in purchases for the rolling mean and trend, in days for rolling spend.
ROLLING_PURCHASES = 30
TREND_PURCHASES = 5
ROLLING_DAYS = 30

# Numeric measures recorded for each purchase.
MEASURE_COLUMNS = ("purchase_amount", "is_eco_product", "sustainability_score")


def build_journey_features(
    purchases: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build per-purchase history features: gap, sequence number, rolling mean, trend and season.

    The rolling mean and trend use row-based windows; see ``compute_rolling_spend`` for a date-based
    window. ``passthrough_columns`` are copied from the input unchanged.
    """
    is_eco = col("is_eco_product")
    score = nan_to_null("sustainability_score")

    def build_window_features(window: WindowSpec) -> dict[str, Column]:
        amount = to_cents("purchase_amount")
        mean = avg(amount).over(window.rowsBetween(1 - ROLLING_PURCHASES, 0))
        trend = regr_slope(amount, POSITION_COLUMN).over(
            window.rowsBetween(1 - TREND_PURCHASES, 0)
        )
        previous_date = lag("purchase_date").over(window)
        return {
            "mean_cents": mean,
            "trend_cents": trend,
            "previous_date": previous_date,
        }

    journey = with_sequence_columns(
        purchases.drop("customer_name"),
        find_hot_keys(purchases, ["customer_id"]),
        ["purchase_date", "purchase_id"],
        running={
            "eco_sum": running_sum(is_eco),
            "eco_count": running_count(is_eco),
            "score_sum": running_sum(score),
            "score_count": running_count(score),
        },
        nearby=build_window_features,
        reach=max(ROLLING_PURCHASES, TREND_PURCHASES) - 1,
    )
    return journey.select(
        "purchase_id",
        "customer_id",
        "purchase_date",
        days_between("previous_date", "purchase_date").alias(
            "days_since_last_purchase"
        ),
        col(POSITION_COLUMN).alias("purchase_frequency"),
        (col("mean_cents") / 100).alias("avg_purchase_amount_30d"),
        (col("trend_cents") / 100).alias("purchase_trend"),
        safe_divide("eco_sum", "eco_count").alias("eco_product_ratio"),
        safe_divide("score_sum", "score_count").alias("sustainability_engagement"),
        month("purchase_date").alias("purchase_month"),
        quarter("purchase_date").alias("purchase_quarter"),
        to_flag(is_holiday_season("purchase_date")).alias("is_holiday_season"),
        *passthrough_columns,
    )


def compute_rolling_spend(purchases: DataFrame) -> DataFrame:
    """Return each purchase with its customer's count and spend over the trailing ``ROLLING_DAYS``.

    The window includes the purchase date and runs over daily totals, at most one per customer-day.
    """
    key_columns = ["customer_id", "purchase_date"]
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    daily_totals = purchases.groupBy(*key_columns).agg(
        F.count("*").alias("purchases"),
        F.count("purchase_amount").alias("amounts"),
        F.sum("purchase_amount").alias("spent"),
    )
    rolling_spend = F.sum("spent").over(rolling_window)
    rolling_totals = daily_totals.select(
        *key_columns,
        F.sum("purchases").over(rolling_window).alias("purchases_30d"),
        null_to_zero(rolling_spend).cast(MONEY_TYPE).alias("amount_30d"),
        safe_divide(rolling_spend, F.sum("amounts").over(rolling_window)).alias(
            "avg_amount_30d"
        ),
    )
    return purchases.join(rolling_totals, key_columns).select(
        "purchase_id", *rolling_totals.columns
    )


def mean_sustainability() -> Column:
    """Aggregate: the mean ``sustainability_score``, skipping null and NaN."""
    return fixed_point_mean(nan_to_null("sustainability_score"))


def gap_mean() -> Column:
    """Return an aggregate for the mean purchase gap. Gaps sum to the first-to-last date span."""
    return safe_divide(
        days_between(F.min("purchase_date"), F.max("purchase_date")), F.count("*") - 1
    )


def gap_std() -> Column:
    """Return an aggregate for the sample standard deviation of the gaps between purchases.

    Same-day gaps are zero, so only distinct dates are collected. The set has at most one entry per
    calendar day and can be merged across tasks and micro-batches in any order.
    """
    dates = sort_array(collect_set("purchase_date"))
    gaps = zip_with(dates, F.slice(dates, 2, size(dates)), days_between)
    zero = lit(0).cast("bigint")
    sum_of_squares = aggregate(
        gaps, zero, lambda acc, gap: acc + null_to_zero(gap * gap)
    )
    span_days = days_between(F.min("purchase_date"), F.max("purchase_date"))
    return sample_std(F.count("*") - 1, span_days, sum_of_squares)


def aggregate_customers(
    purchases: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate spend, frequency, eco metrics, lifetime, recency and ``extra_aggs`` per customer."""
    return _aggregate_by_customer(
        purchases, as_of, gap_mean(), gap_std(), F.count("*"), *extra_aggs
    )


def aggregate_journeys(journeys: DataFrame, as_of: date) -> DataFrame:
    """Compute the ``aggregate_customers`` metrics from the output of ``build_journey_features``.

    ``journeys`` must include the ``MEASURE_COLUMNS``.
    """
    gap = col("days_since_last_purchase")
    count, total = F.count(gap), F.sum(gap)
    std_gap = sample_std(count, total, F.sum(gap * gap))
    return _aggregate_by_customer(
        journeys, as_of, safe_divide(total, count), std_gap, F.max("purchase_frequency")
    )


def _aggregate_by_customer(
    purchases: DataFrame,
    as_of: date,
    mean_gap: Column,
    std_gap: Column,
    purchase_count: Column,
    *extra_aggs: Column
) -> DataFrame:
    first_date = F.min("purchase_date")
    last_date = F.max("purchase_date")
    return purchases.groupBy("customer_id").agg(
        sum_money("purchase_amount").alias("purchase_amount_sum"),
        decimal_mean("purchase_amount").alias("purchase_amount_mean"),
        stddev_samp("purchase_amount").alias("purchase_amount_std"),
        F.count("purchase_amount").alias("purchase_amount_count"),
        mean_gap.alias("days_since_last_purchase_mean"),
        std_gap.alias("days_since_last_purchase_std"),
        avg("is_eco_product").alias("is_eco_product_mean"),
        null_to_zero(F.sum("is_eco_product")).alias("is_eco_product_sum"),
        mean_sustainability().alias("sustainability_score_mean"),
        F.max(nan_to_null("sustainability_score")).alias("sustainability_score_max"),
        purchase_count.alias("purchase_frequency_max"),
        first_date.alias("purchase_date_min"),
        last_date.alias("purchase_date_max"),
        days_between(first_date, last_date).alias("customer_lifetime_days"),
        days_between(last_date, as_of).alias("recency_days"),
        *extra_aggs,
    )


def total_spend_between(start_date: date, end_date: date) -> Column:
    """Return an aggregate for total spend from ``start_date`` to ``end_date`` inclusive; 0 if none."""
    in_range = col("purchase_date").between(start_date, end_date)
    return sum_money(when(in_range, col("purchase_amount")))


def latest_name() -> Column:
    """Return an aggregate for the most recent non-empty customer name."""
    sort_key = when(col("customer_name") != "", struct("purchase_date", "purchase_id"))
    return max_by("customer_name", sort_key)


def compute_customer_values(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute historical lifetime value (``clv``), eco engagement and ``extra_aggs`` per customer."""
    return purchases.groupBy("customer_id").agg(
        sum_money("purchase_amount").alias("clv"),
        mean_sustainability().alias("sustainability_engagement"),
        *extra_aggs,
    )

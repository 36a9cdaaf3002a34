"""Gaps in days between a customer's consecutive orders, and buyer metrics derived from them.

Most operators take the output of ``aggregate_daily_orders``, which counts orders per customer and
day. A day with n orders represents the gap since the previous order date plus n - 1 zero-day gaps.
A customer has at most one row per calendar day, so per-customer window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lag,
    least,
    lit,
    percentile,
    stddev_samp,
    when,
)

from winback.functions.dates import days_between, month_of, year_month
from winback.functions.numbers import (
    to_flag,
    null_to_zero,
    percentage,
    safe_divide,
    divide_and_round,
    integer_divide,
)
from winback.functions.shapes import explode_records
from winback.functions.statistics import (
    QUARTILES,
    weighted_count,
    weighted_mean,
    weighted_quantile,
    weighted_std,
    weighted_sum,
)
from winback.operators.orders import deduplicate_dated_orders
from winback.operators.quantiles import exact_quantiles
from winback.operators.sequences import with_sequence_columns
from winback.operators.skew import find_hot_keys
from winback.sources.scratch import materialize

# Order and account statuses included in the gap analysis.
VALID_ORDER_STATUSES = ("shipped", "delivered", "processing")
ACTIVE_STATUS = "active"

# Inclusive upper bounds for short and medium gaps, and the exclusive lower bound for long gaps.
SHORT_GAP_DAYS = 7
MEDIUM_GAP_DAYS = 30
LONG_GAP_DAYS = 365

# Business reporting intervals, as inclusive (min, max) bounds in days.
GAP_INTERVALS = {
    "0-7 days": (0, 7),
    "8-30 days": (8, 30),
    "31-60 days": (31, 60),
    "61-90 days": (61, 90),
    "91-180 days": (91, 180),
    "181-365 days": (181, 365),
    "365+ days": (366, None),
}

HISTOGRAM_BINS = 30
TREND_METRICS = ("active_customers", "avg_days_between", "avg_order_value")


def compute_order_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each valid order of an active customer with the days since their previous order."""
    valid_orders = orders.filter(_has_valid_status())

    def build_gap_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "days_between_orders": days_between(
                lag("order_date").over(window), "order_date"
            )
        }

    hot_keys = find_hot_keys(valid_orders, ["customer_id"])
    gaps = with_sequence_columns(
        deduplicate_dated_orders(valid_orders),
        hot_keys,
        ["order_date", "order_id"],
        nearby=build_gap_column,
    )
    return _filter_to_active_customers(gaps, customers).select(
        "order_id", "customer_id", "order_date", "order_value", "days_between_orders"
    )


def aggregate_daily_orders(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate orders by customer and ``order_date``. ``weight`` names a frequency weight column.

    ``orders`` is the row count, ``values`` the count of non-null order values and ``spent`` their
    sum. ``gap_days`` is the days since ``previous_date``, the customer's previous order date.
    """
    row_weight = col(weight) if weight else lit(1)
    value = col("order_value")
    daily_orders = df.groupBy("customer_id", "order_date").agg(
        F.sum(row_weight).alias("orders"),
        F.sum(when(value.isNotNull(), row_weight).otherwise(0)).alias("values"),
        F.sum(value * row_weight if weight else value)
        .cast("decimal(20,2)")
        .alias("spent"),
    )
    daily_orders = daily_orders.withColumn(
        "previous_date", lag("order_date").over(_customer_date_window())
    )
    return daily_orders.withColumn(
        "gap_days", days_between("previous_date", "order_date")
    )


def aggregate_valid_daily_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply ``aggregate_daily_orders`` to the deduplicated valid orders of active customers."""
    valid_orders = orders.filter(_has_valid_status())
    return _filter_to_active_customers(
        aggregate_daily_orders(deduplicate_dated_orders(valid_orders)), customers
    )


def aggregate_extract_daily_orders(
    extract: DataFrame, weight: str | None = None
) -> DataFrame:
    """Apply ``aggregate_daily_orders`` to an extract's valid rows without deduplicating orders."""
    is_eligible = _has_valid_status() & _is_active() & col("order_date").isNotNull()
    return aggregate_daily_orders(extract.filter(is_eligible), weight)


def describe_gaps(daily_orders: DataFrame) -> DataFrame:
    """Return one row of gap statistics; ``typical_days`` is the mean of the per-customer means."""
    customer_gap_count = F.sum("orders").over(Window.partitionBy("customer_id")) - 1
    histogram = (
        _build_weighted_gaps(daily_orders.withColumn("own_gaps", customer_gap_count))
        .groupBy("gap")
        .agg(
            F.sum("gaps").alias("gaps"),
            F.sum(safe_divide("gaps", "own_gaps")).alias("customers"),
        )
    )
    return histogram.agg(
        weighted_count("gap", "gaps").alias("gap_count"),
        weighted_mean("gap", "gaps").alias("mean_days"),
        weighted_std("gap", "gaps").alias("std_days"),
        F.min("gap").alias("min_days"),
        *(
            weighted_quantile("gap", "gaps", probability).alias(f"{name}_days")
            for name, probability in QUARTILES.items()
        ),
        F.max("gap").alias("max_days"),
        weighted_mean("gap", "customers").alias("typical_days"),
    )


def count_gaps_by_interval(daily_orders: DataFrame) -> DataFrame:
    """Return the count and share of gaps in each of the ``GAP_INTERVALS``, including empty ones."""

    def build_record(bin_number: int, label: str) -> dict[str, object]:
        count = _count_gaps(*GAP_INTERVALS[label])
        share = safe_divide(count, F.sum("gaps"))
        return {
            "bin_number": bin_number,
            "interval_label": label,
            "gap_count": count,
            "share": share,
        }

    return _build_weighted_gaps(daily_orders).agg(
        explode_records(
            build_record(*item) for item in enumerate(GAP_INTERVALS, start=1)
        )
    )


def compute_gap_histogram(
    daily_orders: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count gaps in ``num_bins`` equal-width bins. The result is empty if there are no gaps.

    Bins include their lower edge; the last also includes its upper edge. If all gaps are equal, the
    range is padded by half a day on each side. Using half-day units keeps every comparison exact.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin")
    histogram = materialize(
        _build_weighted_gaps(daily_orders)
        .groupBy("gap")
        .agg(F.sum("gaps").alias("gaps"))
    )
    [[min_gap, max_gap]] = histogram.agg(F.min("gap"), F.max("gap")).collect()
    padding = int(min_gap == max_gap)
    range_start = 2 * (min_gap or 0) - padding
    range_width = 2 * (max_gap or 0) + padding - range_start
    bin_index = integer_divide((2 * col("gap") - range_start) * num_bins, range_width)
    counts = histogram.groupBy(least(bin_index, lit(num_bins - 1)).alias("id")).agg(
        F.sum("gaps").alias("gaps")
    )
    all_bins = daily_orders.sparkSession.range(
        0 if min_gap is None else num_bins, numPartitions=1
    )

    def bin_edge(offset: int) -> Column:
        return safe_divide(
            range_start * num_bins + (col("id") + offset) * range_width, 2 * num_bins
        )

    return all_bins.join(counts, "id", "left").select(
        (col("id") + 1).cast("int").alias("bin_number"),
        bin_edge(0).alias("lower_edge"),
        bin_edge(1).alias("upper_edge"),
        null_to_zero("gaps").alias("gap_count"),
    )


def summarize_customer_gaps(daily_orders: DataFrame) -> DataFrame:
    """Count each customer's gaps by length, with the percentage of short gaps (null if no gaps)."""
    counts = (
        _build_weighted_gaps(daily_orders)
        .groupBy("customer_id")
        .agg(
            _count_gaps(0, None).alias("total_intervals"),
            _count_gaps(0, SHORT_GAP_DAYS).alias("intervals_0_7"),
            _count_gaps(SHORT_GAP_DAYS + 1, MEDIUM_GAP_DAYS).alias("intervals_8_30"),
            _count_gaps(MEDIUM_GAP_DAYS + 1, None).alias("intervals_31_plus"),
        )
    )
    return counts.withColumn(
        "pct_short_intervals", percentage("intervals_0_7", "total_intervals")
    )


def find_frequent_buyers(daily_orders: DataFrame) -> DataFrame:
    """Filter ``summarize_customer_gaps`` to customers with at least one short gap."""
    return summarize_customer_gaps(daily_orders).filter(col("intervals_0_7") > 0)


def describe_short_gap_shares(daily_orders: DataFrame) -> DataFrame:
    """Return one row summarizing the distribution of frequent buyers' short-gap percentages."""
    pct = col("pct_short_intervals")
    shares = materialize(find_frequent_buyers(daily_orders).select(pct))
    quartiles = exact_quantiles(shares, "pct_short_intervals", list(QUARTILES.values()))
    bands = {
        "share_100": pct == 100,
        "share_75_to_100": (pct >= 75) & (pct < 100),
        "share_50_to_75": (pct >= 50) & (pct < 75),
        "share_below_50": pct < 50,
    }
    return shares.agg(
        F.count("*").alias("customer_count"),
        *(avg(to_flag(condition)).alias(name) for name, condition in bands.items()),
        avg(pct).alias("mean_pct"),
        stddev_samp(pct).alias("std_pct"),
        F.min(pct).alias("min_pct"),
        *(
            lit(q).cast("double").alias(f"{name}_pct")
            for name, q in zip(QUARTILES, quartiles)
        ),
        F.max(pct).alias("max_pct"),
    )


def count_buyer_groups(daily_orders: DataFrame) -> DataFrame:
    """Count the buyers who always, sometimes or never reorder after a short gap."""
    is_frequent = col("intervals_0_7") > 0
    is_always_frequent = is_frequent & (col("intervals_0_7") == col("total_intervals"))
    groups = {
        "total": lit(True),
        "frequent": is_frequent,
        "always_frequent": is_always_frequent,
        "mixed": is_frequent & ~is_always_frequent,
        "never_frequent": ~is_frequent,
        "overlap": ~is_always_frequent,
    }
    return summarize_customer_gaps(daily_orders).agg(
        explode_records(
            {
                "buyer_group": name,
                "customer_count": count_if(condition),
                "pct_of_total": percentage(count_if(condition), F.count("*")),
            }
            for name, condition in groups.items()
        )
    )


def find_long_gaps(daily_orders: DataFrame, min_days: int = LONG_GAP_DAYS) -> DataFrame:
    """Return gaps over ``min_days``, with the customer's prior gap and short-gap counts."""
    preceding_window = _customer_date_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    short_gaps = col("orders") - 1 + to_flag(col("gap_days") <= SHORT_GAP_DAYS)
    return (
        daily_orders.select(
            "customer_id",
            col("previous_date").alias("gap_start"),
            col("order_date").alias("gap_end"),
            "gap_days",
            (F.sum("orders").over(preceding_window) - 1).alias("earlier_gaps"),
            F.sum(short_gaps).over(preceding_window).alias("earlier_short_gaps"),
        )
        .filter(col("gap_days") > min_days)
        .withColumn("was_frequent", col("earlier_short_gaps") > 0)
    )


def compute_monthly_trends(daily_orders: DataFrame) -> DataFrame:
    """Compute monthly customer, gap and order value metrics for always-frequent and mixed buyers."""
    customer_window = Window.partitionBy("customer_id")
    min_gap = F.min(when(col("orders") > 1, 0).otherwise(col("gap_days"))).over(
        customer_window
    )
    max_gap = null_to_zero(F.max("gap_days").over(customer_window))
    buyer_group = when(max_gap <= SHORT_GAP_DAYS, "Always Frequent").otherwise(
        "Mixed Pattern"
    )
    labeled_orders = daily_orders.withColumn(
        "buyer_group", when(min_gap <= SHORT_GAP_DAYS, buyer_group)
    )

    # Sum daily metrics only on the row for the day's first order to avoid double counting.
    def sum_daily_metric(metric: Column) -> Column:
        return F.sum(when(col("opens_day"), metric))

    def rounded_ratio(total: Column, count: Column | int) -> Column:
        return divide_and_round(total, count, half_even=True).cast("decimal(12,2)")

    is_first_in_month = ~month_of("previous_date").eqNullSafe(month_of("order_date"))
    return (
        _build_weighted_gaps(labeled_orders.filter(col("buyer_group").isNotNull()))
        .groupBy("buyer_group", year_month("order_date").alias("year_month"))
        .agg(
            sum_daily_metric(to_flag(is_first_in_month)).alias("active_customers"),
            rounded_ratio(weighted_sum("gap", "gaps"), F.sum("gaps")).alias(
                "avg_days_between"
            ),
            rounded_ratio(weighted_quantile("gap", "gaps", 0.5), 1).alias(
                "median_days_between"
            ),
            rounded_ratio(
                sum_daily_metric(col("spent")), sum_daily_metric(col("values"))
            ).alias("avg_order_value"),
        )
    )


def describe_trends(trends: DataFrame) -> DataFrame:
    """Summarize ``compute_monthly_trends`` by group and metric. Each group has one row per month."""
    measures = [col(name).cast("double").alias(name) for name in TREND_METRICS]
    return (
        trends.unpivot("buyer_group", measures, "measure", "value")
        .groupBy("buyer_group", "measure")
        .agg(
            F.count("value").alias("month_count"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                percentile("value", p).alias(f"{name}_value")
                for name, p in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def _has_valid_status() -> Column:
    return col("order_status").isin(*VALID_ORDER_STATUSES)


def _is_active() -> Column:
    return col("account_status") == ACTIVE_STATUS


def _filter_to_active_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.join(customers.filter(_is_active()).select("customer_id"), "customer_id")


def _customer_date_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("order_date")


def _build_weighted_gaps(daily_orders: DataFrame) -> DataFrame:
    """Explode each daily row into up to two rows with gap length ``gap`` and weight ``gaps``.

    The ``opens_day`` row is always emitted; its weight is zero on a customer's first order date.
    """
    gap_days = col("gap_days")
    gap_records = [
        {"opens_day": True, "gap": gap_days, "gaps": to_flag(gap_days.isNotNull())},
        {"opens_day": False, "gap": 0, "gaps": col("orders") - 1},
    ]
    return daily_orders.select("*", explode_records(gap_records)).filter(
        col("opens_day") | (col("gaps") > 0)
    )


def _count_gaps(min_days: int, max_days: int | None) -> Column:
    gap = col("gap")
    in_range = gap >= min_days if max_days is None else gap.between(min_days, max_days)
    return null_to_zero(F.sum(when(in_range, col("gaps"))))

"""Retention by segment, month and cohort, and ordering behaviour before churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    last_day,
    lead,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    when,
)

from winback.defaults import CHURN_DAYS
from winback.functions.dates import days_between, month_of, year_month
from winback.functions.numbers import null_to_zero, safe_divide, sum_money
from winback.functions.risk import churned
from winback.functions.statistics import weighted_mean, weighted_quantile
from winback.operators.orders import (
    compute_dated_order_totals,
    deduplicate_dated_orders,
)
from winback.operators.sequences import (
    POSITION_COLUMN,
    with_sequence_columns,
    running_max,
)
from winback.operators.skew import find_hot_keys

# Orders at or beyond this position, counting back from a customer's latest, share one bucket.
LOOKBACK_ORDERS = 6

_SHORTEST_MONTH_DAYS = 28


def compute_retention_by_segment(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute the retention and repeat purchase rates among each segment's buyers."""
    recency_days = days_between("last_order_date", as_of)
    counts = (
        customers.join(compute_dated_order_totals(orders), "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("order_count").alias("buyers"),
            count_if(col("order_count") > 1).alias("repeat_buyers"),
            count_if(recency_days < CHURN_DAYS).alias("retained_buyers"),
        )
    )
    rates = {
        "retention_rate": "retained_buyers",
        "repeat_purchase_rate": "repeat_buyers",
    }
    return counts.withColumns(
        {rate: safe_divide(count, "buyers") for rate, count in rates.items()}
    )


def compute_monthly_churn(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute customers active at month start, churn and lost value per segment and month.

    A customer is active for ``CHURN_DAYS`` after an order. Each month with orders is therefore
    forward-filled over the next few months, up to the customer's next month with orders. This
    avoids a cross join between customers and the full calendar.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    order_months = (
        deduplicate_dated_orders(orders)
        .groupBy("customer_id", last_day("order_date").alias("order_month"))
        .agg(
            F.max("order_date").alias("last_order"), F.sum("order_value").alias("spent")
        )
        .withColumn("spent_so_far", F.sum("spent").over(customer_window))
        .withColumn("next_order_month", lead("order_month").over(customer_window))
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
    )

    def month_end(month_offset: Column) -> Column:
        return last_day(add_months("order_month", month_offset))

    def is_active_on(day: Column) -> Column:
        return days_between("last_order", day) < CHURN_DAYS

    month_offsets = list(range(1, CHURN_DAYS // _SHORTEST_MONTH_DAYS + 2))
    start = month_end(col("later") - 1)
    end = month_end(col("later"))
    is_churned = ~is_active_on(end) & ~end.eqNullSafe(col("next_order_month"))
    return (
        order_months.withColumn("later", explode(lit(month_offsets)))
        .filter(
            is_active_on(start)
            & (end <= least("next_order_month", last_day(lit(as_of))))
        )
        .groupBy("customer_segment", year_month(end).alias("year_month"))
        .agg(
            F.count("*").alias("live_at_start"),
            count_if(is_churned).alias("lost_customers"),
            (1 - safe_divide(count_if(is_churned), F.count("*"))).alias(
                "retention_rate"
            ),
            sum_money(when(is_churned, col("spent_so_far"))).alias("lost_value"),
        )
    )


def compute_cohort_activity(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute the monthly share of active buyers in each cohort, defined by first order month.

    Every month up to ``as_of`` has a row, including months in which the cohort placed no orders.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    metrics = struct(F.count("*").alias("buyers"), sum_money("spent").alias("spent"))
    cohort_periods = (
        deduplicate_dated_orders(orders.filter(col("order_date") <= as_of))
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(F.sum("order_value").alias("spent"))
        .join(customers.select("customer_id"), "customer_id")
        .withColumn("cohort", cohort_month)
        .groupBy("cohort", months_between("month", "cohort").cast("int").alias("age"))
        .agg(metrics.alias("cell"))
    )
    # The collected map stays small: a cohort has at most one entry per calendar month.
    cohorts = cohort_periods.groupBy("cohort").agg(
        map_from_entries(collect_list(struct("age", "cell"))).alias("cells")
    )
    month_offsets = sequence(
        lit(0), months_between(month_of(lit(as_of)), "cohort").cast("int")
    )
    first_period = col("cells")[0]
    period = col("cells")[col("months_since")]
    return cohorts.withColumn("months_since", explode(month_offsets)).select(
        year_month("cohort").alias("cohort_month"),
        "months_since",
        first_period.buyers.alias("cohort_size"),
        null_to_zero(period.buyers).alias("active_buyers"),
        safe_divide(null_to_zero(period.buyers), first_period.buyers).alias(
            "active_share"
        ),
        null_to_zero(period.spent).alias("revenue"),
    )


def profile_last_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize order gaps and values by churn status and position from the latest order."""

    def build_gap_columns(newest_first: WindowSpec) -> dict[str, Column]:
        return {
            "gap": days_between(lead("order_date").over(newest_first), "order_date")
        }

    ranked_orders = with_sequence_columns(
        deduplicate_dated_orders(orders),
        find_hot_keys(orders.dropna(subset="customer_id"), ["customer_id"]),
        [desc("order_date"), desc("order_id")],
        running={"last_order_date": running_max(col("order_date"))},
        nearby=build_gap_columns,
    )
    histogram = ranked_orders.groupBy(
        churned(days_between("last_order_date", as_of)).alias("churned"),
        least(POSITION_COLUMN, lit(LOOKBACK_ORDERS))
        .cast("int")
        .alias("orders_from_end"),
        "gap",
    ).agg(
        F.count("*").alias("orders"),
        F.count("order_value").alias("values"),
        F.sum("order_value").alias("spent"),
    )
    return histogram.groupBy("churned", "orders_from_end").agg(
        F.sum("orders").alias("order_count"),
        weighted_mean("gap", "orders").alias("avg_gap_days"),
        weighted_quantile("gap", "orders", 0.5).alias("median_gap_days"),
        safe_divide(F.sum("spent"), F.sum("values")).alias("avg_order_value"),
    )

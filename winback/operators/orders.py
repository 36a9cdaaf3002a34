"""Order deduplication and aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, struct

from winback.functions.numbers import (
    decimal_mean,
    null_to_zero,
    percentage,
    safe_divide,
    sum_money,
)


def deduplicate_dated_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders that have a customer and date; keep id, customer, date, value, ``columns``.

    Rows sharing an order id are exact duplicates, so comparing the selected columns is sufficient.
    """
    projected = orders.select(
        "order_id", "customer_id", "order_date", "order_value", *columns
    )
    return projected.filter(
        isnotnull("customer_id") & isnotnull("order_date")
    ).distinct()


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Compute each customer's distinct order count, total spend and last order date."""
    return (
        orders.filter(col("customer_id").isNotNull())
        .select("order_id", "customer_id", "order_date", "order_value")
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            sum_money("order_value").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_dated_order_totals(orders: DataFrame) -> DataFrame:
    """Apply ``compute_order_totals`` to orders with a non-null date."""
    return compute_order_totals(orders.filter(col("order_date").isNotNull()))


def increment_order_totals(totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Return updated totals for customers in ``increments``, whose orders are not yet in ``totals``."""
    previous_totals = totals.select("customer_id", struct("*").alias("earlier"))
    return increments.join(previous_totals, "customer_id", "left").select(
        "customer_id",
        (col("order_count") + null_to_zero("earlier.order_count")).alias("order_count"),
        (col("total_spent") + null_to_zero("earlier.total_spent")).alias("total_spent"),
        greatest("last_order_date", "earlier.last_order_date").alias("last_order_date"),
    )


def compute_summary_metrics(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return one row of counts, mean order value, return rate and payment methods per customer."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    payment_methods = orders.select("customer_id", "payment_method").distinct()
    matched_methods = payment_methods.join(
        customers.select("customer_id"), "customer_id"
    )
    distinct_orders = orders.select(
        "order_id", "order_value", "order_status"
    ).distinct()
    order_metrics = distinct_orders.agg(
        count("*").alias("order_count"),
        decimal_mean("order_value").alias("average_order_value"),
        count_if(col("order_status") == "delivered").alias("delivered_orders"),
    )
    counts = {
        "customer_count": count_rows(customers),
        "return_count": count_rows(returns.select("return_id").distinct()),
        "method_count": count_rows(matched_methods),
    }
    return order_metrics.withColumns(counts).select(
        "customer_count",
        "order_count",
        "return_count",
        "average_order_value",
        "delivered_orders",
        null_to_zero(percentage("return_count", "delivered_orders")).alias(
            "return_rate"
        ),
        safe_divide("method_count", "customer_count").alias(
            "payment_methods_per_customer"
        ),
    )

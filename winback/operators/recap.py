"""Revenue summaries: monthly sales and campaign ROI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lag,
    lit,
    struct,
    when,
)

from winback.defaults import CHURN_DAYS
from winback.functions.dates import day_of, days_between, month_of, year_month
from winback.functions.numbers import (
    MONEY_TYPE,
    to_flag,
    null_to_zero,
    safe_divide,
    sum_money,
)
from winback.operators.engagement import CONVERSION_DAYS
from winback.operators.gaps import VALID_ORDER_STATUSES
from winback.operators.joins import union_all

# Minimum target ROI for a campaign, where ROI is (revenue - cost) / cost.
ROI_TARGET = 3

_COUNT_COLUMNS = ("order_count", "buyers", "new_buyers", "won_back_buyers")
_AMOUNT_COLUMNS = ("gross_revenue", "discounts", "refunds")


def summarize_monthly_sales(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate orders, buyers and revenue net of discounts and refunds by month and segment.

    A buyer counts as new in the month of their first order, and as won back when they order after
    a gap of more than ``CHURN_DAYS``. Refunds count in the month of the return. Pre-aggregating by
    customer and day bounds the order rows per customer in the window and final join, limiting skew.
    """
    valid_orders = _get_valid_orders(orders)
    daily_sales = valid_orders.groupBy("customer_id", "order_date").agg(
        count("*").alias("order_count"),
        F.sum("order_value").alias("gross_revenue"),
        F.sum("discount_applied").alias("discounts"),
    )
    prev_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    month = month_of("order_date")
    is_buyer = col("customer_id").isNotNull()
    flagged_sales = daily_sales.withColumns(
        {
            "month": month,
            "buyers": to_flag(is_buyer & (prev_date.isNull() | (prev_date < month))),
            "new_buyers": to_flag(is_buyer & prev_date.isNull()),
            "won_back_buyers": to_flag(
                is_buyer & (days_between(prev_date, "order_date") > CHURN_DAYS)
            ),
        }
    )
    refunds = (
        returns.select("return_id", "order_id", "return_date", "refund_amount")
        .dropna()
        .distinct()
        .groupBy("order_id", month_of("return_date").alias("month"))
        .agg(F.sum("refund_amount").alias("refunds"))
        .join(valid_orders.select("order_id", "customer_id"), "order_id")
    )
    segment = coalesce("customer_segment", lit("unknown")).alias("customer_segment")
    net_revenue = col("gross_revenue") - col("discounts") - col("refunds")
    return (
        union_all([flagged_sales, refunds])
        .join(customers, "customer_id", "left")
        .groupBy(year_month("month").alias("year_month"), segment)
        .agg(
            *(null_to_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            *(sum_money(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .withColumn("net_revenue", net_revenue.cast(MONEY_TYPE))
    )


def compute_campaign_roi(
    emails: DataFrame,
    costs: DataFrame,
    orders: DataFrame,
    attribution_days: int = CONVERSION_DAYS,
) -> DataFrame:
    """Compute emails sent, cost, attributed sales and ROI per campaign.

    Uses last-click attribution: an order is attributed to the email its customer last clicked on
    the order date or in the preceding ``attribution_days``. The last click is resolved per customer
    and day first, so the join to daily sales is one-to-one.
    """
    join_keys = ["customer_id", "order_date"]
    click = struct("clicked_date", "campaign_record_id", "campaign_id")
    last_clicks = (
        emails.filter(col("clicked_date").isNotNull())
        .groupBy("customer_id", day_of("clicked_date").alias("day"))
        .agg(F.max(click).alias("click"))
        .withColumn("days_later", explode(lit(list(range(attribution_days + 1)))))
        .groupBy("customer_id", date_add("day", "days_later").alias("order_date"))
        .agg(F.max("click")["campaign_id"].alias("campaign_id"))
    )
    net_amount = null_to_zero("order_value") - null_to_zero("discount_applied")
    daily_sales = (
        _get_valid_orders(orders)
        .groupBy(*join_keys)
        .agg(count("*").alias("sales"), F.sum(net_amount).alias("paid"))
    )
    attributed_sales = (
        daily_sales.join(last_clicks, join_keys)
        .groupBy("campaign_id", "customer_id")
        .agg(F.sum("sales").alias("credited_orders"), F.sum("paid").alias("revenue"))
    )
    sent_emails = emails.select("campaign_id", "campaign_record_id").distinct()
    distinct_costs = costs.select("campaign_id", "cost_id", "amount").distinct()
    cost = col("cost")
    net_return = col("revenue") - col("cost")
    return (
        union_all([sent_emails, distinct_costs, attributed_sales])
        .groupBy("campaign_id")
        .agg(
            count("campaign_record_id").alias("sent"),
            sum_money("amount").alias("cost"),
            null_to_zero(F.sum("credited_orders")).alias("credited_orders"),
            count("customer_id").alias("buyers"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("roi", when(cost > 0, safe_divide(net_return * 100, cost * 100)))
        .withColumn("meets_target", when(cost > 0, net_return >= ROI_TARGET * cost))
    )


def _get_valid_orders(orders: DataFrame) -> DataFrame:
    """Return deduplicated shipped, delivered or processing orders with a non-null order date."""
    is_valid = (
        col("order_status").isin(*VALID_ORDER_STATUSES) & col("order_date").isNotNull()
    )
    columns = (
        "order_id",
        "customer_id",
        "order_date",
        "order_value",
        "discount_applied",
    )
    return orders.filter(is_valid).select(*columns).distinct()

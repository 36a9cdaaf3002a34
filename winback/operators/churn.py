"""Customer-level churn features and labels."""

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    when,
)

from winback.defaults import CHURN_DAYS, HIGH_VALUE_QUANTILE
from winback.functions.dates import days_between
from winback.functions.numbers import (
    MONEY_TYPE,
    decimal_mean,
    to_flag,
    null_to_zero,
    safe_divide,
    sum_money,
)
from winback.functions.risk import at_risk_flag, churned
from winback.functions.statistics import weighted_count
from winback.operators.accounts import compute_hazard_scores
from winback.operators.orders import (
    compute_dated_order_totals,
    deduplicate_dated_orders,
)
from winback.operators.quantiles import exact_quantiles
from winback.sources.scratch import materialize

# Inclusive upper bounds on the tenure of a new customer and the age of a recent order.
NEW_CUSTOMER_DAYS = 90
RECENT_ORDER_DAYS = 89

# Columns of the cleaned extract required to compute the labels and features.
LABEL_INPUTS = ("customer_id", "order_date", "order_value")
FEATURE_INPUTS = (
    *LABEL_INPUTS,
    "registration_date",
    "acquisition_channel",
    "account_status",
    "category",
    "discount_percentage",
)

# Features are computed as of the cutoff. Outcomes use later data and must never be model inputs.
SNAPSHOT_FEATURES = (
    "recency_days",
    "order_count",
    "orders_last_90_days",
    "total_revenue",
    "avg_order_value",
    "promotion_orders",
    "tenure_days",
)
OUTCOME_COLUMNS = ("churned", "later_revenue", "next_order_date")


def is_high_value(customers: DataFrame, revenue_col: str) -> Column:
    """Return whether ``revenue_col`` exceeds its ``HIGH_VALUE_QUANTILE`` across ``customers``."""
    [threshold] = exact_quantiles(customers, revenue_col, [HIGH_VALUE_QUANTILE])
    return col(revenue_col) > threshold


def get_analysis_date(customers: DataFrame) -> date | None:
    """Return the latest ``last_order_date``, used as the reference date for recency."""
    return customers.agg(F.max("last_order_date")).collect()[0][0]


def extract_features(cleaned: DataFrame) -> DataFrame:
    """Compute recency, frequency, spend and risk flags per customer in ``CleaningResult.rows``.

    Aggregates cover every extract row, so orders are weighted by their number of lines and prices.
    """
    row_weight = col("variants")
    profile_cols = (
        "customer_id",
        "registration_date",
        "acquisition_channel",
        "account_status",
    )
    customers = materialize(
        cleaned.groupBy(*profile_cols).agg(
            F.max("order_date").alias("last_order_date"),
            sum_money(col("order_value") * row_weight).alias("total_revenue"),
            decimal_mean("order_value", weight=row_weight).alias("avg_order_value"),
            weighted_count("order_date", "variants").alias("order_frequency"),
            count_distinct("category").alias("product_diversity"),
            decimal_mean("discount_percentage", places=4, weight=row_weight).alias(
                "discount"
            ),
        )
    )
    analysis_date = get_analysis_date(customers)
    recency = days_between("last_order_date", analysis_date)
    tenure = days_between("registration_date", analysis_date)
    return customers.select(
        "customer_id",
        "acquisition_channel",
        "account_status",
        recency.alias("days_since_last_order"),
        tenure.alias("customer_tenure_days"),
        "total_revenue",
        "avg_order_value",
        "order_frequency",
        "product_diversity",
        to_flag(is_high_value(customers, "total_revenue")).alias("high_value_customer"),
        to_flag(tenure <= NEW_CUSTOMER_DAYS).alias("recent_customer"),
        at_risk_flag(recency).alias("at_risk_recency"),
        to_flag(col("order_frequency") < 1).alias("low_frequency"),
        to_flag(col("discount").isNotNull()).alias("uses_promotions"),
        null_to_zero("discount").alias("avg_discount"),
    )


def extract_labels(cleaned: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Compute customer churn labels and the overall churn rate as of the extract's latest order."""
    customers = materialize(
        cleaned.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    )
    recency = days_between("last_order_date", get_analysis_date(customers))
    labels = with_churn_label(
        customers.withColumn("days_since_last_order", recency), churn_days
    )
    return labels.withColumn("churn_rate", labels.agg(avg("churned")).scalar())


def with_churn_label(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add the ``churned`` label, derived from ``days_since_last_order``."""
    return customers.withColumn(
        "churned", churned(col("days_since_last_order"), churn_days)
    )


def expand_by_cutoff(
    df: DataFrame,
    cutoffs: Sequence[date],
    cutoff_filter: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Explode each row into one row per ``cutoff_date`` that passes ``cutoff_filter``, if given."""
    dates = lit(list(cutoffs))
    return df.withColumn(
        "cutoff_date",
        explode(F.filter(dates, cutoff_filter) if cutoff_filter else dates),
    )


def period_index(
    date_col: Column | str, cutoffs: Sequence[date], *offset_days: int
) -> Column:
    """Return the index of a date bucket aligned to every cutoff and its ``offset_days`` boundaries.

    This allows rows to be pre-aggregated per period before they are exploded by cutoff.
    """
    last_cutoff = max(cutoffs)
    period_days = math.gcd(
        *offset_days, *((last_cutoff - cutoff).days for cutoff in cutoffs)
    )
    return floor(days_between(date_col, last_cutoff) / period_days)


def build_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    cutoffs: Sequence[date],
    churn_days: int = CHURN_DAYS,
    delay_days: int = 0,
) -> DataFrame:
    """Build one training row per ``cutoff_date`` and known customer with an order by that date.

    To prevent leakage, features use only orders up to the cutoff, and ``OUTCOME_COLUMNS`` use only
    the ``churn_days`` window starting ``delay_days`` after it. All cutoffs share one scan of orders.
    """
    horizon = delay_days + churn_days
    orders_in_range = orders.filter(
        col("order_date") <= max(cutoffs) + timedelta(days=horizon)
    )
    period = period_index(
        "order_date", cutoffs, RECENT_ORDER_DAYS + 1, delay_days, horizon
    )
    period_totals = (
        deduplicate_dated_orders(orders_in_range, "promotion_id")
        .groupBy("customer_id", period)
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").alias("orders"),
            count("order_value").alias("valued"),
            count("promotion_id").alias("promoted"),
            F.sum("order_value").alias("revenue"),
        )
    )
    age = days_between("last_date", "cutoff_date")
    in_history = age >= 0
    in_label_window = age.between(-horizon, -delay_days - 1)

    def sum_if(name: str, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col(name))))

    snapshots = (
        expand_by_cutoff(period_totals, cutoffs)
        .filter(in_history | in_label_window)
        .groupBy("cutoff_date", "customer_id")
        .agg(
            F.min(when(in_history, age)).alias("recency_days"),
            sum_if("orders", in_history).alias("order_count"),
            sum_if("orders", age.between(0, RECENT_ORDER_DAYS)).alias(
                "orders_last_90_days"
            ),
            sum_if("revenue", in_history).cast(MONEY_TYPE).alias("total_revenue"),
            safe_divide(
                sum_if("revenue", in_history) * 100, sum_if("valued", in_history) * 100
            ).alias("mean"),
            sum_if("promoted", in_history).alias("promotion_orders"),
            to_flag(sum_if("orders", in_label_window) == 0).alias("churned"),
            sum_if("revenue", in_label_window).cast(MONEY_TYPE).alias("later_revenue"),
            F.min(when(in_label_window, col("first_date"))).alias("next_order_date"),
        )
        .filter(col("order_count") > 0)
        .withColumnRenamed("mean", "avg_order_value")
    )
    return (
        snapshots.join(customers, "customer_id")
        .withColumn("tenure_days", days_between("registration_date", "cutoff_date"))
        .select(
            "cutoff_date",
            "customer_id",
            "customer_segment",
            *SNAPSHOT_FEATURES,
            *OUTCOME_COLUMNS
        )
    )


def build_scored_outcomes(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return buyers that have a hazard score, with their ``total_spent`` and churn label."""
    scores = compute_hazard_scores(customers, as_of).filter(
        col("hazard_score").isNotNull()
    )
    churn_label = churned(days_between("last_order_date", as_of))
    buyers = compute_dated_order_totals(orders).join(scores, "customer_id")
    return buyers.select(
        "customer_id", "hazard_score", "total_spent", churn_label.alias("churned")
    )

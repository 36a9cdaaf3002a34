"""Measure how far in advance historical churn scores flagged customers who later churned."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    lead,
    when,
)

from winback.defaults import CHURN_DAYS
from winback.functions.dates import days_between
from winback.functions.risk import at_risk_flag, predicted_churn_flag


def find_churn_events(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per churn event on or before ``as_of``, for known customers only.

    A customer churns ``CHURN_DAYS`` after an order if they place no further order in that window.
    """
    order_dates = orders.select(
        "customer_id", col("order_date").alias("last_order_date")
    ).dropna()
    customer_window = Window.partitionBy("customer_id").orderBy("last_order_date")
    return (
        order_dates.distinct()
        .withColumn("next_order_date", lead("last_order_date").over(customer_window))
        .withColumn("churn_date", date_add("last_order_date", CHURN_DAYS))
        .filter("next_order_date IS NULL OR next_order_date > churn_date")
        .filter(col("churn_date") <= as_of)
        .join(customers, "customer_id")
        .select("customer_id", "customer_segment", "last_order_date", "churn_date")
    )


def compute_lead_times(
    churn_events: DataFrame, scores: DataFrame, scoring_start: date
) -> DataFrame:
    """Add the first warning date and lead times to each event from ``find_churn_events``.

    ``scores`` holds periodic snapshots, with a ``churn_probability`` from ``scoring_start`` onward.
    Only inactivity periods starting on or after that date are fully observed and ``scorable``;
    ``detected`` is null for the rest. ``lead_days`` runs from the first flag to the churn date and
    is null if never flagged. ``rule_lead_days`` is the same metric for the rule-based at-risk flag.
    """

    def first_flagged_date(flag: Column) -> Column:
        return F.min(when(flag == 1, col("cutoff_date")))

    recency = col("recency_days")
    last_order_date = date_sub("cutoff_date", recency.cast("int")).alias(
        "last_order_date"
    )
    first_warnings = (
        scores.filter(recency < CHURN_DAYS)
        .groupBy("customer_id", last_order_date)
        .agg(
            first_flagged_date(predicted_churn_flag(col("churn_probability"))).alias(
                "by_model"
            ),
            first_flagged_date(at_risk_flag(recency)).alias("by_rule"),
        )
    )
    is_scorable = col("last_order_date") >= scoring_start
    flagged_on = when(is_scorable, col("by_model"))
    return churn_events.join(
        first_warnings, ["customer_id", "last_order_date"], "left"
    ).select(
        *churn_events.columns,
        is_scorable.alias("scorable"),
        when(is_scorable, flagged_on.isNotNull()).alias("detected"),
        flagged_on.alias("first_flagged_on"),
        days_between(flagged_on, "churn_date").alias("lead_days"),
        days_between("by_rule", "churn_date").alias("rule_lead_days"),
    )


def summarize_lead_times(lead_times: DataFrame) -> DataFrame:
    """Compute the detection rate over scorable churn events and mean lead times per segment."""
    return lead_times.groupBy("customer_segment").agg(
        count("*").alias("churns"),
        count_if("scorable").alias("scorable"),
        avg(col("detected").cast("int")).alias("detection_rate"),
        avg("lead_days").alias("mean_lead_days"),
        avg("rule_lead_days").alias("mean_rule_lead_days"),
    )

"""Browsing and email engagement metrics by customer, campaign and month."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_sub,
    exists,
    explode,
    expr,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_sum,
    when,
)

from winback.functions.dates import (
    day_of,
    days_between,
    start_of_next_day,
    month_of,
    year_month,
)
from winback.functions.numbers import null_to_zero, safe_divide
from winback.operators.churn import expand_by_cutoff, period_index
from winback.operators.joins import count_by_key, salted_join
from winback.operators.skew import find_hot_keys

# Length of both the recent lookback period and the prior period it is compared with.
PERIOD_DAYS = 90

# Attribution window: an email converts if its recipient orders within this many days.
CONVERSION_DAYS = 7

# Theta sketches keep 2 ** HLL_LG_CONFIG_K hashes: exact up to that cardinality, ~0.8% error above it.
HLL_LG_CONFIG_K = 14
TRAILING_MONTHS = 3

ENGAGEMENT_COUNTS = (
    "sessions_90d",
    "session_minutes_90d",
    "views_90d",
    "views_prior_90d",
    "products_viewed_90d",
    "emails_90d",
    "opens_90d",
    "clicks_90d",
)
LIFETIME_COUNTS = ("session_count", "view_count", "open_count", "click_count")

_SNAPSHOT_KEY = ["cutoff_date", "customer_id"]


def with_engagement(
    snapshots: DataFrame,
    sessions: DataFrame,
    views: DataFrame,
    emails: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Add engagement features to each customer snapshot, as of the end of its ``cutoff_date``."""
    features = snapshots
    for channel in (
        _visits(sessions, cutoffs),
        _aggregate_views(views, cutoffs),
        _aggregate_emails(emails, cutoffs),
    ):
        features = features.join(channel, _SNAPSHOT_KEY, "left")
    return features.select(
        *snapshots.columns,
        *(null_to_zero(name).alias(name) for name in ENGAGEMENT_COUNTS),
        "days_since_last_session",
        coalesce("unsubscribed", lit(False)).alias("unsubscribed"),
    )


def with_lifetime_counts(
    customers: DataFrame,
    sessions: DataFrame,
    views: DataFrame,
    emails: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Add each customer's distinct session, view, email open and click counts through ``cutoff``."""

    def select_distinct_events(
        df: DataFrame, time_col: str, *key_cols: str
    ) -> DataFrame:
        return (
            df.filter(col(time_col) < start_of_next_day(cutoff))
            .select(*key_cols)
            .distinct()
        )

    counts = count_by_key(
        "customer_id",
        session_count=select_distinct_events(
            sessions, "session_start", *sessions.columns
        ),
        view_count=select_distinct_events(
            views, "view_timestamp", "view_id", "customer_id"
        ),
        open_count=select_distinct_events(
            emails, "opened_date", "campaign_record_id", "customer_id"
        ),
        click_count=select_distinct_events(
            emails, "clicked_date", "campaign_record_id", "customer_id"
        ),
    )
    return customers.join(counts, "customer_id", "left").fillna(
        0, list(LIFETIME_COUNTS)
    )


def compute_campaign_funnel(
    emails: DataFrame, orders: DataFrame, conversion_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute sends, opens, clicks, unsubscribes, conversions and funnel rates per campaign.

    To avoid join fan-out, each email joins to at most one row: the set of its customer's order dates
    in the send month and the conversion window after it. That set holds at most a few dozen dates.
    """
    event_cols = {
        event: f"{event}_date" for event in ("opened", "clicked", "unsubscribed")
    }
    sends = emails.select(
        "campaign_record_id",
        "campaign_id",
        "campaign_type",
        "customer_id",
        "sent_date",
        month_of("sent_date").alias("month"),
        *(
            col(time_col).isNotNull().alias(event)
            for event, time_col in event_cols.items()
        ),
    )
    attribution_months = sequence(
        month_of(date_sub("order_date", conversion_days)),
        month_of("order_date"),
        expr("INTERVAL 1 MONTH"),
    )
    order_days = (
        orders.select(
            "customer_id", "order_date", explode(attribution_months).alias("month")
        )
        .groupBy("customer_id", "month")
        .agg(collect_set("order_date").alias("order_days"))
    )
    is_converted = exists(
        "order_days",
        lambda day: days_between("sent_date", day).between(0, conversion_days),
    )
    hot_keys = find_hot_keys(sends, ["customer_id", "month"])
    counts = (
        salted_join(
            sends.distinct(),
            order_days,
            hot_keys,
            by=["campaign_record_id"],
            how="left",
        )
        .groupBy("campaign_id", "campaign_type")
        .agg(
            F.count("*").alias("sent"),
            *(count_if(event).alias(event) for event in event_cols),
            count_if(is_converted).alias("converted"),
        )
    )
    rates = {
        "open_rate": "opened",
        "click_rate": "clicked",
        "conversion_rate": "converted",
    }
    return counts.withColumns(
        {rate: safe_divide(count, "sent") for rate, count in rates.items()}
    )


def estimate_monthly_audience(views: DataFrame) -> DataFrame:
    """Estimate distinct customers and products per month, plus trailing three-month customers.

    Views are scanned once, and the trailing count is a union of monthly sketches. Theta sketches
    depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    monthly_sketches = views.groupBy(month_of("view_timestamp").alias("month")).agg(
        F.count("*").alias("rows"),
        theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        theta_sketch_agg("product_id", HLL_LG_CONFIG_K).alias("products"),
    )

    def current_month_value(metric: Column) -> Column:
        return F.max(when(col("months_back") == 0, metric))

    trailing_customers = theta_sketch_estimate(
        theta_union_agg("customers", HLL_LG_CONFIG_K)
    )
    return (
        monthly_sketches.withColumn(
            "months_back", explode(lit(list(range(TRAILING_MONTHS))))
        )
        .groupBy(year_month(add_months("month", "months_back")).alias("year_month"))
        .agg(
            current_month_value(col("rows")).alias("view_rows"),
            current_month_value(theta_sketch_estimate("customers")).alias(
                "active_customers"
            ),
            current_month_value(theta_sketch_estimate("products")).alias(
                "viewed_products"
            ),
            trailing_customers.alias("active_customers_3m"),
        )
        .filter(col("view_rows").isNotNull())
    )


def _days_before_cutoff(time_col: str) -> Column:
    return days_between(day_of(time_col), "cutoff_date")


def _visits(sessions: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    start = col("session_start")
    age = _days_before_cutoff("last_start")
    # Older sessions only contribute to the latest start time, so they need no deduplication.
    period_start = start_of_next_day(min(cutoffs) - timedelta(days=PERIOD_DAYS))
    deduplicated = sessions.filter(
        (start >= period_start) & (start < start_of_next_day(max(cutoffs)))
    ).distinct()
    period_totals = (
        deduplicated.unionByName(sessions.filter(start < period_start))
        .groupBy("customer_id", period_index(day_of(start), cutoffs, PERIOD_DAYS))
        .agg(
            F.max(start).alias("last_start"),
            F.count("*").alias("visits"),
            try_sum("session_duration_minutes").alias("minutes"),
        )
    )
    is_recent = age < PERIOD_DAYS
    return (
        expand_by_cutoff(period_totals, cutoffs)
        .filter(age >= 0)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            F.sum(when(is_recent, col("visits"))).alias("sessions_90d"),
            F.sum(when(is_recent, col("minutes"))).alias("session_minutes_90d"),
            F.min(age).alias("days_since_last_session"),
        )
    )


def _aggregate_views(views: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    viewed_at = col("view_timestamp")
    age = _days_before_cutoff("view_timestamp")
    prior_start = start_of_next_day(min(cutoffs) - timedelta(days=2 * PERIOD_DAYS))
    views_in_range = views.filter(
        (viewed_at >= prior_start) & (viewed_at < start_of_next_day(max(cutoffs)))
    )
    deduplicated = views_in_range.select(
        "view_id", "customer_id", "product_id", viewed_at
    ).distinct()
    is_recent = age < PERIOD_DAYS

    def is_in_lookback(cutoff: Column) -> Column:
        return days_between(day_of(viewed_at), cutoff).between(0, 2 * PERIOD_DAYS - 1)

    return (
        expand_by_cutoff(deduplicated, cutoffs, is_in_lookback)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            count_if(is_recent).alias("views_90d"),
            count_if(~is_recent).alias("views_prior_90d"),
            count_distinct(when(is_recent, col("product_id"))).alias(
                "products_viewed_90d"
            ),
        )
    )


def _aggregate_emails(emails: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    period_start = min(cutoffs) - timedelta(days=PERIOD_DAYS - 1)
    relevant_emails = emails.filter(
        col("sent_date").between(period_start, max(cutoffs))
        | col("unsubscribed_date").isNotNull()
    ).drop("campaign_id", "campaign_type", "promotion_id")
    is_recent = _days_before_cutoff("sent_date").between(0, PERIOD_DAYS - 1)

    def is_recent_or_unsubscribed(cutoff: Column) -> Column:
        sent_in_period = days_between("sent_date", cutoff).between(0, PERIOD_DAYS - 1)
        return sent_in_period | (day_of("unsubscribed_date") <= cutoff)

    return (
        expand_by_cutoff(relevant_emails.distinct(), cutoffs, is_recent_or_unsubscribed)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            count_if(is_recent).alias("emails_90d"),
            count_if(is_recent & (_days_before_cutoff("opened_date") >= 0)).alias(
                "opens_90d"
            ),
            count_if(is_recent & (_days_before_cutoff("clicked_date") >= 0)).alias(
                "clicks_90d"
            ),
            bool_or(_days_before_cutoff("unsubscribed_date") >= 0).alias(
                "unsubscribed"
            ),
        )
    )

"""Join promotions to orders and emails to check eligibility, usage and discounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from winback.functions.numbers import null_to_zero
from winback.functions.shapes import case_when
from winback.operators.joins import RangeBins, interval_join

DAY_BINS = RangeBins(width=1, count=2048)


def join_active_promotions(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Join each order to the promotions active on its date; ``applied`` flags the one it used."""
    distinct_orders = orders.select(
        "order_id", "order_date", col("promotion_id").alias("used")
    ).distinct()
    return interval_join(
        distinct_orders,
        promotions.select(
            "promotion_id", "discount_percentage", "start_date", "end_date"
        ),
        at=unix_date("order_date"),
        start=unix_date("start_date"),
        end=unix_date("end_date"),
        slots=DAY_BINS,
    ).select(
        "order_id",
        "promotion_id",
        "order_date",
        "discount_percentage",
        col("used").eqNullSafe(col("promotion_id")).alias("applied"),
    )


def compute_expected_discounts(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compare each order's expected discount (0 without a promotion) with the recorded discount."""
    distinct_orders = orders.select(
        "order_id", "promotion_id", "order_value", "discount_applied"
    ).distinct()
    rates = promotions.select("promotion_id", "discount_percentage")
    expected = null_to_zero(col("order_value") * col("discount_percentage")).cast(
        "decimal(12,2)"
    )
    recorded = null_to_zero("discount_applied")
    return distinct_orders.join(rates, "promotion_id", "left").select(
        "order_id",
        "promotion_id",
        expected.alias("expected_discount"),
        recorded.alias("discount_applied"),
        (recorded - expected).cast("decimal(12,2)").alias("difference"),
    )


def find_emails_outside_promotion(
    emails: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return emails whose promotion was unknown, not yet started or expired on the send date."""
    email_columns = [
        "campaign_record_id",
        "campaign_id",
        "customer_id",
        "sent_date",
        "promotion_id",
    ]
    reason = case_when(
        [
            (col("start_date").isNull(), "unknown_promotion"),
            (col("sent_date") < col("start_date"), "not_started"),
            (col("sent_date") > col("end_date"), "ended"),
        ]
    )
    promotional_emails = (
        emails.filter(col("promotion_id").isNotNull()).select(*email_columns).distinct()
    )
    joined = promotional_emails.join(promotions, "promotion_id", "left")
    return joined.filter(reason.isNotNull()).select(
        *email_columns, reason.alias("reason")
    )

"""Product catalog analysis: views, view-to-purchase conversion and recommendation candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from winback.functions.dates import day_of, days_between
from winback.functions.shapes import explode_records
from winback.operators.joins import salted_join
from winback.operators.skew import find_hot_keys
from winback.sources.scratch import materialize

# Eligible price tiers by customer segment. Unlisted segments fall back to OTHER_SEGMENTS.
OTHER_SEGMENTS = "other"
PRICE_TIERS_BY_SEGMENT = {
    "high_value": ("premium", "luxury"),
    "mid_value": ("mid_range", "premium"),
    OTHER_SEGMENTS: ("budget", "mid_range"),
}


def find_unviewed_products(products: DataFrame, views: DataFrame) -> DataFrame:
    """Return the products that have never been viewed."""
    unviewed = products.join(
        views.select("product_id").distinct(), "product_id", "left_anti"
    )
    return unviewed.select(
        "product_id", "category", "brand", "price_tier", "base_price", "created_date"
    )


def find_lines_with_prior_view(
    orders: DataFrame, order_items: DataFrame, views: DataFrame
) -> DataFrame:
    """Return order lines where the customer viewed the product on or before the order date.

    Views are aggregated to the earliest per customer and product to prevent join fan-out.
    """
    join_keys = ["customer_id", "product_id"]
    line_keys = ["order_id", "order_item_id"]
    order_headers = (
        orders.select("order_id", "customer_id", "order_date").dropna().distinct()
    )
    order_lines = order_items.select(*line_keys, "product_id").distinct()
    hot_order_keys = find_hot_keys(order_items, ["order_id"])
    purchases = materialize(
        salted_join(order_lines, order_headers, hot_order_keys, by=line_keys)
    )
    first_views = views.groupBy(*join_keys).agg(
        F.min("view_timestamp").alias("first_viewed_at")
    )
    return (
        salted_join(
            purchases, first_views, find_hot_keys(purchases, join_keys), by=line_keys
        )
        .select(*line_keys, *join_keys, "order_date", "first_viewed_at")
        .withColumn(
            "days_to_order", days_between(day_of("first_viewed_at"), "order_date")
        )
        .filter(col("days_to_order") >= 0)
    )


def get_candidate_products(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return candidate products for each customer segment, based on ``PRICE_TIERS_BY_SEGMENT``.

    Segments with no products in their price tiers fall back to all products.
    """
    tier_filters = {
        key: col("price_tier").isin(*tiers)
        for key, tiers in PRICE_TIERS_BY_SEGMENT.items()
    }
    [product_counts] = products.agg(
        *(count_if(tier_filters[key]).alias(key) for key in tier_filters)
    ).collect()
    candidates = products.select(
        "product_id",
        "price_tier",
        explode_records(
            {"taste": key, "suits": condition, "fallback": product_counts[key] == 0}
            for key, condition in tier_filters.items()
        ),
    ).filter(col("suits") | col("fallback"))

    segment = col("customer_segment")
    segment_key = when(segment.isin(*PRICE_TIERS_BY_SEGMENT), segment).otherwise(
        OTHER_SEGMENTS
    )
    # Materialize the segments so Spark knows their size and can broadcast them if small enough.
    segments = materialize(
        customers.select(segment).distinct().withColumn("taste", segment_key)
    )
    return candidates.join(segments, "taste").select(
        segment, "product_id", "price_tier", "fallback"
    )

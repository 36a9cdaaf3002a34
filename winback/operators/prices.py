"""Price histories: point-in-time price lookups and price elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    desc,
    lead,
    lit,
    log,
    regr_slope,
    row_number,
    unix_date,
    when,
)

from winback.functions.numbers import to_cents, safe_divide
from winback.operators.joins import (
    SALT_COLUMN,
    RangeBins,
    interval_join,
    salt_hot_keys,
    salted_join,
)
from winback.operators.skew import HotKeys, find_hot_keys
from winback.sources.schemas import ORDER_ITEMS

# Price histories this long are binned by date to avoid comparing every price with every sale.
LONG_HISTORY_THRESHOLD = 200
BIN_WIDTH_DAYS = 16
BIN_COUNT = 256


def close_price_intervals(pricing: DataFrame) -> DataFrame:
    """Keep one price per product and day, and end-date it the day before the next price starts.

    The latest price is open-ended. Same-day entries are deduplicated to the highest ``pricing_id``.
    Source end dates are only planned dates and are ignored. Spark selects each day's top row before
    the shuffle, which leaves a product with at most one row per calendar day.
    """
    dedup_window = Window.partitionBy("product_id", "effective_date").orderBy(
        desc("pricing_id")
    )
    history_window = Window.partitionBy("product_id").orderBy("effective_date")
    return (
        pricing.withColumn("entry", row_number().over(dedup_window))
        .filter(col("entry") == 1)
        .select(
            "product_id", "effective_date", "pricing_id", "price", "pricing_strategy"
        )
        .withColumn(
            "end_date", date_sub(lead("effective_date").over(history_window), 1)
        )
    )


def attach_price_in_effect(
    order_lines: DataFrame, pricing: DataFrame, hot_products: HotKeys
) -> DataFrame:
    """Left join each order line to the price in effect for its ``product_id`` and ``order_date``.

    Adds ``effective_date``, ``price``, ``pricing_strategy`` and ``price_end_date``.
    """
    price_history = close_price_intervals(pricing).withColumnRenamed(
        "end_date", "price_end_date"
    )
    order_lines, intervals, join_keys = salt_hot_keys(
        order_lines, price_history.drop("pricing_id"), hot_products, by=ORDER_ITEMS.key
    )
    has_long_history = find_hot_keys(
        pricing, ["product_id"], LONG_HISTORY_THRESHOLD
    ).matches
    return interval_join(
        order_lines,
        intervals,
        on=join_keys,
        at=unix_date("order_date"),
        start=unix_date("effective_date"),
        end=unix_date("price_end_date"),
        slots=RangeBins(
            BIN_WIDTH_DAYS,
            BIN_COUNT,
            lit(False) if has_long_history is None else has_long_history,
        ),
        how="left",
    ).drop(SALT_COLUMN)


def compute_elasticity_by_category(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Estimate each category's elasticity by regressing ln(quantity) on ln(price / base price).

    The slope is null if the price ratio is constant across order lines. The ratio uses integer
    cents, so equal ratios give identical doubles and rounding error is not mistaken for variance.
    """
    dated_orders = orders.filter(col("order_date").isNotNull()).select(
        "order_id", "order_date"
    )
    order_lines = order_items.filter(col("quantity") > 0).select(
        "order_id", "order_item_id", "product_id", "quantity"
    )
    valid_products = products.filter(
        col("category").isNotNull() & (col("base_price") > 0)
    )
    hot_products = find_hot_keys(order_lines, ["product_id"])
    hot_orders = find_hot_keys(order_lines, ["order_id"])
    sales = salted_join(
        order_lines.distinct(), valid_products, hot_products, by=ORDER_ITEMS.key
    )
    sales = salted_join(sales, dated_orders.distinct(), hot_orders, by=ORDER_ITEMS.key)
    price_ratio = safe_divide(to_cents("price"), to_cents("base_price"))
    slope = regr_slope(log("quantity"), log(price_ratio))
    return (
        attach_price_in_effect(sales, pricing, hot_products)
        .filter(col("price") > 0)
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            when(F.min(price_ratio) < F.max(price_ratio), slope).alias("elasticity"),
            avg(price_ratio).alias("avg_price_ratio"),
        )
    )

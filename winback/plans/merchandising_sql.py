"""DuckDB SQL queries for product, pricing and promotion analysis."""

from winback.plans.incremental_sql import PRICE_HISTORY
from winback.plans.shared_sql import DATED_ORDERS, DISTINCT_ORDERS

ORDER_ITEMS_WITH_PRIOR_VIEWS = """
    SELECT order_id, order_item_id, customer_id, product_id, order_date,
           min(view_timestamp) AS first_viewed_at,
           order_date - min(view_timestamp)::DATE AS days_to_order
    FROM order_items JOIN customer_orders USING (order_id)
    JOIN product_views USING (customer_id, product_id)
    WHERE view_timestamp::DATE <= order_date
    GROUP BY order_id, order_item_id, customer_id, product_id, order_date
"""

CANDIDATE_PRODUCTS = """
    SELECT customer_segment, product_id, price_tier,
           NOT bool_or(suits) OVER (PARTITION BY customer_segment) AS fallback
    FROM (
        SELECT *, CASE customer_segment
                      WHEN 'high_value' THEN price_tier IN ('premium', 'luxury')
                      WHEN 'mid_value' THEN price_tier IN ('mid_range', 'premium')
                      ELSE price_tier IN ('budget', 'mid_range') END AS suits
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT customer_segment) FROM customers))
                          AS customer_segment
            FROM products
        )
    )
    QUALIFY suits OR fallback
"""

ACTIVE_PROMOTIONS = f"""
    SELECT order_id, p.promotion_id, order_date, discount_percentage,
           coalesce(o.promotion_id = p.promotion_id, false) AS applied
    FROM {DISTINCT_ORDERS} o JOIN promotions p ON order_date BETWEEN start_date AND end_date
"""

EXPECTED_DISCOUNTS = f"""
    SELECT *, (discount_applied - expected_discount)::DECIMAL(12, 2) AS difference
    FROM (
        SELECT order_id, promotion_id,
               coalesce(round(order_value * discount_percentage, 2), 0)::DECIMAL(12, 2)
                   AS expected_discount,
               coalesce(discount_applied, 0)::DECIMAL(8, 2) AS discount_applied
        FROM {DISTINCT_ORDERS} LEFT JOIN promotions USING (promotion_id)
    )
"""

ELASTICITY_BY_CATEGORY = f"""
    SELECT category, count(*) AS line_count,
           if(count(DISTINCT price_ratio) > 1, regr_slope(ln(quantity), ln(price_ratio)), NULL)
               AS elasticity,
           avg(price_ratio) AS avg_price_ratio
    FROM (
        SELECT category, quantity, (100 * price)::BIGINT / (100 * base_price)::BIGINT AS price_ratio
        FROM (SELECT DISTINCT * FROM order_items) i
        JOIN {DATED_ORDERS} USING (order_id)
        JOIN products USING (product_id)
        ASOF JOIN ({PRICE_HISTORY}) r
            ON r.product_id = i.product_id AND order_date >= effective_date
        WHERE category IS NOT NULL AND quantity > 0 AND price > 0 AND base_price > 0
    )
    GROUP BY category
"""

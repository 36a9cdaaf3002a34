"""DuckDB reference queries for the final output of the customer streaming jobs."""

from winback.plans.value_sql import CUSTOMER_AGGREGATES

RECENCY_FLAGS = """
    SELECT customer_id, max(order_date) AS last_order_date,
           max(max(order_date)) OVER () - max(order_date) AS days_since_last_order,
           (days_since_last_order > 60)::INT AS at_risk_recency,
           (days_since_last_order >= 90)::INT AS churned
    FROM customer_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_value >= 0
    GROUP BY customer_id
"""

PURCHASE_FEATURES = f"""
    SELECT customer_id, purchase_frequency_max AS purchase_count, purchase_amount_sum AS amount_sum,
           is_eco_product_mean AS eco_product_ratio,
           sustainability_score_mean AS sustainability_engagement,
           purchase_date_min AS first_purchase_date, purchase_date_max AS last_purchase_date,
           days_since_last_purchase_mean AS gap_mean, days_since_last_purchase_std AS gap_std
    FROM ({CUSTOMER_AGGREGATES})
"""

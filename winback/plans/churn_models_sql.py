"""DuckDB SQL queries for the ground truth used to validate the churn models."""

from winback.plans.shared_sql import AS_OF, DATED_ORDERS

LAST_QUARTER_SPEND = f"""
    SELECT customer_id, coalesce(sum(order_value), 0)::DOUBLE AS spent
    FROM {DATED_ORDERS} WHERE {AS_OF} - order_date BETWEEN 0 AND 89
    GROUP BY customer_id
"""

LAST_ORDERS_BEFORE_CHURN = f"""
    SELECT DISTINCT customer_id, order_date
    FROM customer_orders o JOIN customers USING (customer_id)
    WHERE {AS_OF} - order_date >= 90 AND NOT EXISTS (
        SELECT 1 FROM customer_orders later
        WHERE later.customer_id = o.customer_id AND later.order_date - o.order_date BETWEEN 1 AND 90
    )
"""

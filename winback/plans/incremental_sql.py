"""DuckDB SQL reference queries that fully recompute the final state of each incremental table."""

from winback.plans.shared_sql import AS_OF, DISTINCT_ORDERS

VALIDATED_ORDERS = f"""
    SELECT order_id, customer_id, order_date, order_value, order_status, payment_method,
           shipping_method, coalesce(discount_applied, 0)::DECIMAL(8, 2) AS discount_applied,
           promotion_id, missing_column IS NULL AS accepted, missing_column
    FROM (
        SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_id'
                       WHEN order_date IS NULL THEN 'order_date'
                       WHEN order_value IS NULL THEN 'order_value' END AS missing_column
        FROM {DISTINCT_ORDERS}
    )
"""

DAILY_VIEWS = """
    SELECT view_timestamp::DATE AS view_date, count(*) AS row_count,
           count(DISTINCT view_id) AS distinct_views,
           min(view_timestamp) AS first_view_at, max(view_timestamp) AS last_view_at
    FROM product_views
    GROUP BY ALL
"""

MERGED_STATUSES = """
    SELECT customer_id, customer_segment, coalesce(status, c.account_status) AS account_status,
           status_date, coalesce(status <> c.account_status, false) AS changed
    FROM customers c LEFT JOIN account_status_history USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY status_date DESC, status_id DESC
    ) = 1
"""

UNRECORDED_STATUSES = f"""
    SELECT customer_id,
           (SELECT greatest(max(status_id), 1000000000000000) FROM account_status_history)
               + row_number() OVER (ORDER BY customer_id) AS status_id,
           account_status AS status, previous_status, {AS_OF} AS status_date
    FROM (
        SELECT *, (
            SELECT status FROM account_status_history h
            WHERE h.customer_id = c.customer_id AND status_date <= {AS_OF}
            ORDER BY status_date DESC, status_id DESC LIMIT 1
        ) AS previous_status
        FROM customers c
    )
    WHERE account_status IS DISTINCT FROM previous_status
"""

PRICE_HISTORY = """
    SELECT product_id, effective_date, pricing_id, price, pricing_strategy,
           lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) - 1
               AS end_date
    FROM product_pricing
    WHERE pricing_id IN (
        SELECT max(pricing_id) FROM product_pricing GROUP BY product_id, effective_date
    )
"""

ORDER_TOTALS = f"""
    SELECT customer_id, count(*) AS order_count,
           coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_spent,
           max(order_date) AS last_order_date
    FROM {DISTINCT_ORDERS}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
"""

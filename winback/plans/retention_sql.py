"""DuckDB SQL reference queries for status history, retention and pre-churn activity."""

from winback.plans.shared_sql import AS_OF, DATED_ORDERS, SALES
from winback.plans.warehouse_sql import TYPED_RETURNS

STATUS_INTERVALS = f"""
    SELECT status_id, customer_id, status, status_date, lag(status) OVER history AS previous_status,
           status_date - lag(status_date) OVER history AS days_in_previous,
           lead(status_date, 1, {AS_OF}) OVER history - status_date AS days_in_status,
           lead(status_id) OVER history IS NULL AS is_current
    FROM account_status_history
    WINDOW history AS (PARTITION BY customer_id ORDER BY status_date, status_id)
"""

RETENTION_BY_SEGMENT = f"""
    SELECT customer_segment, count(*) AS customer_count, count(*) FILTER (orders > 0) AS buyers,
           count(*) FILTER (orders > 1) AS repeat_buyers,
           count(*) FILTER (idle < 90) AS retained_buyers,
           retained_buyers / nullif(buyers, 0) AS retention_rate,
           repeat_buyers / nullif(buyers, 0) AS repeat_purchase_rate
    FROM (
        SELECT customer_segment, count(order_id) AS orders, {AS_OF} - max(order_date) AS idle
        FROM customers LEFT JOIN {DATED_ORDERS} USING (customer_id)
        GROUP BY customer_id, customer_segment
    )
    GROUP BY customer_segment
"""

MONTHLY_CHURN = f"""
    WITH months AS (
        SELECT unnest(generate_series(
            date_trunc('month', min(order_date)), {AS_OF}, INTERVAL 1 MONTH
        ))::DATE AS first_day
        FROM customer_orders
    ),
    live AS (
        SELECT customer_segment, first_day, sum(order_value) AS spent,
               last_day(first_day) - max(order_date) > 89 AS lost
        FROM customers JOIN {DATED_ORDERS} USING (customer_id)
        JOIN months ON order_date <= last_day(first_day)
        GROUP BY customer_id, customer_segment, first_day
        HAVING bool_or(first_day - 1 - order_date BETWEEN 0 AND 89)
    )
    SELECT customer_segment, strftime(first_day, '%Y-%m') AS year_month, count(*) AS live_at_start,
           count(*) FILTER (lost) AS lost_customers,
           1 - lost_customers / live_at_start AS retention_rate,
           coalesce(sum(spent) FILTER (lost), 0)::DECIMAL(18, 2) AS lost_value
    FROM live
    GROUP BY customer_segment, first_day
"""

COHORT_ACTIVITY = f"""
    WITH placed AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort,
               date_diff('month', cohort, order_date)::INT AS months_since
        FROM {DATED_ORDERS} JOIN customers USING (customer_id)
        WHERE order_date <= {AS_OF}
    ),
    months AS (
        SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
               unnest(generate_series(0, date_diff('month', cohort, {AS_OF})))::INT AS months_since
        FROM placed GROUP BY cohort
    )
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, cohort_size,
           count(DISTINCT customer_id) AS active_buyers,
           active_buyers / cohort_size AS active_share,
           coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS revenue
    FROM months LEFT JOIN placed USING (cohort, months_since)
    GROUP BY cohort, months_since, cohort_size
"""

LAST_ORDERS_PROFILE = f"""
    SELECT churned, orders_from_end, count(*) AS order_count, avg(gap) AS avg_gap_days,
           median(gap) AS median_gap_days, avg(order_value) AS avg_order_value
    FROM (
        SELECT order_value,
               order_date - lag(order_date) OVER (own ORDER BY order_date, order_id) AS gap,
               least(row_number() OVER (own ORDER BY order_date DESC, order_id DESC), 6)::INT
                   AS orders_from_end,
               ({AS_OF} - max(order_date) OVER own >= 90)::INT AS churned
        FROM {DATED_ORDERS} WHERE customer_id IS NOT NULL
        WINDOW own AS (PARTITION BY customer_id)
    )
    GROUP BY churned, orders_from_end
"""

EXACT_MONTHLY_UNIQUE_VISITORS = """
    WITH views AS (SELECT *, date_trunc('month', view_timestamp) AS first_day FROM product_views)
    SELECT strftime(first_day, '%Y-%m') AS year_month, count(*) AS view_rows,
           count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT product_id) AS viewed_products,
           (SELECT count(DISTINCT customer_id) FROM views earlier
            WHERE earlier.first_day BETWEEN own.first_day - INTERVAL 2 MONTH AND own.first_day)
               AS active_customers_3m
    FROM views own
    GROUP BY first_day
"""

MONTHLY_SUMMARY = f"""
    WITH sales AS (
        SELECT s.*, coalesce(customer_segment, 'unknown') AS customer_segment,
               order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                   AS gap
        FROM {SALES} s LEFT JOIN customers USING (customer_id)
    )
    SELECT strftime(order_date, '%Y-%m') AS year_month, customer_segment,
           count(order_id) AS order_count, count(DISTINCT customer_id) AS buyers,
           count(DISTINCT customer_id) FILTER (gap IS NULL) AS new_buyers,
           count(DISTINCT customer_id) FILTER (gap > 90) AS won_back_buyers,
           coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS gross_revenue,
           coalesce(sum(discount_applied), 0)::DECIMAL(18, 2) AS discounts,
           coalesce(sum(refund_amount), 0)::DECIMAL(18, 2) AS refunds,
           (gross_revenue - discounts - refunds)::DECIMAL(18, 2) AS net_revenue
    FROM (
        FROM sales
        UNION ALL BY NAME
        SELECT return_date AS order_date, customer_segment, refund_amount
        FROM (SELECT DISTINCT * FROM ({TYPED_RETURNS})) JOIN sales USING (order_id)
        WHERE return_date IS NOT NULL AND refund_amount IS NOT NULL
    )
    GROUP BY year_month, customer_segment
"""

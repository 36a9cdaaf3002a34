"""DuckDB SQL reference queries for the data quality jobs."""

from winback.plans.shared_sql import AS_OF, DISTINCT_ORDERS, union_all
from winback.plans.warehouse_sql import TYPED_RETURNS

_OUTLIER_THRESHOLD = (
    "(SELECT avg(order_value) + 3 * stddev_samp(order_value) FROM customer_orders)"
)

# Maps category -> check name -> FROM clause selecting the rows to count.
_CHECK_SOURCES = {
    "record_counts": {
        "customers": "customers",
        "products": "products",
        "promotions": "promotions",
        "customer_orders": "customer_orders",
        "order_items": "order_items",
        "website_sessions": "website_sessions",
        "product_views": "product_views",
    },
    "data_integrity": {
        "customers_null_ids": "customers WHERE customer_id IS NULL OR registration_date IS NULL",
        "orders_null_values": """customer_orders
            WHERE customer_id IS NULL OR order_date IS NULL OR order_value IS NULL""",
        "products_null_essentials": """products
            WHERE product_id IS NULL OR category IS NULL OR base_price IS NULL""",
    },
    "business_rules": {
        "negative_order_values": "customer_orders WHERE order_value <= 0",
        "negative_prices": "products WHERE base_price <= 0",
        "invalid_discount_rates": "order_items WHERE discount_rate < 0 OR discount_rate > 1",
        "future_registration_dates": f"customers WHERE registration_date > {AS_OF}",
    },
    "temporal_consistency": {
        "orders_before_registration": """customer_orders JOIN customers USING (customer_id)
            WHERE order_date < registration_date""",
        "sessions_before_registration": """website_sessions JOIN customers USING (customer_id)
            WHERE session_start::DATE < registration_date""",
        "invalid_promotion_dates": "promotions WHERE start_date > end_date",
    },
    "referential_integrity": {
        "orphaned_orders": "customer_orders ANTI JOIN customers USING (customer_id)",
        "orphaned_order_items": "order_items ANTI JOIN customer_orders USING (order_id)",
        "orphaned_product_views": "product_views ANTI JOIN products USING (product_id)",
    },
    "anomalies": {
        "unusually_high_order_values": f"customer_orders WHERE order_value > {_OUTLIER_THRESHOLD}",
        "customers_with_too_many_orders": """(
            SELECT 1 FROM customer_orders GROUP BY customer_id HAVING count(*) > 100)""",
        "products_never_viewed": "products ANTI JOIN product_views USING (product_id)",
    },
}

_CHECK_VALUES = union_all(
    [
        f"SELECT '{category}' AS category, '{name}' AS check_name, count(*) AS value FROM {source}"
        for category, checks in _CHECK_SOURCES.items()
        for name, source in checks.items()
    ]
)

CHECK_RESULTS = f"""
    SELECT *, CASE category WHEN 'record_counts' THEN 'INFO'
                            WHEN 'anomalies' THEN if(value = 0, 'NORMAL', 'REVIEW')
                            ELSE if(value = 0, 'PASS', 'FAIL') END AS status
    FROM ({_CHECK_VALUES})
"""

QUALITY_SCORE = f"""
    SELECT *, CASE WHEN total_issues = 0 THEN 'EXCELLENT' WHEN total_issues < 100 THEN 'GOOD'
                   ELSE 'NEEDS ATTENTION' END AS verdict,
           (round(greatest(0, 1000 - 1000 * total_issues / greatest(total_records, 1))) / 10)
               ::DECIMAL(4, 1) AS quality_score
    FROM (
        SELECT (sum(value) FILTER (category = 'record_counts'))::BIGINT AS total_records,
               (sum(value) FILTER (category NOT IN ('record_counts', 'anomalies')))::BIGINT
                   AS total_issues,
               (sum(value) FILTER (category = 'anomalies'))::BIGINT AS total_anomalies
        FROM ({_CHECK_VALUES})
    )
"""

DISTRIBUTIONS = """
    SELECT 'customer_segments' AS section, customer_segment AS label, count(*) AS row_count,
           (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS percentage
    FROM customers GROUP BY customer_segment
    UNION ALL BY NAME
    SELECT 'product_category_distribution' AS section, coalesce(category, '(none)') AS label,
           count(*) AS row_count,
           (round(sum(100 * base_price) / count(base_price)) / 100)::DECIMAL(12, 2) AS avg_value
    FROM products GROUP BY label
    UNION ALL BY NAME
    SELECT 'order_value_stats' AS section, 'all' AS label, count(*) AS row_count,
           (round(sum(100 * order_value) / count(order_value)) / 100)::DECIMAL(12, 2) AS avg_value,
           min(order_value)::DECIMAL(12, 2) AS min_value,
           max(order_value)::DECIMAL(12, 2) AS max_value,
           stddev_samp(order_value)::DECIMAL(12, 2) AS stddev_value
    FROM customer_orders
"""

# Maps (key column, parent table) to the space-separated child tables that reference it.
_FOREIGN_KEYS = {
    ("customer_id", "customers"): (
        "customer_orders account_status_history website_sessions product_views email_campaigns"
    ),
    ("order_id", "customer_orders"): "order_items order_returns",
    ("product_id", "products"): "order_items product_pricing product_views",
    ("promotion_id", "promotions"): "customer_orders email_campaigns",
    ("session_id", "website_sessions"): "product_views",
}

ORPHANED_KEYS = union_all(
    [
        f"""
        SELECT '{child_table}' AS table_name, '{column}' AS column_name,
               {column}::VARCHAR AS missing_id, count(*) AS row_count
        FROM {child_table} ANTI JOIN {parent_table} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}
        """
        for (column, parent_table), child_tables in _FOREIGN_KEYS.items()
        for child_table in child_tables.split()
    ]
)

_FEED_KEYS = {
    "customer_orders": "order_id",
    "order_items": "order_id, order_item_id",
    "order_returns": "return_id",
    "website_sessions": "session_id",
    "product_views": "view_id",
    "email_campaigns": "campaign_record_id",
}

DUPLICATE_COUNTS = union_all([f"""
        WITH variants AS (SELECT DISTINCT * FROM {table})
        SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) - (SELECT count(*) FROM variants) AS duplicate_rows,
               count(DISTINCT ({key})) AS distinct_keys,
               (SELECT count(*) FROM (SELECT 1 FROM variants GROUP BY {key} HAVING count(*) > 1))
                   AS conflicting_keys
        FROM {table}
        """ for table, key in _FEED_KEYS.items()])

ACTIVITY_BEFORE_REGISTRATION = """
    SELECT activity_type, record_id, customer_id, activity_date,
           registration_date - activity_date AS days_early, count(*) AS row_count
    FROM (
        SELECT 'order', order_id, customer_id, order_date FROM customer_orders
        UNION ALL
        SELECT 'session', session_id, customer_id, session_start::DATE FROM website_sessions
    ) activity(activity_type, record_id, customer_id, activity_date)
    JOIN customers USING (customer_id)
    WHERE activity_date < registration_date
    GROUP BY ALL
"""

RECONCILED_ORDERS = f"""
    SELECT *, (order_value - items_value)::DECIMAL(18, 2) AS difference
    FROM (
        SELECT order_id, order_value, count(order_item_id) AS item_count,
               count(order_item_id) > 0 AS has_items,
               round(sum(quantity * unit_price * (1 - coalesce(discount_rate, 0))), 2)
                   ::DECIMAL(18, 2) AS items_value
        FROM {DISTINCT_ORDERS} LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
        GROUP BY ALL
    )
"""

VIEWS_WITHOUT_SESSION = """
    SELECT view_id, session_id, v.customer_id, view_timestamp,
           CASE WHEN count(s.customer_id) = 0 THEN 'unknown_session'
                WHEN NOT bool_or(s.customer_id = v.customer_id) THEN 'other_customer'
                WHEN view_timestamp < min(session_start) FILTER (s.customer_id = v.customer_id)
                    THEN 'before_start'
                ELSE 'after_end' END AS reason
    FROM product_views v LEFT JOIN website_sessions s USING (session_id)
    GROUP BY view_id, session_id, v.customer_id, view_timestamp
    HAVING count(*) FILTER (
        s.customer_id = v.customer_id AND epoch_us(view_timestamp) - epoch_us(session_start)
            BETWEEN 0 AND session_duration_minutes::HUGEINT * 60000000
    ) = 0
"""

EMAILS_OUTSIDE_PROMOTION = """
    SELECT DISTINCT campaign_record_id, campaign_id, customer_id, sent_date, promotion_id,
           CASE WHEN start_date IS NULL THEN 'unknown_promotion'
                WHEN sent_date < start_date THEN 'not_started' ELSE 'ended' END AS reason
    FROM email_campaigns LEFT JOIN promotions USING (promotion_id)
    WHERE promotion_id IS NOT NULL AND (sent_date BETWEEN start_date AND end_date) IS NOT TRUE
"""

DATES_OUT_OF_ORDER = f"""
    SELECT 'return_before_order' AS rule_name, return_id AS record_id,
           return_date AS offending_date, order_date AS limit_date
    FROM ({TYPED_RETURNS}) JOIN customer_orders USING (order_id) WHERE return_date < order_date
    UNION
    SELECT 'promotion_interval', promotion_id::VARCHAR, end_date, start_date
    FROM promotions WHERE end_date <= start_date
    UNION
    SELECT 'pricing_interval', pricing_id::VARCHAR, end_date, effective_date
    FROM product_pricing WHERE end_date < effective_date
    UNION
    SELECT 'status_history_order', status_id::VARCHAR, status_date,
           lag(status_date) OVER (PARTITION BY customer_id ORDER BY status_id) AS previous_date
    FROM account_status_history QUALIFY status_date < previous_date
"""

ANOMALOUS_ORDERS = f"""
    SELECT DISTINCT *, customer_order_rows > 100 AS busy_customer
    FROM (
        SELECT order_id, customer_id, order_value,
               count(*) OVER (PARTITION BY customer_id) AS customer_order_rows,
               coalesce(order_value > {_OUTLIER_THRESHOLD}, false) AS high_value
        FROM customer_orders
    )
    WHERE high_value OR customer_order_rows > 100
"""

UNVIEWED_PRODUCTS = """
    SELECT product_id, category, brand, price_tier, base_price, created_date
    FROM products WHERE product_id NOT IN (SELECT product_id FROM product_views)
"""

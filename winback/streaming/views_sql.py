"""DuckDB reference queries for the final output of the product view streaming jobs."""

INGESTED_VIEWS = """
    SELECT DISTINCT view_id, customer_id, product_id, view_timestamp, session_id,
           view_timestamp::DATE AS view_date,
           product_id IN (SELECT product_id FROM products) AS known_product
    FROM product_views
"""

VIEWS_WITH_SESSIONS = """
    SELECT view_id, session_id, customer_id, product_id, view_timestamp, session_start,
           device_type, referrer_source
    FROM (SELECT DISTINCT * FROM product_views)
    JOIN (SELECT DISTINCT * FROM website_sessions) USING (session_id, customer_id)
    WHERE epoch_us(view_timestamp) - epoch_us(session_start)
        BETWEEN 0 AND session_duration_minutes::HUGEINT * 60000000
"""

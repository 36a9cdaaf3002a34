"""DuckDB SQL reference queries for churn features, labels and scores."""

from winback.plans.extract_sql import CLEAN_EXTRACT
from winback.plans.shared_sql import AS_OF, DATED_ORDERS, exact_quantile

_CUTOFF = "DATE '2024-05-02'"

CUSTOMER_FEATURES = f"""
    WITH cleaned AS ({CLEAN_EXTRACT}),
    totals AS (
        SELECT customer_id, acquisition_channel, account_status,
               (SELECT max(order_date) FROM cleaned) - max(order_date) AS days_since_last_order,
               (SELECT max(order_date) FROM cleaned) - registration_date AS customer_tenure_days,
               sum(order_value)::DECIMAL(18, 2) AS total_revenue,
               avg(order_value) AS avg_order_value, count(order_date) AS order_frequency,
               count(DISTINCT category) AS product_diversity, avg(discount_percentage) AS discount
        FROM cleaned
        GROUP BY customer_id, acquisition_channel, account_status, registration_date
    )
    SELECT * EXCLUDE (discount),
           if(total_revenue > {exact_quantile("totals", "total_revenue", "0.8")}, 1, 0)
               AS high_value_customer,
           if(customer_tenure_days <= 90, 1, 0) AS recent_customer,
           if(days_since_last_order > 60, 1, 0) AS at_risk_recency,
           if(order_frequency < 1, 1, 0) AS low_frequency,
           if(discount IS NULL, 0, 1) AS uses_promotions, coalesce(discount, 0) AS avg_discount
    FROM totals
"""

CHURN_LABELS = f"""
    SELECT *, avg(churned) OVER () AS churn_rate
    FROM (
        SELECT customer_id, max(order_date) AS last_order_date,
               max(max(order_date)) OVER () - max(order_date) AS days_since_last_order,
               if(days_since_last_order >= 90, 1, 0) AS churned
        FROM ({CLEAN_EXTRACT})
        GROUP BY customer_id
    )
"""

_ALL_FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (customer_id, churned))"

STANDARDISED_FEATURES = f"""
    WITH encoded AS (
        SELECT customer_id, if(days_since_last_order >= 90, 1, 0) AS churned,
               days_since_last_order, customer_tenure_days, total_revenue::DOUBLE AS total_revenue,
               avg_order_value, order_frequency, product_diversity, avg_discount,
               high_value_customer, recent_customer, at_risk_recency, low_frequency,
               uses_promotions,
               dense_rank() OVER (ORDER BY coalesce(acquisition_channel, 'nan')) - 1
                   AS acquisition_channel_encoded,
               dense_rank() OVER (ORDER BY account_status) - 1 AS account_status_encoded
        FROM ({CUSTOMER_FEATURES})
    ),
    filled AS (
        SELECT customer_id, churned,
               coalesce({_ALL_FEATURE_COLUMNS}, median({_ALL_FEATURE_COLUMNS}) OVER (), 0)
        FROM encoded
    )
    SELECT customer_id, churned,
           coalesce(({_ALL_FEATURE_COLUMNS} - avg({_ALL_FEATURE_COLUMNS}) OVER ())
                    / nullif(stddev_pop({_ALL_FEATURE_COLUMNS}) OVER (), 0), 0)
    FROM filled
"""

HAZARD_SCORES = f"""
    SELECT customer_id, tenure_days, if(score > 0.95, 0.95, score)::DECIMAL(4, 3) AS hazard_score,
           CASE WHEN score > 0.7 THEN 'High' WHEN score > 0.4 THEN 'Medium'
                WHEN score IS NOT NULL THEN 'Low' END AS risk_level
    FROM (
        SELECT customer_id, {AS_OF} - registration_date AS tenure_days,
               CASE customer_segment WHEN 'high_value' THEN 0.05 WHEN 'mid_value' THEN 0.15
                    WHEN 'low_value' THEN 0.40 END
             * CASE WHEN tenure_days < 60 THEN 2.0 WHEN tenure_days < 180 THEN 0.5
                    WHEN tenure_days <= 1000 THEN 1.0 WHEN tenure_days > 1000 THEN 1.3 END
             * CASE account_status WHEN 'inactive' THEN 3 WHEN 'suspended' THEN 5
                    WHEN 'closed' THEN 10 ELSE 1 END AS score
        FROM customers
    )
"""

SNAPSHOT = f"""
    SELECT customer_id, {_CUTOFF} - max(order_date) AS recency_days, count(*) AS order_count,
           count(*) FILTER (order_date >= {_CUTOFF} - 89) AS orders_last_90_days,
           coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_revenue,
           avg(order_value) AS avg_order_value, count(promotion_id) AS promotion_orders,
           {_CUTOFF} - registration_date AS tenure_days,
           if(EXISTS (
               SELECT 1 FROM customer_orders later
               WHERE later.customer_id = c.customer_id
                 AND later.order_date - {_CUTOFF} BETWEEN 1 AND 90
           ), 0, 1) AS churned
    FROM customers c JOIN {DATED_ORDERS} USING (customer_id)
    WHERE order_date <= {_CUTOFF}
    GROUP BY customer_id, registration_date
"""

ENGAGEMENT = f"""
    WITH visits AS (
        SELECT customer_id, count(*) FILTER (age < 90) AS sessions,
               sum(session_duration_minutes) FILTER (age < 90) AS minutes, min(age) AS away
        FROM (SELECT DISTINCT *, {_CUTOFF} - session_start::DATE AS age FROM website_sessions)
        WHERE age >= 0 GROUP BY customer_id
    ),
    browsing AS (
        SELECT customer_id, count(*) FILTER (age < 90) AS recent_views,
               count(*) FILTER (age BETWEEN 90 AND 179) AS prior_views,
               count(DISTINCT product_id) FILTER (age < 90) AS viewed
        FROM (SELECT DISTINCT *, {_CUTOFF} - view_timestamp::DATE AS age FROM product_views)
        WHERE age >= 0 GROUP BY customer_id
    ),
    mail AS (
        SELECT customer_id, count(*) AS sent,
               count(*) FILTER (opened_date::DATE <= {_CUTOFF}) AS opened,
               count(*) FILTER (clicked_date::DATE <= {_CUTOFF}) AS clicked
        FROM (SELECT DISTINCT * FROM email_campaigns)
        WHERE {_CUTOFF} - sent_date BETWEEN 0 AND 89 GROUP BY customer_id
    )
    SELECT customer_id, coalesce(sessions, 0) AS sessions_90d,
           coalesce(minutes, 0)::BIGINT AS session_minutes_90d,
           coalesce(recent_views, 0) AS views_90d, coalesce(prior_views, 0) AS views_prior_90d,
           coalesce(viewed, 0) AS products_viewed_90d, coalesce(sent, 0) AS emails_90d,
           coalesce(opened, 0) AS opens_90d, coalesce(clicked, 0) AS clicks_90d,
           away AS days_since_last_session,
           customer_id IN (
               SELECT customer_id FROM email_campaigns WHERE unsubscribed_date::DATE <= {_CUTOFF}
           ) AS unsubscribed
    FROM customers
    LEFT JOIN visits USING (customer_id)
    LEFT JOIN browsing USING (customer_id)
    LEFT JOIN mail USING (customer_id)
"""

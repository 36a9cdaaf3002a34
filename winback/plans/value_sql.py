"""DuckDB SQL reference queries for the purchase log features."""

from winback.plans.shared_sql import AS_OF, PURCHASE_LOG

JOURNEY_FEATURES = f"""
    SELECT purchase_id, customer_id, purchase_date,
           purchase_date - lag(purchase_date) OVER journey AS days_since_last_purchase,
           purchase_frequency,
           avg(purchase_amount) OVER (journey ROWS 29 PRECEDING) AS avg_purchase_amount_30d,
           nullif(regr_slope(purchase_amount, purchase_frequency) OVER (journey ROWS 4 PRECEDING),
                  'NaN'::DOUBLE) AS purchase_trend,
           avg(is_eco_product) OVER journey AS eco_product_ratio,
           avg(sustainability_score) OVER journey AS sustainability_engagement,
           month(purchase_date)::INT AS purchase_month,
           quarter(purchase_date)::INT AS purchase_quarter,
           (month(purchase_date) >= 11)::INT AS is_holiday_season
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)
                      AS purchase_frequency
        FROM {PURCHASE_LOG}
    )
    WINDOW journey AS (PARTITION BY customer_id ORDER BY purchase_frequency)
"""

ROLLING_SPEND = """
    SELECT purchase_id, customer_id, purchase_date, count(*) OVER recent AS purchases_30d,
           coalesce(sum(purchase_amount) OVER recent, 0)::DECIMAL(18, 2) AS amount_30d,
           avg(purchase_amount) OVER recent AS avg_amount_30d
    FROM purchases
    WINDOW recent AS (
        PARTITION BY customer_id ORDER BY purchase_date
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    )
"""

CUSTOMER_AGGREGATES = f"""
    SELECT customer_id, coalesce(sum(purchase_amount), 0)::DECIMAL(18, 2) AS purchase_amount_sum,
           avg(purchase_amount) AS purchase_amount_mean,
           stddev_samp(purchase_amount) AS purchase_amount_std,
           count(purchase_amount) AS purchase_amount_count,
           avg(gap) AS days_since_last_purchase_mean,
           stddev_samp(gap) AS days_since_last_purchase_std,
           avg(is_eco_product) AS is_eco_product_mean,
           coalesce(sum(is_eco_product), 0)::BIGINT AS is_eco_product_sum,
           avg(sustainability_score) AS sustainability_score_mean,
           max(sustainability_score) AS sustainability_score_max,
           count(*) AS purchase_frequency_max,
           min(purchase_date) AS purchase_date_min, max(purchase_date) AS purchase_date_max,
           max(purchase_date) - min(purchase_date) AS customer_lifetime_days,
           {AS_OF} - max(purchase_date) AS recency_days
    FROM (
        SELECT *, purchase_date
                  - lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS gap
        FROM {PURCHASE_LOG}
    )
    GROUP BY customer_id
"""


def _impute_median(column: str) -> str:
    return f"coalesce({column}, median({column}) OVER (), 0) AS {column}"


FILLED_FEATURES = f"""
    SELECT customer_id, purchase_amount_sum AS actual_clv, (recency_days > 90)::INT AS churned,
           {_impute_median("purchase_amount_mean")}, {_impute_median("purchase_amount_std")},
           purchase_amount_count,
           {_impute_median("days_since_last_purchase_mean")}, {_impute_median("days_since_last_purchase_std")},
           {_impute_median("is_eco_product_mean")}, is_eco_product_sum,
           {_impute_median("sustainability_score_mean")}, {_impute_median("sustainability_score_max")},
           purchase_frequency_max, customer_lifetime_days, recency_days
    FROM ({CUSTOMER_AGGREGATES})
"""

FUTURE_VALUES = """
    SELECT customer_id,
           coalesce(sum(purchase_amount)
                    FILTER (purchase_date BETWEEN '2023-08-01' AND '2024-07-31'), 0) AS future_value
    FROM purchases
    GROUP BY customer_id HAVING min(purchase_date) <= '2023-07-31'
"""


def _count_before_cutoff(table: str, time_column: str) -> str:
    return f"""(
        SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) t
        WHERE t.customer_id = buyers.customer_id AND {time_column} < '2023-08-01'
    )"""


ENGAGEMENT_AT_CUTOFF = f"""
    SELECT customer_id, customer_segment,
           {_count_before_cutoff("website_sessions", "session_start")} AS session_count,
           {_count_before_cutoff("product_views", "view_timestamp")} AS view_count,
           {_count_before_cutoff("email_campaigns", "opened_date")} AS open_count,
           {_count_before_cutoff("email_campaigns", "clicked_date")} AS click_count,
           future_value::DECIMAL(18, 2) AS future_value
    FROM ({FUTURE_VALUES}) buyers LEFT JOIN customers USING (customer_id)
"""

OUTCOMES_AFTER_CUTOFF = """
    SELECT customer_id, coalesce(sum(purchase_amount), 0)::DECIMAL(18, 2) AS historical_value,
           min(day) <= 0 AS had_bought,
           (count(*) FILTER (day BETWEEN 1 AND 90) = 0)::INT AS churned,
           coalesce(sum(purchase_amount) FILTER (day > 0), 0)::DOUBLE AS spent
    FROM (SELECT *, purchase_date - DATE '2023-07-31' AS day FROM purchases)
    GROUP BY customer_id
"""

ORDER_VALUES = """
    SELECT max(order_value) FROM customer_orders WHERE order_value IS NOT NULL GROUP BY order_id
"""

CUSTOMER_VALUES = (
    "SELECT coalesce(sum(purchase_amount), 0) FROM purchases GROUP BY customer_id"
)

"""DuckDB SQL queries for purchase gaps and their summary statistics."""

from winback.plans.extract_sql import EXTRACT
from winback.plans.shared_sql import DISTINCT_ORDERS

_VALID_ORDER_FILTER = """
    order_date IS NOT NULL AND account_status = 'active'
    AND order_status IN ('shipped', 'delivered', 'processing')
"""

ORDER_GAPS = f"""
    SELECT order_id, customer_id, order_date, order_value,
           order_date - lag(order_date) OVER (
               PARTITION BY customer_id ORDER BY order_date, order_id
           ) AS days_between_orders
    FROM {DISTINCT_ORDERS} JOIN customers USING (customer_id)
    WHERE {_VALID_ORDER_FILTER}
"""

_GAPS_CTE = f"WITH gaps AS (SELECT *, days_between_orders AS gap FROM ({ORDER_GAPS}))"

GAP_STATISTICS = f"""
    {_GAPS_CTE}
    SELECT count(gap) AS gap_count, avg(gap) AS mean_days, stddev_samp(gap) AS std_days,
           min(gap) AS min_days, quantile_cont(gap, 0.25) AS p25_days,
           quantile_cont(gap, 0.5) AS median_days, quantile_cont(gap, 0.75) AS p75_days,
           max(gap) AS max_days,
           (SELECT avg(own) FROM (SELECT avg(gap) AS own FROM gaps GROUP BY customer_id))
               AS typical_days
    FROM gaps
"""

GAPS_BY_INTERVAL = f"""
    {_GAPS_CTE}
    SELECT bin_number, interval_label, count(gap) AS gap_count,
           gap_count / (SELECT nullif(count(gap), 0) FROM gaps) AS share
    FROM (
        VALUES (1, '0-7 days', 0, 7), (2, '8-30 days', 8, 30), (3, '31-60 days', 31, 60),
               (4, '61-90 days', 61, 90), (5, '91-180 days', 91, 180),
               (6, '181-365 days', 181, 365), (7, '365+ days', 366, 2147483647)
    ) bins(bin_number, interval_label, shortest, longest)
    LEFT JOIN gaps ON gap BETWEEN shortest AND longest
    GROUP BY bin_number, interval_label
"""

GAP_HISTOGRAM = f"""
    {_GAPS_CTE},
    bins AS (
        SELECT unnest(range(1, 31))::INT AS bin_number,
               min(gap) - if(min(gap) = max(gap), 0.5, 0) AS low,
               greatest(max(gap) - min(gap), 1) AS width
        FROM gaps HAVING count(gap) > 0
    )
    SELECT bin_number, low + (bin_number - 1) * width / 30 AS lower_edge,
           low + bin_number * width / 30 AS upper_edge,
           (SELECT count(*) FROM gaps
            WHERE 30 * (gap - low) >= (bin_number - 1) * width
              AND (30 * (gap - low) < bin_number * width OR bin_number = 30)) AS gap_count
    FROM bins
"""

FREQUENT_BUYERS = f"""
    {_GAPS_CTE}
    SELECT customer_id, count(gap) AS total_intervals, count(*) FILTER (gap <= 7) AS intervals_0_7,
           count(*) FILTER (gap BETWEEN 8 AND 30) AS intervals_8_30,
           count(*) FILTER (gap > 30) AS intervals_31_plus,
           100 * intervals_0_7 / total_intervals AS pct_short_intervals
    FROM gaps
    GROUP BY customer_id HAVING min(gap) <= 7
"""

SHORT_GAP_SHARES = f"""
    SELECT count(*) AS customer_count, avg((pct = 100)::INT) AS share_100,
           avg((pct >= 75 AND pct < 100)::INT) AS share_75_to_100,
           avg((pct >= 50 AND pct < 75)::INT) AS share_50_to_75,
           avg((pct < 50)::INT) AS share_below_50, avg(pct) AS mean_pct,
           stddev_samp(pct) AS std_pct, min(pct) AS min_pct, quantile_cont(pct, 0.25) AS p25_pct,
           median(pct) AS median_pct, quantile_cont(pct, 0.75) AS p75_pct, max(pct) AS max_pct
    FROM (SELECT pct_short_intervals AS pct FROM ({FREQUENT_BUYERS}))
"""

BUYER_GROUPS = f"""
    {_GAPS_CTE},
    counts AS (
        SELECT count(*) AS total, count(*) FILTER (shortest <= 7) AS frequent,
               count(*) FILTER (longest <= 7) AS always_frequent,
               count(*) FILTER (shortest <= 7 AND longest > 7) AS mixed,
               total - frequent AS never_frequent, mixed + never_frequent AS overlap
        FROM (SELECT min(gap) AS shortest, max(gap) AS longest FROM gaps GROUP BY customer_id)
    )
    SELECT *, 100 * customer_count / (SELECT nullif(total, 0) FROM counts) AS pct_of_total
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME buyer_group VALUE customer_count)
"""

LONG_GAPS = f"""
    {_GAPS_CTE}
    SELECT away.customer_id, away.order_date - away.gap::INT AS gap_start,
           away.order_date AS gap_end, away.gap AS gap_days, count(earlier.gap) AS earlier_gaps,
           count(*) FILTER (earlier.gap <= 7) AS earlier_short_gaps,
           earlier_short_gaps >= 1 AS was_frequent
    FROM gaps away
    JOIN gaps earlier
        ON earlier.customer_id = away.customer_id AND earlier.order_date < away.order_date
    WHERE away.gap > 365
    GROUP BY away.customer_id, away.order_date, away.gap
"""


def _round_half_even_sql(hundredths_expr: str) -> str:
    return f"(round_even({hundredths_expr}, 0) / 100)::DECIMAL(12, 2)"


MONTHLY_TRENDS = f"""
    WITH gaps AS (
        SELECT *, order_date
                  - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
        FROM ({EXTRACT}) WHERE {_VALID_ORDER_FILTER}
    ),
    buyers AS (
        SELECT customer_id, if(max(gap) <= 7, 'Always Frequent', 'Mixed Pattern') AS buyer_group
        FROM gaps GROUP BY customer_id HAVING min(gap) <= 7
    )
    SELECT buyer_group, strftime(order_date, '%Y-%m') AS year_month,
           count(DISTINCT customer_id) AS active_customers,
           {_round_half_even_sql("100 * sum(gap) / count(gap)")} AS avg_days_between,
           median(gap)::DECIMAL(12, 2) AS median_days_between,
           {_round_half_even_sql("(100 * sum(order_value))::BIGINT / count(order_value)")} AS avg_order_value
    FROM gaps JOIN buyers USING (customer_id)
    GROUP BY buyer_group, year_month
"""

TREND_SUMMARY = f"""
    SELECT buyer_group, measure, count(v) AS month_count, avg(v) AS mean_value,
           stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25_value,
           median(v) AS median_value, quantile_cont(v, 0.75) AS p75_value, max(v) AS max_value
    FROM (
        SELECT buyer_group,
               unnest(['active_customers', 'avg_days_between', 'avg_order_value']) AS measure,
               unnest([active_customers::DOUBLE, avg_days_between, avg_order_value]) AS v
        FROM ({MONTHLY_TRENDS})
    )
    GROUP BY buyer_group, measure
"""

"""DuckDB SQL reference queries for building, profiling and cleaning the master extract."""

from winback.plans.incremental_sql import PRICE_HISTORY
from winback.plans.shared_sql import exact_quantile, union_all
from winback.sources.schemas import EXTRACT_COLUMNS

_EXTRACT_WITHOUT_PRICES = """
    SELECT c.customer_id, o.order_id, registration_date, customer_segment, acquisition_channel,
           account_status, order_date, order_value, order_status, quantity, unit_price, category,
           price_tier, base_price, effective_date, price, pricing_strategy,
           r.end_date AS price_end_date, promotion_name, promotion_type, discount_percentage,
           start_date, m.end_date AS promotion_end_date
    FROM customers c
    LEFT JOIN customer_orders o ON o.customer_id = c.customer_id
    LEFT JOIN order_items i ON i.order_id = o.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN promotions m ON m.promotion_id = o.promotion_id
"""

EXTRACT = f"{_EXTRACT_WITHOUT_PRICES} LEFT JOIN product_pricing r ON r.product_id = p.product_id"

EXTRACT_WITH_PRICE_IN_EFFECT = f"""
    {_EXTRACT_WITHOUT_PRICES}
    LEFT JOIN ({PRICE_HISTORY}) r ON r.product_id = p.product_id
        AND order_date BETWEEN effective_date AND coalesce(r.end_date, 'infinity'::DATE)
"""

EXTRACT_OVERVIEW = f"""
    SELECT count(*) AS row_count, 23::BIGINT AS column_count,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT order_id) AS unique_orders,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           coalesce(string_agg(DISTINCT order_status, '|' ORDER BY order_status)
                    FILTER (order_status <> ''), '') AS order_statuses
    FROM ({EXTRACT})
"""

_NULLS_PER_COLUMN = union_all([f"""
        SELECT '{name}' AS column_name,
               CASE typeof(max({name})) WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date'
                    ELSE 'numeric' END AS column_kind,
               count(*) - count({name}) AS null_count,
               100 * null_count / nullif(count(*), 0) AS null_pct
        FROM flat
        """ for name in EXTRACT_COLUMNS])

MISSING_VALUES = f"WITH flat AS MATERIALIZED ({EXTRACT}) {_NULLS_PER_COLUMN}"

# Each CTE after the first holds the rows remaining after one more cleaning rule.
_CLEANING_STEPS = f"""
    WITH after0 AS MATERIALIZED ({EXTRACT}),
    after1 AS (SELECT DISTINCT * FROM after0),
    after2 AS (SELECT * FROM after1 WHERE order_value IS NOT NULL),
    after3 AS (SELECT * FROM after2 WHERE order_value >= 0),
    after4 AS (SELECT * FROM after3 WHERE quantity IS NULL OR quantity > 0),
    after5 AS (SELECT * FROM after4 WHERE unit_price IS NULL OR unit_price >= 0),
    after6 AS (
        SELECT * FROM after5
        WHERE order_value <= 10 * {exact_quantile("after5", "order_value", "0.99")}
    )
"""

CLEAN_EXTRACT = f"{_CLEANING_STEPS} SELECT * FROM after6"

_ROW_COUNTS_BY_STEP = union_all(
    [
        f"SELECT {step} AS step, count(*) AS rows_left FROM after{step}"
        for step in range(7)
    ]
)

CLEANING_AUDIT = f"""
    {_CLEANING_STEPS}
    SELECT step,
           ['duplicate_row', 'null_order_value', 'negative_order_value', 'non_positive_quantity',
            'negative_unit_price', 'extreme_order_value'][step] AS rule_name,
           lag(rows_left) OVER (ORDER BY step) - rows_left AS rows_removed, rows_left,
           100 * rows_removed / nullif(max(rows_left) OVER (), 0) AS removed_pct
    FROM ({_ROW_COUNTS_BY_STEP})
    QUALIFY step > 0
"""

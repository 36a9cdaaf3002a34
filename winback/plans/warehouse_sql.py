"""The results of the warehouse jobs, stated in DuckDB SQL."""

from winback.plans.shared_sql import AS_OF, DISTINCT_ORDERS, union_all
from winback.sources.schemas import CORE_TABLES

TYPED_RETURNS = r"""
    SELECT return_id, order_id,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND day >= '0001'
                THEN try_strptime(day, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE
           END AS return_date,
           return_reason,
           CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?') AND abs(rounded) < 1000000
                THEN rounded::DECIMAL(8, 2)
           END AS refund_amount
    FROM (
        SELECT *, trim(return_date, ' ') AS day, trim(refund_amount, ' ') AS amount,
               try_cast(amount AS DECIMAL(30, 2)) AS rounded
        FROM order_returns
    )
"""

_STORED = {
    "order_returns": f"({TYPED_RETURNS})",
    "customer_orders": """(
        SELECT * REPLACE (coalesce(discount_applied, 0) AS discount_applied) FROM customer_orders
    )""",
    "order_items": """(
        SELECT * REPLACE (coalesce(discount_rate, 0) AS discount_rate) FROM order_items
    )""",
}

STORED_ROW_COUNTS = union_all([f"""
        SELECT '{spec.name}' AS table_name, if(count(*) > 0, 'loaded', 'skipped') AS status,
               nullif(count(*), 0) AS num_rows, max({len(spec.columns)})::BIGINT AS num_columns,
               sum({" + ".join(f"({name} IS NULL)::INT" for name in spec.columns)})::BIGINT
                   AS null_cells
        FROM {_STORED.get(spec.name, spec.name)}
        """ for spec in CORE_TABLES])

VALIDATION_RESULTS = union_all([f"""
        SELECT '{spec.name}' AS table_name,
               CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in spec.required)}
                    ELSE 'accepted' END AS outcome,
               count(*) AS stored_rows,
               sum({" + ".join(f"({name} IS NULL)::INT" for name in spec.columns)})::BIGINT
                   AS null_cells
        FROM (SELECT DISTINCT {", ".join(spec.columns)} FROM {_STORED.get(spec.name, spec.name)})
        GROUP BY outcome
        """ for spec in CORE_TABLES])

EXPORTED_COLUMN_STATS = union_all([f"""
        SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER (coalesce({name}::VARCHAR, '') = '') AS missing_count,
               CASE WHEN typeof(max({name})) = 'VARCHAR'
                    THEN coalesce(sum(length({name}::VARCHAR)), 0)::BIGINT
               END AS text_length
        FROM {spec.name} HAVING count(*) > 0
        """ for spec in CORE_TABLES for name in spec.columns])

ACTIVE_CUSTOMERS = f"""
    SELECT customer_id, customer_segment, registration_date, account_status,
           count(DISTINCT order_id) AS total_orders,
           sum(order_value)::DECIMAL(18, 2) AS total_spent, max(order_date) AS last_order_date,
           {AS_OF} - max(order_date) AS days_since_last_order
    FROM customers LEFT JOIN customer_orders USING (customer_id)
    WHERE account_status = 'active'
    GROUP BY ALL
"""

SEGMENT_REVENUE = f"""
    SELECT customer_segment, count(*) AS active_customers,
           sum(total_orders)::BIGINT AS total_orders,
           coalesce(sum(total_spent), 0)::DECIMAL(18, 2) AS total_spent,
           coalesce(sum((
               SELECT sum(refund_amount)
               FROM (SELECT DISTINCT * FROM ({TYPED_RETURNS}))
               JOIN {DISTINCT_ORDERS} o USING (order_id)
               WHERE o.customer_id = a.customer_id
           )), 0)::DECIMAL(18, 2) AS total_refunded
    FROM ({ACTIVE_CUSTOMERS}) a
    GROUP BY customer_segment
"""

SUMMARY_METRICS = f"""
    SELECT * EXCLUDE (methods),
           coalesce(100 * return_count / nullif(delivered_orders, 0), 0) AS return_rate,
           methods / nullif(customer_count, 0) AS payment_methods_per_customer
    FROM (
        SELECT (SELECT count(*) FROM customers) AS customer_count, count(*) AS order_count,
               (SELECT count(DISTINCT return_id) FROM order_returns) AS return_count,
               avg(order_value) AS average_order_value,
               count(*) FILTER (order_status = 'delivered') AS delivered_orders,
               (SELECT count(DISTINCT (customer_id, payment_method))
                FROM customer_orders JOIN customers USING (customer_id)) AS methods
        FROM {DISTINCT_ORDERS}
    )
"""

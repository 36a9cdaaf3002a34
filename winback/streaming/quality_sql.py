"""DuckDB reference query for the final violation counts of the order quality streaming job."""

ORDER_ERRORS_BY_BATCH_DATE = """
    SELECT _batch_date AS batch_date, count(*) AS row_count,
           count(*) FILTER (o.customer_id IS NULL OR order_date IS NULL OR order_value IS NULL)
               AS null_values,
           count(*) FILTER (order_value <= 0) AS non_positive_values,
           count(*) FILTER (c.customer_id IS NULL) AS orphaned,
           count(*) FILTER (order_date < registration_date) AS before_registration,
           if(null_values + non_positive_values + orphaned + before_registration = 0,
              'PASS', 'FAIL') AS status
    FROM customer_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
    GROUP BY _batch_date
"""

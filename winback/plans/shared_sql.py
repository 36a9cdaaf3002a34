"""DuckDB SQL fragments and helpers shared by the reference queries."""

AS_OF = "DATE '2024-07-31'"

DISTINCT_ORDERS = "(SELECT DISTINCT * FROM customer_orders)"
DATED_ORDERS = "(SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL)"
SALES = f"(FROM {DATED_ORDERS} WHERE order_status IN ('shipped', 'delivered', 'processing'))"

# The purchase log with NaN scores converted to null.
PURCHASE_LOG = """(
    SELECT * REPLACE (
        if(isnan(sustainability_score), NULL, sustainability_score) AS sustainability_score
    )
    FROM purchases
)"""


def union_all(statements: list[str]) -> str:
    """Combine the statements into a single query with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def exact_quantile(table: str, column: str, probability: str) -> str:
    """Build a subquery for a decimal column's interpolated quantile, avoiding float rounding."""
    return f"""(
        SELECT sorted[floor(place)::BIGINT]
             + (sorted[ceil(place)::BIGINT] - sorted[floor(place)::BIGINT]) * (place - floor(place))
        FROM (
            SELECT list({column}::DECIMAL(24, 2) ORDER BY {column}) AS sorted,
                   1 + (count(*) - 1) * {probability} AS place
            FROM {table}
        )
    )"""

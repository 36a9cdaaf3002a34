"""Record-level data quality violations: the rows that fail each check."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct

from winback.functions.dates import day_of, days_between
from winback.functions.numbers import MONEY_TYPE, null_to_zero
from winback.operators.checks import MAX_PLAUSIBLE_ORDERS, is_high_outlier
from winback.operators.joins import count_by_key, salted_join, union_all
from winback.operators.sequences import with_sequence_columns
from winback.operators.skew import find_hot_keys
from winback.sources.schemas import FOREIGN_KEYS, ForeignKey
from winback.sources.shop import Shop


def find_orphaned_keys(
    shop: Shop, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return orphaned foreign key values and their row counts per table and column.

    All tables that share a foreign key column are counted in one shuffle, without a join.
    """

    def find_orphans(fk: ForeignKey) -> DataFrame:
        sources = {
            spec.name: shop.read(spec).dropna(subset=fk.column) for spec in fk.sources
        }
        return (
            count_by_key(fk.column, target=shop.read(fk.target), **sources)
            .filter(col("target") == 0)
            .unpivot(fk.column, list(sources), "table_name", "row_count")
            .filter(col("row_count") > 0)
            .select(
                "table_name",
                lit(fk.column).alias("column_name"),
                col(fk.column).cast("string").alias("missing_id"),
                "row_count",
            )
        )

    return union_all(map(find_orphans, foreign_keys))


def find_activity_before_registration(
    customers: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return orders and sessions dated before the customer's registration date."""

    def select_activity(
        df: DataFrame, activity_type: str, id_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            lit(activity_type).alias("activity_type"),
            col(id_col).alias("record_id"),
            "customer_id",
            day_of(time_col).alias("activity_date"),
        )

    activities = select_activity(orders, "order", "order_id", "order_date").unionByName(
        select_activity(sessions, "session", "session_id", "session_start")
    )
    hot_keys = find_hot_keys(activities, ["customer_id"])
    return (
        salted_join(activities, customers, hot_keys, by=["record_id", "activity_date"])
        .withColumn("days_early", days_between("activity_date", "registration_date"))
        .filter(col("days_early") > 0)
        .groupBy(*activities.columns, "days_early")
        .agg(count("*").alias("row_count"))
    )


def reconcile_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compare each order's value with its discounted line item total, rounded once to cents."""
    line_amount = (
        col("quantity") * col("unit_price") * (1 - null_to_zero("discount_rate"))
    )
    item_totals = (
        order_items.select(
            "order_id", "order_item_id", "quantity", "unit_price", "discount_rate"
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(line_amount).try_cast(MONEY_TYPE).alias("items_value"),
        )
    )
    order_values = orders.groupBy("order_id").agg(
        F.max("order_value").alias("order_value")
    )
    return order_values.join(item_totals, "order_id", "left").select(
        "order_id",
        "order_value",
        null_to_zero("lines").alias("item_count"),
        col("lines").isNotNull().alias("has_items"),
        "items_value",
        (col("order_value") - col("items_value"))
        .try_cast(MONEY_TYPE)
        .alias("difference"),
    )


def find_date_order_violations(
    returns: DataFrame,
    orders: DataFrame,
    promotions: DataFrame,
    pricing: DataFrame,
    status_history: DataFrame,
) -> DataFrame:
    """Return records whose ``offending_date`` is too early relative to ``limit_date``, by rule."""
    returns_with_orders = (
        returns.select("return_id", "order_id", "return_date")
        .distinct()
        .join(orders.select("order_id", "order_date").distinct(), "order_id")
    )
    status_changes = with_sequence_columns(
        status_history.select("status_id", "customer_id", "status_date"),
        find_hot_keys(status_history, ["customer_id"]),
        ["status_id"],
        nearby=lambda window: {"prior_date": lag("status_date").over(window)},
    )
    return union_all(
        [
            _check_date_order(
                returns_with_orders,
                "return_before_order",
                "return_id",
                "return_date",
                "order_date",
            ),
            _check_date_order(
                promotions,
                "promotion_interval",
                "promotion_id",
                "end_date",
                "start_date",
                min_days=1,
            ),
            _check_date_order(
                pricing, "pricing_interval", "pricing_id", "end_date", "effective_date"
            ),
            _check_date_order(
                status_changes,
                "status_history_order",
                "status_id",
                "status_date",
                "prior_date",
            ),
        ]
    )


def find_anomalous_orders(
    orders: DataFrame, max_orders: int = MAX_PLAUSIBLE_ORDERS
) -> DataFrame:
    """Return orders that are high-value outliers or whose customer has over ``max_orders`` rows.

    Null customer ids count as one customer. Wrapping the id in a struct makes the join null-safe.
    """
    keyed_orders = orders.select(
        "order_id", "order_value", struct("customer_id").alias("customer")
    )
    order_counts = keyed_orders.groupBy("customer").agg(
        count("*").alias("customer_order_rows")
    )
    return (
        salted_join(
            keyed_orders.distinct(),
            order_counts,
            find_hot_keys(keyed_orders, ["customer"]),
            by=["order_id"],
        )
        .select(
            "order_id",
            "customer.customer_id",
            "order_value",
            "customer_order_rows",
            is_high_outlier(orders).alias("high_value"),
            (col("customer_order_rows") > max_orders).alias("busy_customer"),
        )
        .filter(col("high_value") | col("busy_customer"))
    )


def _check_date_order(
    df: DataFrame,
    rule_name: str,
    id_col: str,
    date_col: str,
    lower_bound_col: str,
    min_days: int = 0,
) -> DataFrame:
    return df.filter(days_between(lower_bound_col, date_col) < min_days).select(
        lit(rule_name).alias("rule_name"),
        col(id_col).cast("string").alias("record_id"),
        col(date_col).alias("offending_date"),
        col(lower_bound_col).alias("limit_date"),
    )

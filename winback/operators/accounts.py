"""Customer account status history and rule-based churn risk scoring."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from winback.functions.dates import days_between
from winback.functions.risk import hazard_score, risk_level
from winback.operators.sequences import (
    POSITION_COLUMN,
    with_sequence_columns,
    with_global_row_number,
)
from winback.operators.skew import find_hot_keys

# Warehouse-generated status IDs start above this offset to avoid colliding with source system IDs.
CAPTURED_ID_OFFSET = 10**15


def compute_hazard_scores(customers: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's tenure, rule-based churn score and risk level."""
    tenure = days_between("registration_date", as_of)
    score = hazard_score(col("customer_segment"), tenure, col("account_status"))
    scored = customers.select(
        "customer_id", tenure.alias("tenure_days"), score.alias("hazard_score")
    )
    return scored.withColumn("risk_level", risk_level(col("hazard_score")))


def get_latest_statuses(history: DataFrame) -> DataFrame:
    """Return the latest status record per customer, breaking ties by highest ``status_id``.

    Spark applies the filter within each input partition first, so few rows are shuffled.
    """
    window = Window.partitionBy("customer_id").orderBy(
        desc("status_date"), desc("status_id")
    )
    ranked = history.withColumn("age", row_number().over(window))
    latest = ranked.filter(col("age") == 1)
    return latest.select("customer_id", "status", "status_date", "status_id")


def apply_status_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each account's latest status change and return only the updated accounts.

    Accounts store the ``status_date`` and ``status_id`` of the last applied change, so backdated
    and duplicate changes are ignored.
    """
    latest_changes = get_latest_statuses(changes).select(
        "customer_id", "status", struct("status_date", "status_id").alias("change")
    )
    last_applied = struct("status_date", "status_id")
    is_newer = col("status_id").isNull() | (col("change") > last_applied)
    column_updates = {
        "account_status": col("status"),
        "status_date": col("change.status_date"),
        "status_id": col("change.status_id"),
    }
    accounts_to_update = accounts.join(latest_changes, "customer_id").filter(is_newer)
    return accounts_to_update.withColumns(column_updates).select(*accounts.columns)


def detect_status_changes(
    customers: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Return a new history record for each customer whose status differs from the recorded one.

    Status IDs are assigned in ``customer_id`` order, above all existing IDs and in a range that
    will not collide with future source batches.
    """
    previous_statuses = get_latest_statuses(
        history.filter(col("status_date") <= run_date)
    ).select("customer_id", col("status").alias("previous_status"))
    changes = (
        customers.select("customer_id", col("account_status").alias("status"))
        .join(previous_statuses, "customer_id", "left")
        .filter(~col("status").eqNullSafe(col("previous_status")))
    )
    [[max_id]] = history.agg(F.max("status_id")).collect()
    return with_global_row_number(changes, ["customer_id"]).select(
        "customer_id",
        (col(POSITION_COLUMN) + max(max_id or 0, CAPTURED_ID_OFFSET)).alias(
            "status_id"
        ),
        "status",
        "previous_status",
        lit(run_date).alias("status_date"),
    )


def compute_status_durations(history: DataFrame, as_of: date) -> DataFrame:
    """Return each history record with its previous status and the days spent in each status."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        next_date = lead("status_date").over(window)
        return {
            "previous_status": lag("status").over(window),
            "days_in_previous": days_between(
                lag("status_date").over(window), "status_date"
            ),
            "days_in_status": days_between(
                "status_date", coalesce(next_date, lit(as_of))
            ),
            "is_current": next_date.isNull(),
        }

    return with_sequence_columns(
        history.select("status_id", "customer_id", "status", "status_date"),
        find_hot_keys(history, ["customer_id"]),
        ["status_date", "status_id"],
        nearby=build_lag_lead_columns,
    ).drop(POSITION_COLUMN)

"""Match product views to website visits.

A view matches a visit with the same session id and customer if its timestamp is between the visit's
start and end, inclusive. Session ids are not unique, so a view may match several visits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from winback.functions.dates import MICROS_PER_MINUTE, ntz_to_epoch_micros
from winback.functions.shapes import explode_records, case_when
from winback.operators.joins import (
    SALT_COLUMN,
    RangeBins,
    interval_join,
    salt_hot_keys,
    union_all,
)
from winback.operators.sequences import with_sequence_columns, running_max
from winback.operators.skew import find_hot_keys

# Cap durations so the end time cannot overflow. About 19,000 years still covers every timestamp.
MAX_VISIT_MINUTES = 10_000_000_000

HOUR_BINS = RangeBins(width=60 * MICROS_PER_MINUTE, count=8192)


def visit_end_micros() -> Column:
    """Return a visit's end time in epoch microseconds, consistent with ``ntz_to_epoch_micros``."""
    max_minutes = lit(MAX_VISIT_MINUTES)
    clamped_minutes = greatest(
        least("session_duration_minutes", max_minutes), -max_minutes
    )
    return ntz_to_epoch_micros("session_start") + clamped_minutes * MICROS_PER_MINUTE


def join_views_to_visits(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per matching view and visit pair, with the columns of both."""
    hot_keys = find_hot_keys(views, ["session_id", "customer_id"])
    views, sessions, join_keys = salt_hot_keys(
        views, sessions, hot_keys, by=["view_id"]
    )
    return interval_join(
        views.withColumn("at", ntz_to_epoch_micros("view_timestamp")),
        sessions.withColumns(
            {"starts": ntz_to_epoch_micros("session_start"), "ends": visit_end_micros()}
        ),
        on=join_keys,
        at=col("at"),
        start=col("starts"),
        end=col("ends"),
        slots=HOUR_BINS,
    ).drop("at", "starts", "ends", SALT_COLUMN)


def find_unmatched_views(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct views that match no visit, with the reason.

    To avoid a join, views and visits are unioned into one timeline per session id, sorted by
    customer and time. Each visit emits three marker rows: one that sorts before all other rows, one
    before its customer's rows, and one at its start time that holds its end time. The running
    maximum of the markers at each view shows which match condition failed, if any.
    """
    customer_id = col("customer_id")
    markers = sessions.select(
        "session_id",
        explode_records(
            [
                {"customer_id": None, "at": None, "ends": None},
                {"customer_id": customer_id, "at": None, "ends": None},
                {
                    "customer_id": customer_id,
                    "at": col("session_start"),
                    "ends": visit_end_micros(),
                },
            ]
        ),
    )
    view_events = views.select(
        "session_id", customer_id, col("view_timestamp").alias("at"), "view_id"
    )
    timeline = union_all([markers, view_events])
    is_marker = col("view_id").isNull()
    hot_keys = find_hot_keys(timeline, ["session_id"])
    annotated_timeline = with_sequence_columns(
        hot_keys.thin_copies(timeline),
        hot_keys,
        ["customer_id", "at", "view_id", "ends"],
        running={"mark": running_max(when(is_marker, struct(customer_id, "ends")))},
    )
    reason = case_when(
        [
            (col("mark").isNull(), "unknown_session"),
            (~col("mark.customer_id").eqNullSafe(customer_id), "other_customer"),
            (col("mark.ends").isNull(), "before_start"),
            (col("mark.ends") < ntz_to_epoch_micros("at"), "after_end"),
        ]
    )
    return (
        annotated_timeline.withColumns({"view_timestamp": col("at"), "reason": reason})
        .filter(~is_marker & col("reason").isNotNull())
        .select("view_id", "session_id", customer_id, "view_timestamp", "reason")
        .distinct()
    )

"""Date and timestamp helpers that are independent of the session time zone."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, datediff, expr, lit, trunc

from winback.functions.numbers import integer_divide

MICROS_PER_MINUTE = 60_000_000

# November and December.
HOLIDAY_MONTHS = (11, 12)

DateLike = Column | str | date


def days_between(earlier: DateLike, later: DateLike) -> Column:
    """Return the calendar days from ``earlier`` to ``later``; negative if ``later`` comes first."""
    return datediff(_to_column(later), _to_column(earlier)).cast("bigint")


def day_of(moment: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(moment).cast("date")


def month_of(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date_col, "yyyy-MM")


def is_holiday_season(date_col: Column | str) -> Column:
    """Return whether a date falls in the year-end shopping season."""
    return F.month(date_col).isin(*HOLIDAY_MONTHS)


def start_of_next_day(day: date) -> Column:
    """Return the midnight after ``day`` as a literal that allows Parquet predicate pushdown."""
    return lit(day + timedelta(days=1)).cast("timestamp_ntz")


def ntz_to_epoch_micros(moment: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds, ignoring daylight saving time."""
    elapsed = col(moment) - lit("1970-01-01").cast("timestamp_ntz")
    return integer_divide(elapsed, expr("INTERVAL '0.000001' SECOND"))


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months. A month-end date maps to the end of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    is_month_end = (day + timedelta(days=1)).day == 1
    return date(year, month + 1, last_day if is_month_end else min(day.day, last_day))


def date_range_ending_at(end: date, start: date | None, step_days: int) -> list[date]:
    """Return dates ``step_days`` apart, counting back from ``end`` to ``start``.

    The result is sorted in ascending order and always includes ``end``.
    """
    span_days = max((end - (start or end)).days, 0)
    return sorted(
        end - timedelta(days=offset) for offset in range(0, span_days + 1, step_days)
    )


def _to_column(value: DateLike) -> Column:
    return col(value) if isinstance(value, str) else lit(value)

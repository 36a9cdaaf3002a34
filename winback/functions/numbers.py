"""Numeric helpers that handle empty groups safely and keep monetary amounts exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    greatest,
    isnan,
    lit,
    log1p,
    nullif,
    rint,
    sqrt,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_FIXED_POINT_SCALE = 1e15

NumberLike = Column | str | int | float


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(value: NumberLike) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(_to_column(value), lit(0).cast("tinyint"))


def nan_to_null(value: NumberLike) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(_to_column(value)), _to_column(value))


def clamped_log1p(value: NumberLike) -> Column:
    """Return ln(1 + value) to dampen outlier customers, treating null and negative values as 0."""
    return log1p(greatest(_to_column(value).cast("double"), lit(0.0)))


def safe_divide(numerator: NumberLike, denominator: NumberLike) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def integer_divide(dividend: NumberLike, divisor: NumberLike) -> Column:
    """Return the exact integer quotient, discarding the remainder."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def percentage(part: NumberLike, total: NumberLike) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(_to_column(part) * 100, total)


def to_cents(amount: NumberLike) -> Column:
    """Convert a monetary amount to integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def sum_money(amount: NumberLike) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or 0 if there are none."""
    return null_to_zero(F.sum(_to_column(amount))).cast(MONEY_TYPE)


def decimal_mean(
    value: NumberLike, places: int = 2, weight: NumberLike | None = None
) -> Column:
    """Aggregate: return the optionally weighted mean of a decimal column as the nearest double.

    Spark's ``avg`` keeps only four extra decimal places. Dividing two integers avoids that
    precision loss and gives identical doubles for equal means.
    """
    value = _to_column(value)
    scale_factor = 10**places
    if weight is None:
        return safe_divide(F.sum(value) * scale_factor, F.count(value) * scale_factor)
    total_weight = F.sum(when(value.isNotNull(), _to_column(weight)))
    return safe_divide(
        F.sum(value * _to_column(weight)) * scale_factor, total_weight * scale_factor
    )


def fixed_point_mean(value: NumberLike) -> Column:
    """Aggregate: return the mean of small doubles, independent of row order.

    Values are summed as integer multiples of 1e-15, so the mean of identical values does not vary
    with their count: the mean of 0.4, 0.4 and 0.4 does not exceed 0.4. Groups with a value that
    overflows the fixed-point range fall back to ``avg``.
    """
    value = _to_column(value)
    scaled = (
        rint(value * _FIXED_POINT_SCALE).try_cast("bigint").try_cast("decimal(18,0)")
    )
    exact_mean = (
        try_divide(F.sum(scaled), F.count(scaled)).cast("double") / _FIXED_POINT_SCALE
    )
    return when(F.count(scaled) == F.count(value), exact_mean).otherwise(avg(value))


def divide_and_round(
    total: NumberLike, count: NumberLike, *, half_even: bool = False
) -> Column:
    """Return ``total / count`` rounded once to two decimal places, or null if ``count`` is 0.

    ``total`` must have at most two decimal places. Ties round away from zero, or to even if
    ``half_even`` is set. Rounding uses the exact remainder, so a near tie is never treated as one.
    """
    divisor = nullif(_to_column(count), lit(0))
    hundredths = F.abs(_to_column(total) * 100).cast(_INTEGER_DECIMAL_TYPE)
    quotient = integer_divide(hundredths, divisor)
    midpoint_diff = (hundredths % divisor) * 2 - divisor
    round_up_on_tie = quotient % 2 == 1 if half_even else lit(True)
    magnitude = quotient + to_flag(
        (midpoint_diff > 0) | ((midpoint_diff == 0) & round_up_on_tie)
    )
    signed = when(_to_column(total) < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(20,0)") / 100).cast(MONEY_TYPE)


def sample_std(count: NumberLike, total: NumberLike, sum_squares: NumberLike) -> Column:
    """Return the sample standard deviation of integers from their count, sum and sum of squares.

    Exact integer subtraction avoids catastrophic cancellation. Null for fewer than two values.
    """
    n, s, q = (
        _to_column(moment).cast(_INTEGER_DECIMAL_TYPE)
        for moment in (count, total, sum_squares)
    )
    return sqrt(safe_divide(n * q - s * s, n * (n - 1)))


def _to_column(value: NumberLike) -> Column:
    return col(value) if isinstance(value, str) else lit(value)

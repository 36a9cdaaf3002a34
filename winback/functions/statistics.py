"""Weighted aggregates over a histogram, where each row holds an integer value and its frequency.

Intended for day counts, which have at most a few thousand distinct values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from winback.functions.numbers import null_to_zero, safe_divide, sample_std

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def weighted_count(value_col: str, weight_col: str) -> Column:
    """Return the weighted count of non-null values."""
    return null_to_zero(F.sum(when(col(value_col).isNotNull(), col(weight_col))))


def weighted_sum(value_col: str, weight_col: str) -> Column:
    """Return the weighted sum, or null if there are no values."""
    return F.sum(col(value_col) * col(weight_col))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean, or null if there are no values."""
    return safe_divide(
        weighted_sum(value_col, weight_col), weighted_count(value_col, weight_col)
    )


def weighted_std(value_col: str, weight_col: str) -> Column:
    """Return the weighted sample standard deviation, or null for fewer than two values."""
    sum_sq = F.sum(
        (col(value_col) * col(value_col)).cast("decimal(18,0)") * col(weight_col)
    )
    return sample_std(
        weighted_count(value_col, weight_col),
        weighted_sum(value_col, weight_col),
        sum_sq,
    )


def weighted_quantile(value_col: str, weight_col: str, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile. Buffers one entry per distinct value."""
    return percentile(value_col, probability, col(weight_col))

"""Exact quantiles for columns of any cardinality.

Spark's ``percentile`` collects every distinct value in one task. This module refines a histogram
instead: the first pass counts values into ordered buckets, and each later pass subdivides only the
buckets containing a target rank, until each has a single distinct value. Only bucket counts are
shuffled and collected, and their number is independent of the data size. Monetary amounts
usually take two passes.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    isnan,
    lit,
    log1p,
    posexplode,
    signum,
)

from winback.functions.numbers import safe_divide

# Bounds are unknown in the first pass, so it uses a log scale with this many buckets per factor of e.
LOG_BUCKETS = 128
# Later passes split a bucket into this many equal-width buckets.
LINEAR_BUCKETS = 4096

Value = Decimal | float | int


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range of a measure's values, unbounded if ``low`` and ``high`` are None."""

    measure: str
    low: Value | None = None
    high: Value | None = None


_Histogram = list[tuple[_ValueRange, int]]


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> list[Value | None]:
    """Compute linearly interpolated quantiles of one column; see ``exact_quantiles_of``."""
    return exact_quantiles_of(df, {column: col(column)}, probabilities, weight)[column]


def exact_quantiles_of(
    df: DataFrame,
    measures: Mapping[str, Column],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[Value | None]]:
    """Compute linearly interpolated quantiles for measures of the same type, in shared passes.

    Null and NaN are ignored, and a measure with no values returns None for every quantile. Decimal
    inputs produce exact decimal results. ``weight`` names a frequency weight column.
    ``df`` is scanned once per pass, so materialize it first if it is expensive to compute.
    """

    def build_histograms(ranges: set[_ValueRange]) -> dict[_ValueRange, _Histogram]:
        return _count_buckets(df, measures, list(ranges), weight)

    initial_histograms = build_histograms({_ValueRange(name) for name in measures})
    positions, searches = {}, {}
    for value_range, histogram in initial_histograms.items():
        last_rank = sum(count for _, count in histogram) - 1
        positions[value_range.measure] = [
            last_rank * Decimal(str(p)) for p in probabilities
        ]
        for position in positions[value_range.measure]:
            for rank in (math.floor(position), math.ceil(position)):
                searches[value_range.measure, rank] = _find_rank(histogram, rank)

    while unresolved := {
        bucket for bucket, _ in searches.values() if bucket.low != bucket.high
    }:
        refined_histograms = build_histograms(unresolved)
        for target, (value_range, rank) in searches.items():
            if value_range in unresolved:
                searches[target] = _find_rank(refined_histograms[value_range], rank)

    def quantile_at(name: str, position: Decimal) -> Value:
        lower = searches[name, math.floor(position)][0].low
        upper = searches[name, math.ceil(position)][0].low
        return _interpolate(lower, upper, position % 1)

    quantiles = {
        name: [quantile_at(name, pos) for pos in targets]
        for name, targets in positions.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in measures}


def _count_buckets(
    df: DataFrame,
    measures: Mapping[str, Column],
    ranges: Sequence[_ValueRange],
    weight: str | None,
) -> dict[_ValueRange, _Histogram]:
    """Build a histogram for each range in one pass. Bucket indexes are non-decreasing in value."""
    values = df.select(
        posexplode(
            array(*(measures[value_range.measure] for value_range in ranges))
        ).alias("span", "value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    )
    value = col("value")
    if ranges[0].low is None:
        double_value = value.cast("double")
        in_range = value.isNotNull() & ~isnan(double_value)
        scaled = signum(double_value) * log1p(F.abs(double_value)) * LOG_BUCKETS
    else:
        low = get(lit([value_range.low for value_range in ranges]), "span")
        high = get(lit([value_range.high for value_range in ranges]), "span")
        in_range = value.between(low, high)
        scaled = safe_divide(value - low, high - low) * LINEAR_BUCKETS
    buckets = (
        values.filter(in_range)
        .groupBy("span", floor(scaled))
        .agg(F.min(value), F.max(value), F.sum("weight"))
    )
    histograms = defaultdict(list)
    for index, _, min_value, max_value, count in sorted(buckets.collect()):
        histograms[ranges[index]].append(
            (_ValueRange(ranges[index].measure, min_value, max_value), count)
        )
    return histograms


def _find_rank(histogram: _Histogram, rank: int) -> tuple[_ValueRange, int]:
    """Return the bucket containing the zero-based ``rank`` and the rank within that bucket."""
    for bucket, count in histogram:
        if rank < count:
            return bucket, rank
        rank -= count
    raise RuntimeError("The rows changed between two passes of a quantile search")


def _interpolate(lower: Value, upper: Value, fraction: Decimal) -> Value:
    if lower == upper:
        return lower
    return lower + (upper - lower) * (
        float(fraction) if isinstance(lower, float) else fraction
    )

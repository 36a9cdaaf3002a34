"""Skew-tolerant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. Here only non-hot keys take that path. Rows
of hot keys are range-partitioned by sort order into blocks that are processed in parallel: running
aggregates are combined with the aggregate of the preceding blocks, and functions such as lag and
lead read neighbouring rows that are replicated across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from winback.functions.numbers import integer_divide
from winback.operators.skew import HotKeys
from winback.sources.scratch import materialize

# The 1-based row number within each key.
POSITION_COLUMN = "position"

_BLOCK_COLUMN = "_block"

SortColumns = Sequence[Column | str]
WindowColumnsFactory = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` from a key's first row through the current row, ignoring nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count(value: Column) -> RunningAggregate:
    """Return a running count of non-null values."""
    return running_sum(value.isNotNull().cast("bigint"))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, greatest)


def with_sequence_columns(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: SortColumns,
    *,
    running: Mapping[str, RunningAggregate] | None = None,
    nearby: WindowColumnsFactory | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add ``POSITION_COLUMN`` and the given window columns to every row.

    Args:
        hot_keys: The partition key columns and their hot values.
        order_by: The sort order within a key. It should order each key's rows without ties.
        running: Running aggregates, keyed by output column name.
        nearby: Builds additional columns from the ordered window. They may use ``POSITION_COLUMN``
            and the running aggregates, and read at most ``reach`` preceding or following rows.
    """
    running = {POSITION_COLUMN: running_count(lit(1)), **(running or {})}
    window = Window.partitionBy(*hot_keys.columns).orderBy(*order_by)
    non_hot_df = df if hot_keys.matches is None else df.filter(~hot_keys.matches)
    non_hot_df = _with_running_aggregates(non_hot_df, window, running)
    if nearby:
        non_hot_df = non_hot_df.withColumns(nearby(window))
    if hot_keys.matches is None:
        return non_hot_df
    hot_df = _with_running_aggregates_by_block(
        df.filter(hot_keys.matches), hot_keys.columns, order_by, running
    )
    if nearby:
        hot_df = _with_window_columns_by_block(hot_df, hot_keys, nearby, reach)
    return non_hot_df.unionByName(hot_df)


def with_global_row_number(df: DataFrame, order_by: SortColumns) -> DataFrame:
    """Add ``POSITION_COLUMN`` as a global row number without shuffling to a single partition."""
    return _with_running_aggregates_by_block(
        df, (), order_by, {POSITION_COLUMN: running_count(lit(1))}
    )


def _with_running_aggregates(
    df: DataFrame, window: WindowSpec, running: Mapping[str, RunningAggregate]
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in running.items()
        }
    )


def _with_running_aggregates_by_block(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortColumns,
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range partition boundaries are non-deterministic, so materialize the blocks before reuse.
    block_id = struct(
        struct(lit(0), *key_cols).alias("key"), spark_partition_id().alias("number")
    )
    blocks = materialize(
        df.repartitionByRange(*key_cols, *order_by).withColumn(_BLOCK_COLUMN, block_id)
    )

    block_totals = blocks.groupBy(_BLOCK_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in running.items())
    )
    prefix_window = (
        Window.partitionBy(f"{_BLOCK_COLUMN}.key")
        .orderBy(f"{_BLOCK_COLUMN}.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        agg.aggregate(col(name)).over(prefix_window).alias(name)
        for name, agg in running.items()
    ]
    # Small enough to broadcast: at most one row per shuffle partition plus one per hot key.
    prefix_df = broadcast(
        block_totals.select(_BLOCK_COLUMN, struct(*prefix_cols).alias("_before"))
    )

    partial_df = _with_running_aggregates(
        blocks, Window.partitionBy(_BLOCK_COLUMN).orderBy(*order_by), running
    )
    combined_cols = {
        name: agg.combine(col("_before")[name], col(name))
        for name, agg in running.items()
    }
    return (
        partial_df.join(prefix_df, _BLOCK_COLUMN)
        .withColumns(combined_cols)
        .drop(_BLOCK_COLUMN, "_before")
    )


def _with_window_columns_by_block(
    df: DataFrame, hot_keys: HotKeys, nearby: WindowColumnsFactory, reach: int
) -> DataFrame:
    def block_at(offset: int) -> Column:
        return integer_divide(col(POSITION_COLUMN) + offset, hot_keys.rows_per_task)

    replicated_df = df.withColumn(
        _BLOCK_COLUMN, explode(sequence(block_at(-reach), block_at(reach)))
    )
    window = Window.partitionBy(*hot_keys.columns, _BLOCK_COLUMN).orderBy(
        POSITION_COLUMN
    )
    return (
        replicated_df.withColumns(nearby(window))
        .filter(col(_BLOCK_COLUMN) == block_at(0))
        .drop(_BLOCK_COLUMN)
    )

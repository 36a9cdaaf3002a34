"""Join helpers for skewed keys.

Adaptive query execution (AQE) handles skewed joins only if both sides come directly from a
shuffle, and never splits the right side of a left join. These helpers cover the other cases.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from winback.functions.numbers import integer_divide
from winback.operators.skew import HotKeys
from winback.sources.scratch import materialize

SALT_COLUMN = "_salt"
_BIN_COLUMN = "_slot"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by_key(column: str, **tables: DataFrame) -> DataFrame:
    """Return one row per value of ``column``, with its row count in each named table.

    This replaces an outer or anti join on ids with a single shuffle of partial counts.
    """
    tagged = union_all(
        table.select(column, lit(index).alias("source"))
        for index, table in enumerate(tables.values())
    )
    counts = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return tagged.groupBy(column).agg(*counts)


def find_unmatched_parent_keys(
    parents: DataFrame, children: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values of ``column`` in ``parents`` that have no match in ``children``.

    Appending them to ``children`` as placeholder rows lets an inner join replace a left join.
    """
    counts = count_by_key(column, parents=parents, children=children)
    return counts.filter(col("children") == 0).select(column)


def salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, hot_keys: HotKeys, by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of an inner or left join, returning both sides and the join keys.

    Fact rows with a hot key are salted by a hash of the ``by`` columns, such as their primary key.
    The matching lookup rows are replicated once per salt value.
    """
    if hot_keys.matches is None:
        return facts, lookup, list(hot_keys.columns)
    num_salts = hot_keys.shares.cast("bigint")
    salted_facts = facts.withColumn(SALT_COLUMN, pmod(xxhash64(*by), num_salts))
    salted_lookup = lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts, salted_lookup, [*hot_keys.columns, SALT_COLUMN]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    *,
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``facts`` to a ``lookup`` with few rows per key; see ``salt_hot_keys``."""
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    salted_facts, salted_lookup, join_keys = salt_hot_keys(facts, lookup, hot_keys, by)
    # Force a sort-merge join when salted: Spark estimates the lookup's size from before
    # replication, so it could broadcast far more data than expected.
    return salted_facts.join(
        salted_lookup.hint("merge") if SALT_COLUMN in join_keys else salted_lookup,
        join_keys,
        how,
    ).drop(SALT_COLUMN)


@dataclass(frozen=True)
class RangeBins:
    """Range join binning: integers map to bins of size ``width``, indexed modulo ``count``.

    Because indexes wrap around, even an open-ended interval covers at most ``count`` bins.
    ``only`` is an optional predicate on the join key; keys that do not match use a single bin.
    """

    width: int
    count: int
    only: Column | None = None


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    at: Column,
    start: Column,
    end: Column,
    slots: RangeBins,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Inner or left join each point to the intervals that share its key and contain it.

    ``at`` is an integer expression on ``points``; ``start`` and ``end`` are inclusive bounds on
    ``intervals``. A null ``end`` means open-ended. The bin is part of the equi-join key, so a point
    is compared only with the intervals in its bin rather than all intervals for its key. The binned
    intervals are materialized first so that Spark decides whether to broadcast by their actual size.
    """
    num_bins = when(
        lit(True) if slots.only is None else slots.only, slots.count
    ).otherwise(1)

    def bin_index(position: Column) -> Column:
        return integer_divide(position, slots.width)

    covered_bins = sequence(
        bin_index(start), least(bin_index(end), bin_index(start) + num_bins - 1)
    )
    binned_intervals = materialize(
        intervals.filter(start <= coalesce(end, start))
        .withColumn(_BIN_COLUMN, explode(covered_bins))
        .withColumn(_BIN_COLUMN, pmod(_BIN_COLUMN, num_bins))
    )
    key_aliases = {name: f"_interval_{name}" for name in (*on, _BIN_COLUMN)}
    conditions = [
        col(left_key) == col(right_key) for left_key, right_key in key_aliases.items()
    ]
    conditions.append(at.between(start, coalesce(end, at)))
    return (
        points.withColumn(_BIN_COLUMN, pmod(bin_index(at), num_bins))
        .join(binned_intervals.withColumnsRenamed(key_aliases), conditions, how)
        .drop(_BIN_COLUMN, *key_aliases.values())
    )

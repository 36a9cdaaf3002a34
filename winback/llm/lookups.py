"""Skew-aware join and sampling helpers that never broadcast or collect unbounded data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

from winback.defaults import SEED
from winback.operators.joins import salted_join
from winback.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from winback.runtime import get_shuffle_partitions

# A key is salted once it has this many rows and fills an average partition. The minimum is low
# because joined rows may include document text.
HOT_KEY_MIN_ROWS = 500

# Broadcast up to this many keys to avoid shuffling the other side of the join.
MAX_BROADCAST_KEYS = 1_000_000


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, *, by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup`` on ``key``, salting hot keys with column ``by``."""
    spark = df.sparkSession
    default_threshold = max(
        df.count() // get_shuffle_partitions(spark), HOT_KEY_MIN_ROWS
    )
    hot_keys = find_hot_keys(
        df, [key], int(spark.conf.get(HOT_KEY_ROWS_CONF, str(default_threshold)))
    )
    return salted_join(df, lookup, hot_keys, by=[by], how=how)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, *, by: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a narrow table of its own aggregates per ``key``.

    The summary has no more rows than ``df``, so the count of ``df`` decides whether to broadcast.
    """
    if can_broadcast(df):
        return df.join(broadcast(summary), key, how)
    return skew_join(df, summary, key, by=by, how=how)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if its row count is small enough."""
    return broadcast(keys) if can_broadcast(keys) else keys


def bounded_sample(
    df: DataFrame, size: int, key: str, total: int | None = None
) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows for model fitting, independent of partitioning."""
    total = df.count() if total is None else total
    uniform = shiftrightunsigned(xxhash64(lit(SEED), key), 11) / float(1 << 53)
    # Pre-filter so that each task does not send its own top ``size`` rows to the final sort.
    candidates = df.filter(uniform * total < 2 * size + 100)
    return candidates.orderBy(uniform, *df.columns).limit(size)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is within the broadcast row limit."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return not threshold.startswith("-") and df.count() <= MAX_BROADCAST_KEYS

"""Skew detection: find hot keys with too many rows for one task, such as a shared guest account."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from winback.defaults import SEED
from winback.functions.shapes import case_when
from winback.runtime import get_shuffle_partitions

# Session config that sets a fixed row count at which a key is split across tasks.
HOT_KEY_ROWS_CONF = "spark.winback.hotKeyRows"

# By default, a key is hot if it has at least this many rows and fills an average shuffle partition.
# Smaller keys do not cause straggler tasks, so splitting them would only add overhead.
MIN_HOT_KEY_ROWS = 20_000

# Cap on the number of hot keys. Any key beyond the cap holds less than 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 2_000

# Expected number of sampled rows for a key at the threshold.
_SAMPLE_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key.

    They only affect how an operator partitions its work. Every row is processed either way, so a
    false positive or false negative changes the runtime but never the result.

    Attributes:
        columns: The key columns.
        matches: A predicate that is true for rows with a hot key; None if there are no hot keys.
        rows_per_task: The number of rows of one key assigned to each task.
        shares: The number of tasks a row's key is split across, scaled to that key's row count.
    """

    columns: tuple[str, ...]
    matches: Column | None
    rows_per_task: int
    shares: Column

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Drop duplicate hot-key rows, which tie in any sort, without shuffling the other rows."""
        if self.matches is None:
            return df
        return df.filter(~self.matches).unionByName(df.filter(self.matches).distinct())


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Detect hot keys by sampling, as Spark does for range partitioning.

    ``min_rows`` overrides the hot-key threshold. This triggers a Spark job over the key columns, so
    pass a source table rather than a DataFrame that is expensive to compute.
    """
    spark = df.sparkSession
    fixed_threshold = min_rows or int(spark.conf.get(HOT_KEY_ROWS_CONF, "0"))
    min_count = fixed_threshold or MIN_HOT_KEY_ROWS
    num_partitions = get_shuffle_partitions(spark)
    # Cast so that a key gets the same hash in tables that store it in a narrower type.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    key_counts = _estimate_key_counts(df.select(*key_cols), key_hash, min_count)
    threshold = fixed_threshold or max(
        min_count, key_counts.get(None, 0) / num_partitions
    )
    hot_counts = {
        key: count
        for key, count in key_counts.items()
        if key is not None and count >= threshold
    }
    if not hot_counts:
        return HotKeys(tuple(key_cols), None, min_count, lit(1))
    # Powers of two keep the CASE expression short. Total splits stay under 4x the partition count.
    keys_by_splits = defaultdict(list)
    for key, count in hot_counts.items():
        keys_by_splits[2 << math.ceil(math.log2(count / threshold))].append(key)
    num_splits = case_when(
        ((key_hash.isin(keys), n) for n, keys in keys_by_splits.items()), 1
    )
    return HotKeys(
        tuple(key_cols), key_hash.isin(list(hot_counts)), min_count, num_splits
    )


def _estimate_key_counts(
    df: DataFrame, key_hash: Column, min_count: int
) -> dict[int | None, float]:
    """Estimate row counts of the largest keys that reach ``min_count``; None maps to the total."""
    fraction = min(1.0, _SAMPLE_ROWS / min_count)
    top_keys = (
        df.sample(fraction, SEED)
        .select(key_hash.alias("digest"))
        .rollup("digest")
        .agg((F.count("*") / fraction).alias("size"))
        .filter(col("size") >= min_count)
        .orderBy(desc("size"))
    )
    return dict(top_keys.take(MAX_HOT_KEYS + 1))

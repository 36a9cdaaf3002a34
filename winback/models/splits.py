"""Deterministic train/test splits based on a seeded hash of the customer ID.

The hash depends only on the seed and the ID, so splits are stable across row order,
partitioning and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from winback.defaults import SEED, TEST_FRACTION
from winback.functions.shapes import map_lookup
from winback.operators.quantiles import exact_quantiles_of

_HASH_BUCKETS = 2**53


def random_split(
    customers: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column that is 'test' with probability ``test_fraction``, else 'train'."""
    return _with_split(customers, _uniform_hash(seed) < test_fraction)


def stratified_split(
    customers: DataFrame,
    label_col: str,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add a ``split`` column stratified by the binary (0/1) ``label_col``.

    The test set gets ``test_fraction`` of each class, to within one row. Each class is split at
    the exact quantile of its hash values, which avoids sorting or shuffling the rows.
    """
    hashes_by_label = {
        str(label): when(col(label_col) == label, _uniform_hash(seed))
        for label in (0, 1)
    }
    quantiles = exact_quantiles_of(customers, hashes_by_label, [test_fraction])
    thresholds = {int(label): threshold for label, [threshold] in quantiles.items()}
    return _with_split(
        customers, _uniform_hash(seed) < map_lookup(col(label_col), thresholds)
    )


def get_train_rows(customers: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return customers.filter(col("split") == "train")


def get_test_rows(customers: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return customers.filter(col("split") == "test")


def _uniform_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "customer_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def _with_split(customers: DataFrame, is_test: Column) -> DataFrame:
    return customers.withColumn("split", when(is_test, "test").otherwise("train"))

"""Exact quantiles match a sort-based reference implementation."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from winback.operators.quantiles import exact_quantiles, exact_quantiles_of
from winback.runtime import create_local_dataframe

PROBABILITIES = (0, 0.4, 0.5, 0.8, 0.99, 1)


def reference_quantile(values, probability):
    sorted_values = sorted(values)
    rank = (len(values) - 1) * Decimal(str(probability))
    lower = sorted_values[int(rank)]
    upper = sorted_values[min(int(rank) + 1, len(values) - 1)]
    return lower + (upper - lower) * (rank % 1)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([0, -5_000, 10**17]),
    st.lists(
        st.tuples(st.integers(-(10**5), 10**5), st.integers(1, 9)),
        min_size=1,
        max_size=60,
    ),
)
def test_weighted_decimal_quantiles_are_exact(spark, offset, entries):
    rows = [(Decimal(offset + cents) / 100, weight) for cents, weight in entries]
    amounts_df = create_local_dataframe(
        spark, [*rows, (None, 5)], "amount decimal(18,2), copies bigint"
    )
    expanded_amounts = [amount for amount, weight in rows for _ in range(weight)]
    actual = exact_quantiles(amounts_df, "amount", PROBABILITIES, weight="copies")
    assert actual == [reference_quantile(expanded_amounts, p) for p in PROBABILITIES]


def test_multi_column_quantiles_handle_extreme_double_distributions(spark):
    rng, size = np.random.default_rng(1), 30_000
    columns = {
        "crowded": 1 + rng.random(size) ** 9 * 1e-9,
        "scattered": rng.normal(size=size) * 10.0 ** rng.integers(-40, 40, size),
        "one_third_equal": np.where(np.arange(size) % 3 == 0, 0.5, rng.random(size)),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_local_dataframe(spark, list(zip(*columns.values())), schema)
    actual = exact_quantiles_of(
        df, {name: col(name) for name in columns}, PROBABILITIES
    )
    for name, values in columns.items():
        expected = [
            float(reference_quantile(list(map(Decimal, values)), p))
            for p in PROBABILITIES
        ]
        assert actual[name] == pytest.approx(expected, rel=1e-14, abs=0)


def test_quantiles_ignore_null_and_nan(spark):
    rows = [
        (None, 1.0),
        (float("nan"), float("nan")),
        (None, 2.0),
        (None, float("inf")),
    ]
    df = create_local_dataframe(spark, rows, "nothing double, something double")
    actual = exact_quantiles_of(
        df, {name: col(name) for name in df.columns}, [0.25, 0.5, 1]
    )
    assert actual == {"nothing": [None] * 3, "something": [1.5, 2.0, float("inf")]}

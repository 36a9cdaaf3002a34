"""Test helpers for building small shop datasets and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from winback.defaults import AS_OF
from winback.sources import schemas

SHOP_TABLES = (*schemas.CORE_TABLES, schemas.PURCHASES, schemas.CAMPAIGN_COSTS)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}
TEXT_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}

# Defaults for columns omitted from a test record. Columns not listed here default to null.
DEFAULT_VALUES = {
    "customer_segment": "mid_value",
    "account_status": "active",
    "order_status": "delivered",
    "order_value": "10.00",
    "payment_method": "wallet",
    "_batch_date": AS_OF,
}


def days_ago(days):
    return AS_OF - timedelta(days=days)


def to_arrow(spec, records):
    """Build an Arrow table with the source schema from dicts. Dates and amounts may be strings."""
    columns = {}
    for name, data_type in spec.delivered_columns.items():
        parse = TEXT_PARSERS.get(data_type.partition("(")[0], str)
        values = [record.get(name, DEFAULT_VALUES.get(name)) for record in records]
        parsed_values = [
            parse(value) if isinstance(value, str) else value for value in values
        ]
        columns[name] = pa.array(parsed_values, ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark, spec, records):
    return spark.createDataFrame(to_arrow(spec, records), spec.delivered_schema)


def make_records(columns, *rows):
    """Build a list of dicts from space-separated column names and rows of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_shop_tables(folder, **tables):
    """Write the given tables to `folder` as Parquet. Omitted shop tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in {spec.name for spec in SHOP_TABLES} | set(tables):
        table = to_arrow(schemas.TABLES[name], tables.get(name, []))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def run_sql(query, data_dir):
    """Run a DuckDB query against the shop tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for spec in SHOP_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_matches_sql(df, query, data_dir):
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Only doubles get a tolerance."""
    fields = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert fields[0] == fields[1], f"{fields[0]} is not {fields[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.rdd.coalesce(1).map(lambda row: read_counter.add(1) or row).toDF(df.schema),
        read_counter,
    )


def brute_force_auc(labels, scores):
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as half."""
    labels = pd.Series(labels).to_numpy()
    scores = pd.Series(scores).to_numpy()
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@contextmanager
def session_settings(spark, settings):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted

"""Coerce raw source rows to the warehouse schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from winback.functions.parsing import parse_text
from winback.functions.shapes import case_when
from winback.sources.schemas import INTERNAL_PREFIX, TableSpec


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns, identified by ``INTERNAL_PREFIX``."""
    return df.drop(*(name for name in df.columns if name.startswith(INTERNAL_PREFIX)))


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns in ``spec``, cast them to their declared types and fill nulls with defaults.

    Values that cannot be parsed or cast become null instead of failing the job. No rows are dropped.
    """
    source_types = dict(df.dtypes)

    def coerce_column(name: str, dtype: str) -> Column:
        value = col(name)
        if source_types[name] != dtype:
            value = (
                parse_text(value, dtype)
                if source_types[name] == "string"
                else value.try_cast(dtype)
            )
        if name in spec.defaults:
            value = coalesce(value, lit(spec.defaults[name]).cast(dtype))
        return value.alias(name)

    return df.select(
        *(coerce_column(name, dtype) for name, dtype in spec.columns.items())
    )


def is_incomplete(required: Sequence[str]) -> Column:
    """Return whether any ``required`` column is null, in a form Parquet can use to skip row groups."""
    return reduce(lambda acc, name: acc | col(name).isNull(), required, lit(False))


def first_missing_column(required: Sequence[str]) -> Column:
    """Return the name of the first null ``required`` column, or null if the row is complete."""
    return case_when((col(name).isNull(), name) for name in required)

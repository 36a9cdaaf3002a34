"""Expression builders for CASE WHEN chains, static lookups and inline rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_zip, inline, lit, when


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first matching case, or ``otherwise`` if none match."""
    expr = when(lit(False), otherwise)
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def map_lookup(
    key: Column, mapping: Mapping[object, object], otherwise: object = None
) -> Column:
    """Look up ``key`` in a small, static mapping, defaulting to ``otherwise``."""
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), otherwise
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per record. Values may be columns, aggregates or literals."""
    records = list(records)
    columns = (array(*(lit(record[name]) for record in records)) for name in records[0])
    return inline(arrays_zip(*columns)).alias(*records[0])

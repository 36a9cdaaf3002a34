"""Strict parsing of strings into warehouse types. Malformed values yield null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted format per data type. Spark's casts are more lenient, accepting '2023', '1e3' or 'y'.
_PATTERNS_BY_TYPE = {
    "date": rf"{_DATE_PATTERN}( {_TIME_PATTERN})?",
    "timestamp_ntz": rf"{_DATE_PATTERN}([ T]{_TIME_PATTERN}(\.[0-9]{{1,6}})?)?",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "bigint": r"[+-]?[0-9]+",
    "int": r"[+-]?[0-9]+",
    "boolean": r"(?i)true|false",
}


def parse_text(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, ignoring leading and trailing spaces.

    A date may include a time component, which is dropped. Decimals are rounded to the target scale,
    with ties away from zero. Invalid dates and numbers that overflow the type yield null.
    """
    trimmed = trim(text)
    pattern = _PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    return when(trimmed.rlike(rf"\A({pattern})\z"), trimmed.try_cast(data_type))

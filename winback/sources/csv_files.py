"""CSV readers and writers configured for lossless round trips."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from winback.sources import files
from winback.sources.schemas import EXTRACT_COLUMNS, to_ddl

# Multiline CSV files are not splittable, so limit their size to keep reads parallel.
MAX_ROWS_PER_FILE = 250_000

# Use RFC 4180 quoting, and preserve surrounding whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ExtractError(RuntimeError):
    """The master extract is missing or is not a CSV file with the expected schema."""


def write_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write ``df`` as CSV files with a header, overwriting any previous export in ``folder``."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    writer = writer.options(**_CSV_OPTIONS, lineSep="\n", compression=compression)
    writer.csv(files.claim(df.sparkSession, folder))


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV file or folder. Bad headers and malformed rows fail instead of yielding nulls."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the master extract, failing fast with ``ExtractError`` if missing or unreadable."""
    if not files.exists(spark, path):
        raise ExtractError(f"There is no master extract at {path}")
    try:
        extract_df = read_csv(spark, path, to_ddl(EXTRACT_COLUMNS))
        has_input = extract_df.first() is not None or extract_df.inputFiles()
    except (PySparkException, Py4JJavaError) as error:
        raise ExtractError(f"The master extract at {path} cannot be read") from error
    if not has_input:
        raise ExtractError(f"There is no master extract at {path}")
    return extract_df

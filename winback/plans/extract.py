"""Jobs that build, profile and clean the master extract."""

from pyspark.sql import DataFrame, SparkSession

from winback.operators import profiling
from winback.operators.cleaning import clean_extract
from winback.operators.extract import (
    BundledExtract,
    build_counted_extract,
    build_extract,
    build_extract_asof,
    build_weighted_null_patterns,
)
from winback.reporting import report
from winback.sources import files
from winback.sources.csv_files import read_extract_csv, write_csv
from winback.sources.scratch import resolve_output_path
from winback.sources.shop import Shop

PREVIEW_ROWS = 3


def export_extract(shop: Shop, output_dir: str | None = None) -> str:
    """Write the extract as CSV to ``<output_dir>/master_extract_csv`` and return that path.

    The rows are highly repetitive, so the files are gzipped. This does not reduce read parallelism,
    since each file is read by a single task regardless of compression.
    """
    path = resolve_output_path(shop.spark, output_dir, "master_extract_csv")
    write_csv(build_extract(shop), path, compression="gzip")
    return path


def master_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the denormalized extract of customers, orders, items, products, prices and promotions.

    Writes Parquet to ``<output_dir>/master_extract``, overwriting any previous extract. Each order
    item fans out to one row per historical product price; ``master_extract_asof`` avoids this.
    """
    extract = build_extract(Shop.from_folder(spark, data_dir))
    path = files.claim(spark, resolve_output_path(spark, output_dir, "master_extract"))
    extract.write.mode("overwrite").parquet(path)
    return spark.read.schema(extract.schema).parquet(path)


def master_extract_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized extract with only the price in effect on each order date."""
    return build_extract_asof(Shop.from_folder(spark, data_dir))


def master_csv_overview(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the extract through CSV and summarize its size, date range and order statuses.

    Logs the schema and a preview of the first rows.
    """
    extract = read_extract_csv(
        spark, export_extract(Shop.from_folder(spark, data_dir), output_dir)
    )
    preview = extract.limit(PREVIEW_ROWS)
    report({"column types": profiling.describe_schema(extract), "first rows": preview})
    return profiling.summarize_extract(extract)


def master_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extract: type category, null count and null percentage."""
    null_patterns = build_weighted_null_patterns(Shop.from_folder(spark, data_dir))
    return profiling.count_missing_values(null_patterns, weight="copies")


def master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extract and drop outliers and rows with missing or invalid amounts.

    The price fan-out is deferred until after cleaning to avoid shuffling the expanded rows.
    """
    extract = BundledExtract.of(Shop.from_folder(spark, data_dir))
    return extract.distinct_rows(clean_extract(extract.counted).rows)


def master_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule removes from the extract."""
    extract = build_counted_extract(Shop.from_folder(spark, data_dir))
    return clean_extract(extract, keep=["order_value"]).audit()

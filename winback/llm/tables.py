"""Readers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, spark_partition_id

from winback.sources import files

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few input splits to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= n_cores:
        return docs
    # This scan reads no columns and excludes file splits that have no Parquet row group.
    n_nonempty_partitions = docs.select(spark_partition_id()).distinct().count()
    return docs.repartition(n_cores) if n_nonempty_partitions < n_cores else docs


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, assigned by hashing ``doc_id``."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)

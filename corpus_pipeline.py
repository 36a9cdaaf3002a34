"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the data directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from winback.llm import stages
from winback.llm.tables import read_table
from winback.sources.scratch import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_shared_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("mixing", stages.mix_sources),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized to shared storage as Parquet and read back by the next
    stage, so losing an executor only triggers recomputation within the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

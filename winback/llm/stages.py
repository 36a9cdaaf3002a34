"""Corpus pipeline stages. Each uses one operator to filter or transform the documents.

Every stage accepts empty input and passes extra columns through unchanged, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from winback.llm import bpe, language_id, line_dedup, minhash, mixing
from winback.llm.tasks import sanitize_text
from winback.llm.vocabulary import (
    ENCODING_TOKENIZER,
    Vocabulary,
    resolve_tokenizer_path,
)
from winback.runtime import repartition_if_needed


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no clear primary language, using a model trained on rows with a ``lang``.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not
    exclude a row, and duplicate rows are either all kept or all dropped.
    """
    docs = repartition_if_needed(docs, docs)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and update ``n_chars``.

    Documents with no remaining lines are dropped. Documents with no lines removed are unchanged,
    even if their text or id is null. Duplicate rows are treated identically.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped = line_dedup.deduplicate_lines(packed)
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_dropped") > 0, n_chars).otherwise(
            columns["n_chars"]
        )
    remaining = deduped.filter("n_dropped < n_lines")
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Documents with no words or a null id are kept. Rows that share an id are deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its share of the default mix.

    A document sampled twice produces two identical rows. A null source is treated as its own
    source, and null text counts as zero words.
    """
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` flag.

    Existing columns with these names are overwritten. Null text is treated as empty, and duplicate
    rows are preserved.
    """
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    packed = docs.select("text", struct("*").dropFields("text").alias("row"))
    tokenized = bpe.round_trip(packed, vocabulary)
    columns = {name: col("row")[name] for name in docs.columns if name != "text"} | {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == sanitize_text(),
    }
    return tokenized.select(*(column.alias(name) for name, column in columns.items()))

"""Queries that run each corpus operator on a full table, returning a summary row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from winback.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    minhash,
    mixing,
    toxicity,
)
from winback.llm.neighbours import nearest_neighbours
from winback.llm.tables import is_held_out, read_documents, read_table
from winback.llm.token_counts import count_tokens
from winback.llm.vocabulary import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    Vocabulary,
    resolve_tokenizer_path,
)

CONTEXT_TOKENS = 2048
QUERY_ID_MODULUS = 20
TOXICITY_THRESHOLD = 0.3


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both outputs."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and mark each cluster's first as kept."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of the 75% training split and score all documents."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on the 75% training split and classify all documents."""
    docs = read_documents(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("proportions").alias("n_languages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a two-epoch mix of 150% of the word count, with source weights cycling 3, 1, 2."""
    plan = mixing.plan_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    vocabulary = Vocabulary.from_file(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard >= 0.8 and mark each cluster's first as kept."""
    docs = read_documents(spark, data_dir)
    return minhash.find_near_duplicates(docs, minhash.SimilarityConfig(shingle_words=2))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document; return line counts and a hash of the cleaned text."""
    deduped = line_dedup.deduplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))

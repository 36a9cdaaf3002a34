"""Small test corpora and helpers. All texts are synthetic, and some are deliberately malformed."""

import duckdb

from tests.support import assert_same_table
from winback.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's they're we'll I'd 'S ''ll '",
    "two  spaces   three\n\n\nbreaks \n mixed no-break em\x1cseparator\x85next ",
    "<|endoftext|>a<|endoftext|><|startoftext|> <|endoftext <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ é ́ 한국어 한 日本語のテキスト",
    "🙂👨‍👩‍👧 𝔘𝔫𝔦 \U000323b0 \U0010ffff \x00\x7f � ﻿",
    "12345 ٤٢ ½ 3.14e-7 $$$ ------------------------------------------ aaaaaaaaaaaaaaaaaaaaaaa",
    "ab" * 9_000 + " " * 20_000 + "=" * 3_001,
    "A very long text goes on and on, as it's made to. " * 3_000,
)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def generate_random_words(rng, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def brute_force_components(nodes, edges):
    """Map each node to the smallest ID in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def assert_matches_sql(result_df, query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_table(result_df.toArrow(), connection.sql(query).to_arrow_table())

"""Tests that encoding, decoding and token counts exactly match the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_sorted_rows
from winback.llm import bpe, queries
from winback.llm.token_counts import TokenCounter, count_tokens
from winback.llm.vocabulary import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    Vocabulary,
    resolve_tokenizer_path,
)

FRAGMENTS = [*" \n\t'slrevA1.=é🙂", "  ", "'ll", "the", "<|endoftext|>", "<|endof", "́"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabularies():
    names = (ENCODING_TOKENIZER, COUNTING_TOKENIZER)
    return {name: Vocabulary.from_file(resolve_tokenizer_path(name)) for name in names}


@pytest.fixture(scope="module")
def library(vocabularies):
    return {
        name: Tokenizer.from_file(resolve_tokenizer_path(name)) for name in vocabularies
    }


@pytest.fixture(scope="module")
def ids_of(library):
    def encode(text, name=ENCODING_TOKENIZER):
        return library[name].encode(text or "", add_special_tokens=False).ids

    return encode


@pytest.fixture(scope="module")
def table(vocabularies):
    return bpe.MergeTable(vocabularies[ENCODING_TOKENIZER])


@pytest.fixture(scope="module")
def counters(vocabularies):
    return {name: TokenCounter(vocabulary) for name, vocabulary in vocabularies.items()}


def encode_in_chunks(merge_table, text, chunk_size):
    """Encode ``chunk_size`` characters at a time and return the token IDs and peak buffer size."""
    encoder = bpe.StreamEncoder(merge_table)
    ids = []
    max_buffered = 0
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size]).tolist()
        max_buffered = max(max_buffered, encoder.waiting)
    return ids + encoder.feed("", final=True).tolist(), max_buffered


def write_tokenizer_with_merges(output_dir, merges):
    """Write a byte-level tokenizer file with only the given merges and return its path."""
    spec = json.loads(Path(resolve_tokenizer_path(ENCODING_TOKENIZER)).read_text())
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1]
    tokens += ["".join(pair) for pair in merges]
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    path = output_dir / "tokenizer.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    return str(path)


@settings(max_examples=400, deadline=None)
@given(text=TEXT_STRATEGY, step=st.integers(1, 20))
def test_encoding_is_independent_of_chunk_boundaries(table, ids_of, text, step):
    assert encode_in_chunks(table, text, step)[0] == ids_of(text)


@pytest.mark.parametrize(
    "alphabet", ["etaoinshr", "a", "0123", " \n", "-=.", "日本語の"]
)
def test_encodes_very_long_word_in_constant_memory(table, ids_of, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=8 * table.window)) + " end"
    ids, max_buffered = encode_in_chunks(table, text, 97)
    assert ids == ids_of(text)
    assert max_buffered <= table.window + table.longest_special + 3


def test_lookahead_equals_merge_chain_length(tmp_path):
    # Every earlier merge depends on whether an "f" follows.
    path = write_tokenizer_with_merges(
        tmp_path, [["e", "f"], ["d", "e"], ["c", "d"], ["b", "c"], ["a", "b"]]
    )
    merge_table = bpe.MergeTable(Vocabulary.from_file(path))
    library = Tokenizer.from_file(path)
    assert library.encode("abcde").tokens[0] != library.encode("abcdef").tokens[0]
    assert merge_table.lookahead == 5
    text = "".join(random.Random(2).choices(["abcde", "abcdef", "bcd", "f"], k=300))
    assert encode_in_chunks(merge_table, text, 1)[0] == library.encode(text).ids


def test_rejects_unsupported_tokenizers(tmp_path, vocabularies):
    with pytest.raises(ValueError, match="rank before"):
        Vocabulary.from_file(
            write_tokenizer_with_merges(tmp_path, [["ab", "c"], ["a", "b"]])
        )
    with pytest.raises(ValueError, match="keeps text as it is"):
        bpe.MergeTable(vocabularies[COUNTING_TOKENIZER])


@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_000, 50_300), max_size=12))
def test_decoder_matches_library_on_invalid_utf8(vocabularies, library, ids):
    decoder = bpe.StreamDecoder(
        np.array(vocabularies[ENCODING_TOKENIZER].spellings, object)
    )
    parts = [decoder.feed(np.array([token_id])) for token_id in ids]
    text = "".join(parts) + decoder.feed(np.array([], int), final=True)
    assert text == library[ENCODING_TOKENIZER].decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_token_counts_match_library(counters, ids_of, texts):
    for name, counter in counters.items():
        counts = counter.count(pa.array(texts, pa.string())).to_pylist()
        assert counts == [len(ids_of(text, name)) for text in texts]


def test_character_classes_match_library_across_unicode_planes(table, counters, ids_of):
    code_points = [*range(0x400), *range(0x400, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}. " for code_point in code_points
    )
    assert encode_in_chunks(table, text, 5_000)[0] == ids_of(text)
    [count] = counters[COUNTING_TOKENIZER].count(pa.array([text])).to_pylist()
    assert count == len(ids_of(text, COUNTING_TOKENIZER))


def in_two_steps(docs, vocabulary):
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


@pytest.mark.parametrize("convert", [in_two_steps, bpe.round_trip])
@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, ()], ids=["odd", "empty"])
def test_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, vocabularies, ids_of, texts, convert
):
    docs = create_documents_df(spark, texts).coalesce(1)
    conflicting_columns = dict.fromkeys(
        ["token_ids", "decoded", "n_tokens", "row"], lit("mine")
    )
    df = docs.union(docs).withColumns(conflicting_columns)
    df = convert(df, vocabularies[ENCODING_TOKENIZER])
    rows = count_tokens(df, vocabularies[COUNTING_TOKENIZER]).toArrow().to_pylist()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row["token_ids"] == ids_of(row["text"])
        assert row["n_tokens"] == len(ids_of(row["text"], COUNTING_TOKENIZER))
        assert (row["decoded"], row["row"]) == (row["text"] or "", "mine")


def test_null_and_unknown_ids_are_skipped(spark, vocabularies):
    token_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(64, NULL, -1, 99999))) token_ids"
    )
    decoded_df = bpe.decode(token_ids_df, vocabularies[ENCODING_TOKENIZER])
    assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("",), ("a",)]


def test_sample_corpus_matches_library(spark, small_shop, ids_of):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_encodings, expected_counts = [], []
    for doc in pq.read_table(f"{small_shop}/documents.parquet").to_pylist():
        ids = ids_of(doc["text"])
        count = len(ids_of(doc["text"], COUNTING_TOKENIZER))
        ids_csv = ",".join(map(str, ids))
        expected_encodings.append(
            (doc["doc_id"], len(ids), digest(ids_csv), digest(doc["text"]))
        )
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_shop)) == sorted(
        expected_encodings
    )
    assert collect_sorted_rows(
        queries.document_token_counts(spark, small_shop)
    ) == sorted(expected_counts)

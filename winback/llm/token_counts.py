"""Exact BPE token counts using rank-synchronous merging.

A batch's distinct pre-tokens are stored in one ragged array. Each iteration merges the
lowest-ranked pair of every sequence in one vectorized step. When a sequence has no mergeable pairs,
its remaining symbols are counted. Token ids are never materialized for a text.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from winback.llm.tasks import (
    make_batch_udf,
    ragged_offsets,
    ragged_sums,
    iter_text_slices,
    sanitize_text,
)
from winback.llm.vocabulary import Vocabulary

_STALE = -1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or overwrite ``n_tokens`` with the token count of each row's full ``text``.

    Counts match the ``tokenizers`` library without added special tokens; a special token within
    the text counts as one. Null or empty text has 0 tokens. Rows are processed independently with
    no shuffle, so duplicate rows and other columns are preserved.
    """
    count_udf = make_batch_udf(
        docs.sparkSession, TokenCounter(vocabulary).count, "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


class TokenCounter:
    """Counts BPE tokens in batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._special_pattern = vocabulary.special_pattern()
        # Sentinels: the end-of-sequence symbol and the rank of unmergeable pairs.
        self._end = len(vocabulary.spellings)
        self._never = len(vocabulary.merges)
        keys = self._pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        order = np.argsort(keys)
        self._sorted_pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self._sorted_ranks = np.append(order, self._never).astype(np.int32)
        # If the tokenizer discards whitespace, words are independent and each distinct word only
        # needs to be pre-tokenized once.
        probe_text = "a \t\n\v\f\rb c"
        self._by_word = self._pieces(probe_text) == probe_text.split() and all(
            special.split() == [special] for special in vocabulary.specials
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pa.array(
            np.concatenate(
                [self._count_slice(chunk) for chunk in iter_text_slices(texts)]
            )
        )

    def _count_slice(self, texts: pa.Array) -> np.ndarray:
        if not self._by_word:
            return self._count_strings(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = self._count_strings(encoded.dictionary)[encoded.indices.to_numpy()]
        return ragged_sums(counts, word_lists.value_lengths().to_numpy())

    def _count_strings(self, strings: pa.Array) -> np.ndarray:
        pretokens = list(map(self._pieces, strings.to_numpy(zero_copy_only=False)))
        encoded = pa.array(
            list(chain.from_iterable(pretokens)), pa.string()
        ).dictionary_encode()
        count_lookup = np.append(self._surviving_symbols(encoded.dictionary), 1)
        counts = count_lookup[
            encoded.indices.fill_null(len(count_lookup) - 1).to_numpy()
        ]
        return ragged_sums(
            counts, np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        )

    def _pieces(self, text: str) -> list[str | None]:
        """Return a text's pre-tokens in no particular order, with None for each special token."""
        normalizer = self._vocabulary.normalizer
        split = self._vocabulary.splitter
        parts = self._special_pattern.split(text)
        pretokens = [None] * (len(parts) // 2)
        for part in parts[::2]:
            pretokens += split(
                part if normalizer is None else normalizer.normalize_str(part)
            )
        return pretokens

    def _surviving_symbols(self, pretokens: pa.Array) -> np.ndarray:
        symbols, lengths = self._byte_symbols(pretokens)
        ranks = np.full(len(symbols), _STALE, np.int32)
        token_counts = np.zeros(len(pretokens), np.int64)
        active = np.arange(len(pretokens))
        while len(active):
            stale = np.flatnonzero(ranks == _STALE)
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            starts = ragged_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, starts)
            is_done = min_ranks == self._never
            token_counts[active[is_done]] = lengths[is_done] - 1

            keep_mask = np.repeat(~is_done, lengths)
            merge_indices = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self._vocabulary.merges[ranks[merge_indices], 2]
            ranks[merge_indices] = ranks[merge_indices - 1] = _STALE
            keep_mask[merge_indices + 1] = False
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[~is_done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[~is_done]
        return token_counts

    def _byte_symbols(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert pre-tokens to a ragged array of byte ids, appending the end symbol to each."""
        data = np.frombuffer(
            "".join(pretokens.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        lengths = pc.binary_length(pretokens).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        symbols = self._vocabulary.byte_ids[data]
        symbols[ends - 1] = self._vocabulary.last_byte_ids[data[ends - 1]]
        return np.insert(symbols, ends, self._end), lengths + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        idx = np.searchsorted(self._sorted_pairs, keys)
        return np.where(
            self._sorted_pairs[idx] == keys, self._sorted_ranks[idx], self._never
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._end + 1) + right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``a a a`` merges to ``aa a``."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]

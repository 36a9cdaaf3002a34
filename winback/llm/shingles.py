"""Bottom-k sketches and pairwise similarity checks for sets of word shingles.

Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width
produces a single shingle of all its words. A text with no words produces no shingles.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from winback.llm.tasks import (
    to_list_array,
    ragged_offsets,
    ragged_sums,
    iter_text_slices,
)

# Size of each sketch's bitmap in 64-bit words. Each sketch value sets one bit.
BITMAP_WORDS = 8
SKETCH_TYPE = "n_shingles bigint, sketch array<bigint>, bitmap array<bigint>, max_mismatches bigint"

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity for near duplicates, as a percentage.
        sketch_size: Maximum number of hashes per sketch (the k in bottom-k).
        miss_rate: Maximum sketch false-negative rate for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.sketch_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a threshold from 1 to 100"
            )

    def max_mismatches(self, n_shingles: np.ndarray) -> np.ndarray:
        """Return the number of mismatches allowed in a pair's union sketch, for each set size.

        This is the smaller of the maximum difference of similar sets and a binomial tail bound.
        """
        return np.minimum(
            n_shingles * (100 - self.min_percent) // self.min_percent, self._tail
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, bottom-k hashes, bitmap and ``max_mismatches``."""
        return pa.concat_arrays(
            [self._sketch_slice(chunk) for chunk in iter_text_slices(texts)]
        )

    @cached_property
    def _tail(self) -> int:
        n = self.sketch_size
        p_mismatch = 1 - self.min_percent / 100
        tail_prob = 0.0
        for k in range(n, 0, -1):
            tail_prob += math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            if tail_prob > self.miss_rate:
                return k
        return 0

    def _sketch_slice(self, texts: pa.Array) -> pa.StructArray:
        hashes, word_counts = _hash_shingles(self.shingle_words, texts)
        starts = ragged_offsets(word_counts)
        ends = starts + np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        sketches = [hashes[:0]]
        sizes = np.zeros(len(texts), np.int64)
        for row, (start, end) in enumerate(zip(starts, ends)):
            values = np.sort(hashes[start:end])
            distinct = np.concatenate(
                [values[:1], values[1:][values[1:] != values[:-1]]]
            )
            sizes[row] = len(distinct)
            sketches.append(distinct[: self.sketch_size])

        min_hashes = np.concatenate(sketches)
        lengths = np.minimum(sizes, self.sketch_size)
        bits = np.zeros((len(texts), 64 * BITMAP_WORDS), bool)
        bits[np.repeat(np.arange(len(texts)), lengths), min_hashes % bits.shape[1]] = (
            True
        )
        bitmaps = to_list_array(
            np.packbits(bits).view(np.int64), np.full(len(texts), BITMAP_WORDS)
        )
        return pa.StructArray.from_arrays(
            [
                sizes,
                to_list_array(min_hashes, lengths),
                bitmaps,
                self.max_mismatches(sizes),
            ],
            ["n_shingles", "sketch", "bitmap", "max_mismatches"],
        )


class BitmapSignatures:
    """Shingle counts and sketch bitmaps for a batch of documents."""

    def __init__(self, config: SimilarityConfig, rows: pa.Table):
        self.similarity = config
        self.sizes = rows["n_shingles"].to_numpy()
        self._bitmaps = (
            pc.list_flatten(rows["bitmap"]).to_numpy().reshape(-1, BITMAP_WORDS)
        )

    def may_link(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Prefilter pairs cheaply, never rejecting a similar pair that passes the sketch check."""
        config = self.similarity
        sizes = (self.sizes[left], self.sizes[right])
        smaller = np.minimum(*sizes)
        larger = np.maximum(*sizes)
        differing_bits = np.bitwise_count(
            (self._bitmaps[left] ^ self._bitmaps[right]).view("u8")
        )
        # In a truncated sketch, each mismatch also displaces another value, so double the limit.
        limit = config.max_mismatches(smaller) * np.where(
            larger > config.sketch_size, 2, 1
        )
        sizes_compatible = 100 * smaller >= config.min_percent * larger
        return sizes_compatible & (differing_bits.sum(axis=1) <= limit)


class TextBatch:
    """A batch of full texts prepared for comparison. Each must contain at least one word."""

    def __init__(self, config: SimilarityConfig, texts: pa.Array):
        sketch_table = pa.Table.from_struct_array(config.sketch(texts))
        self._similarity = config
        self._outlines = BitmapSignatures(config, sketch_table)
        self._sketches = np.full((len(texts), config.sketch_size), _EMPTY_SENTINEL)
        is_filled = np.arange(config.sketch_size) < self._outlines.sizes[:, None]
        self._sketches[is_filled] = pc.list_flatten(sketch_table["sketch"]).to_numpy()
        self._texts = texts.cast(pa.binary())
        self._numbers = defaultdict(count().__next__)
        self._sets = {}

    def similar_to(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that pass the bitmap, sketch and exact Jaccard checks."""
        for check in (
            self._outlines.may_link,
            self._estimate_passes,
            self._jaccard_passes,
        ):
            candidates = (
                candidates[check(row, candidates)] if len(candidates) else candidates
            )
        return candidates

    def _estimate_passes(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check mismatches in each pair's merged bottom-k, a random sample of the sets' union."""
        sketch_pairs = np.broadcast_arrays(
            self._sketches[row], self._sketches[candidates]
        )
        merged = np.sort(np.hstack(sketch_pairs), axis=1)
        is_first = np.ones(merged.shape, bool)
        is_first[:, 1:] = merged[:, 1:] != merged[:, :-1]
        dense_rank = is_first.cumsum(axis=1, dtype=np.int32)
        in_sample = (dense_rank <= self._similarity.sketch_size) & (
            merged != _EMPTY_SENTINEL
        )
        mismatches = (in_sample & is_first).sum(axis=1) - (in_sample & ~is_first).sum(
            axis=1
        )
        sizes = self._outlines.sizes
        return mismatches <= self._similarity.max_mismatches(
            np.minimum(sizes[row], sizes[candidates])
        )

    def _jaccard_passes(self, row: int, candidates: np.ndarray) -> np.ndarray:
        query_set = self._set(row)
        candidate_sets = list(map(self._set, candidates))
        sizes = np.array(list(map(len, candidate_sets)))
        overlap = ragged_sums(
            np.isin(np.concatenate(candidate_sets), query_set, kind="table"), sizes
        )
        return 100 * overlap >= self._similarity.min_percent * (
            len(query_set) + sizes - overlap
        )

    def _set(self, row: int) -> np.ndarray:
        """Return a text's distinct shingles as ids, dictionary-encoded rather than hashed."""
        if row not in self._sets:
            words = self._texts[row].as_py().lower().split()
            offsets = range(min(self._similarity.shingle_words, len(words)))
            shingles = set(zip(*(words[offset:] for offset in offsets)))
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int32
            )
        return self._sets[row]


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and each text's word count."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # Splitting produces empty strings for leading and trailing whitespace.
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    word_counts = ragged_sums(is_word, word_lists.value_lengths().to_numpy())
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = digests[encoded.indices.to_numpy()[is_word]]

    remaining_words = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(word_hashes)
    )
    hashes = np.zeros_like(word_hashes)
    for offset in range(width):
        hashes += np.roll(word_hashes, -offset) * (remaining_words > offset)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes * _HASH_MULTIPLIER).view(np.int64), word_counts

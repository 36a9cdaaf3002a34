"""Streaming byte-level BPE encoding and decoding.

Later input can change earlier tokens, but only through a chain of merges of increasing rank, so
the required lookahead is bounded by the merge list (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder computes this bound once and emits every token that precedes the
lookahead region. Its state size is independent of text and word length.
"""

import codecs
from array import array
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from winback.llm.tasks import make_batch_udf, to_list_array, sanitize_text
from winback.llm.vocabulary import BYTE_LEVEL_PATTERN, Vocabulary

# Number of characters (encoder) or token ids (decoder) per chunk.
CHUNK_SIZE = 16_384

# Per-worker pre-token cache limits: number of entries and key length in characters.
MAX_CACHE_ENTRIES = 150_000
MAX_CACHE_KEY_LENGTH = 32

# The pre-tokenizer needs two characters to classify a partial run. Contractions have at most three.
_RUN_TAIL = 2
_MAX_CONTRACTION_LENGTH = 3

_ROUND_TRIP_FIELDS = ("token_ids", "decoded")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing the ``token_ids`` column.

    The ids match the ``tokenizers`` library without added special tokens; a special token within
    the text maps to its own id. Null or empty text yields no ids. Rows are encoded independently
    without a shuffle, and duplicate rows and other columns are preserved.
    """
    encode_batch = partial(_encode_texts, MergeTable(vocabulary))
    encode_udf = make_batch_udf(docs.sparkSession, encode_batch, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` to text, adding or replacing the ``decoded`` column.

    Special tokens are kept, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    A null or empty list yields an empty string. Duplicate rows and other columns are preserved.
    """
    decode_batch = partial(_decode_lists, np.array(vocabulary.spellings, object))
    decode_udf = make_batch_udf(df.sparkSession, decode_batch, "string")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    spellings = np.array(vocabulary.spellings, object)
    round_trip_batch = partial(_encode_and_decode, MergeTable(vocabulary), spellings)
    round_trip_udf = make_batch_udf(
        docs.sparkSession, round_trip_batch, "token_ids array<int>, decoded string"
    )
    result_df = docs.withColumn("token_ids", round_trip_udf(sanitize_text()))
    return result_df.withColumns(
        {name: col("token_ids")[name] for name in _ROUND_TRIP_FIELDS}
    )


def compute_lookahead_bytes(vocabulary: Vocabulary) -> int:
    """Return how many trailing bytes of a prefix may be tokenized differently in the full word.

    When merges are applied to both in rank order, the boundary up to which they agree moves left
    only when a merge crosses it, and then by the length of the left token. ``lookaheads[t]`` is the
    maximum distance from this boundary to the end of the prefix when token ``t`` starts there.
    """
    lookaheads = [0] * len(vocabulary.spellings)
    for left, right, merged in vocabulary.merges.tolist():
        lookaheads[left] = max(
            lookaheads[left], lookaheads[right] + len(vocabulary.spellings[left])
        )
        lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
    return max(lookaheads)


class MergeTable(dict):
    """BPE merge rules for a vocabulary. Also a cache that maps pre-tokens to packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        has_end_marker = (vocabulary.byte_ids != vocabulary.last_byte_ids).any()
        if (
            vocabulary.splitter.pattern != BYTE_LEVEL_PATTERN
            or vocabulary.normalizer
            or has_end_marker
        ):
            raise ValueError(
                "Streaming needs a byte-level tokenizer that keeps text as it is"
            )
        self.split = vocabulary.splitter
        self.specials = vocabulary.specials
        self.special_pattern = vocabulary.special_pattern()
        self.longest_special = max(map(len, vocabulary.specials), default=1)
        self.lookahead = compute_lookahead_bytes(vocabulary)
        self._lengths = list(map(len, vocabulary.spellings))
        # A full window always contains a stable token, and usually half of the window is stable.
        self.window = self.lookahead + max(self.lookahead, *self._lengths)
        self._byte_ids = vocabulary.byte_ids.tolist()
        left_ids, right_ids, self._merged = vocabulary.merges.T.tolist()
        self._ranks = {pair: rank for rank, pair in enumerate(zip(left_ids, right_ids))}

    def __missing__(self, pretoken: str) -> bytes:
        ids, _ = self.advance(pretoken.encode(), closed=True)
        if len(pretoken) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[pretoken] = ids
        return ids

    def advance(self, data: bytes, closed: bool) -> tuple[bytes, bytes]:
        """Encode the stable prefix of a pre-token and return its packed ids and the leftover bytes.

        At most one window of bytes is left over, or none if the pre-token is complete (``closed``).
        """
        ids, start = array("i"), 0
        while len(data) - start > self.window:
            stable_end = start + self.window - self.lookahead
            for token in self._merge(data[start : start + self.window]):
                if start + self._lengths[token] > stable_end:
                    break
                ids.append(token)
                start += self._lengths[token]
        if not closed:
            return ids.tobytes(), data[start:]
        ids.extend(self._merge(data[start:]))
        return ids.tobytes(), b""

    def _merge(self, data: bytes) -> list[int]:
        get_rank = self._ranks.get
        merged_ids = self._merged
        no_merge_rank = len(self._merged)
        # Pad both ends with sentinels that never merge.
        tokens = [-1, *map(self._byte_ids.__getitem__, data), -1]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while (min_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(min_rank)
            tokens[idx] = token = merged_ids[min_rank]
            del tokens[idx + 1], ranks[idx]
            ranks[idx - 1] = get_rank((tokens[idx - 1], token), no_merge_rank)
            ranks[idx] = get_rank((token, tokens[idx + 1]), no_merge_rank)
        return tokens[1:-1]


class StreamEncoder:
    """Incremental encoder for one arbitrarily chunked text. Emits ids once they are stable."""

    def __init__(self, table: MergeTable):
        self._table = table
        self._maybe_special = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def waiting(self) -> int:
        """Number of characters and bytes buffered but not yet emitted."""
        return len(self._maybe_special) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume ``chunk`` and return the newly stable ids, flushing all buffers if ``final``."""
        table = self._table
        *parts, remainder = table.special_pattern.split(self._maybe_special + chunk)
        packed = []
        for text, special in zip(parts[::2], parts[1::2]):
            packed += [
                self._split(text, True),
                array("i", [table.specials[special]]).tobytes(),
            ]
        safe_end = (
            len(remainder)
            if final
            else max(0, len(remainder) - table.longest_special + 1)
        )
        self._maybe_special = remainder[safe_end:]
        packed.append(self._split(remainder[:safe_end], final))
        return np.frombuffer(b"".join(packed), np.int32)

    def _split(self, text: str, final: bool) -> bytes:
        table = self._table
        pretokens = table.split(self._unsplit + text)
        pending = pretokens.pop() if pretokens and not final else ""
        if len(pending) == 1 and pretokens[-1:] == ["'"]:
            # Buffer the apostrophe too, as the next chunk may complete a contraction such as 'll.
            pending = pretokens.pop() + pending
        head = tail = b""
        if self._unmerged and pretokens:
            head, self._unmerged = table.advance(
                self._unmerged + pretokens.pop(0).encode(), True
            )
        if len(pending) > _MAX_CONTRACTION_LENGTH:
            tail, self._unmerged = table.advance(
                self._unmerged + pending[:-_RUN_TAIL].encode(), False
            )
            pending = pending[-_RUN_TAIL:]
        self._unsplit = pending
        return head + b"".join(map(table.__getitem__, pretokens)) + tail


class StreamDecoder:
    """Incremental decoder. Its only state is up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, spellings: np.ndarray):
        self._spellings = spellings
        self._unfinished = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the characters ``ids`` complete. If ``final``, a truncated one becomes U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = self._unfinished + b"".join(self._spellings[valid_ids].tolist())
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


def _feed_in_chunks(
    codec: StreamEncoder | StreamDecoder, items: str | np.ndarray
) -> list:
    return [
        codec.feed(
            items[start : start + CHUNK_SIZE], final=start + CHUNK_SIZE >= len(items)
        )
        for start in range(0, len(items), CHUNK_SIZE)
    ]


def _encode_texts(table: MergeTable, texts: pa.Array) -> pa.Array:
    id_chunks, lengths = [np.empty(0, np.int32)], []
    for text in texts:
        chunks = _feed_in_chunks(StreamEncoder(table), text.as_py())
        id_chunks += chunks
        lengths.append(sum(map(len, chunks)))
    return to_list_array(np.concatenate(id_chunks), np.array(lengths))


def _decode_lists(spellings: np.ndarray, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    texts = [
        "".join(_feed_in_chunks(StreamDecoder(spellings), ids[start:end]))
        for start, end in pairwise([0, *end_offsets])
    ]
    return pa.array(texts, pa.string())


def _encode_and_decode(
    table: MergeTable, spellings: np.ndarray, texts: pa.Array
) -> pa.Array:
    ids = _encode_texts(table, texts)
    return pa.StructArray.from_arrays(
        [ids, _decode_lists(spellings, ids)], _ROUND_TRIP_FIELDS
    )

"""Load a byte-level BPE tokenizer from a file in the ``tokenizers`` library's format."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Self

import numpy as np
from tokenizers import Regex, Tokenizer, normalizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"

# Split pattern of the ByteLevel pre-tokenizer; it is not stored in tokenizer files.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNICODE_PLANE_SIZE = 0x10000
_SURROGATES = range(0xD800, 0xE000)
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_NAMED_CLASS_PATTERN = r"\\p\{\w+\}|\\[sS]"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class PreTokenizer:
    """Splits text into pre-tokens, the segments within which BPE merges are applied.

    Regex engines support different Unicode versions, so classes such as ``\\p{L}`` are expanded
    to the explicit code point ranges that the ``tokenizers`` library matches.
    """

    def __init__(self, pattern: str):
        self.pattern = pattern
        self._complete = _expand_character_classes(pattern, sys.maxunicode)
        # BMP-only character classes compile to bitmaps, which match several times faster.
        self._first_plane = _expand_character_classes(pattern, _UNICODE_PLANE_SIZE - 1)

    def __call__(self, text: str) -> list[str]:
        pattern = self._complete if _NON_BMP_PATTERN.search(text) else self._first_plane
        return pattern.findall(text)


@dataclass(frozen=True)
class Vocabulary:
    """The parsed contents of a tokenizer file.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
        merges: One row of (left id, right id, merged id) per merge, ordered by rank.
        byte_ids: The token id of each single byte.
        last_byte_ids: The token id of each byte at the end of a pre-token. Differs from
            ``byte_ids`` if the tokenizer has an end-of-word suffix.
        specials: The id of each special token, a string always encoded as a single token.
        splitter: The pre-tokenizer.
        normalizer: The normalizer applied before pre-tokenization, if any.
    """

    spellings: list[bytes]
    merges: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    specials: dict[str, int]
    splitter: PreTokenizer
    normalizer: normalizers.Normalizer | None

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer file. Raises ``ValueError`` if it uses unsupported options."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = list(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        )
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        ]
        unsupported += [
            token["normalized"] and spec["normalizer"] for token in added_tokens
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        for token, token_id in special_tokens.items():
            token_bytes[token_id] = token.encode()

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_rows = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        merges = np.array(merge_rows, np.int32).reshape(-1, 3)
        merge_rank_by_id = np.full(len(token_bytes), -1)
        np.maximum.at(merge_rank_by_id, merges[:, 2], np.arange(len(merges)))
        if (
            merge_rank_by_id[merges[:, :2]].max(axis=1) >= np.arange(len(merges))
        ).any():
            raise ValueError(
                f"{path} has merges that rank before the merges that make their parts"
            )

        suffix = model.get("end_of_word_suffix") or ""
        return cls(
            spellings=token_bytes,
            merges=merges,
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            last_byte_ids=np.array(
                [vocab[character + suffix] for character in alphabet], np.int32
            ),
            specials=special_tokens,
            splitter=PreTokenizer(_get_split_pattern(spec["pre_tokenizer"])),
            normalizer=(
                Tokenizer.from_file(path).normalizer if spec["normalizer"] else None
            ),
        )

    def special_pattern(self) -> re.Pattern:
        """Return a regex whose ``split`` alternates between ordinary text and special tokens."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    byte_chars = map(chr, range(0x100))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in byte_chars
    ]


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        }:
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {pre_tokenizer}")


def _expand_character_classes(pattern: str, max_code_point: int) -> re.Pattern:
    def format_ranges(class_match: re.Match) -> str:
        return "".join(
            f"\\U{first:08x}-\\U{min(last, max_code_point):08x}"
            for first, last in _get_code_point_ranges(class_match[0])
            if first <= max_code_point
        )

    def expand_class(class_match: re.Match) -> str:
        expanded = re.sub(_NAMED_CLASS_PATTERN, format_ranges, class_match[0])
        return expanded if class_match[0].startswith("[") else f"[{expanded}]"

    return re.compile(
        re.sub(rf"\[[^\]]*\]|{_NAMED_CLASS_PATTERN}", expand_class, pattern)
    )


@cache
def _get_code_point_ranges(name: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that ``tokenizers`` matches for a character class."""
    class_filter = normalizers.Replace(Regex(f"[^{name}]+"), "")
    planes = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, _UNICODE_PLANE_SIZE)
    matched_chars = "".join(
        class_filter.normalize_str(plane.tobytes().decode("utf-32-le"))
        for plane in (np.delete(planes[0], _SURROGATES), *planes[1:])
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]

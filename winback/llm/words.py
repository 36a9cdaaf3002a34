"""Tokenize texts into lower-cased words, dictionary-encoded to process each distinct word once."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_letter(characters: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    return _build_letter_mask()[characters]


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        spellings: The distinct words.
        codes: Each word's index into ``spellings``.
        per_text: The word count of each text.
        characters: The code points of all texts, each text followed by a newline.
        starts: Each word's start offset in ``characters``.
    """

    spellings: pa.Array
    codes: np.ndarray
    per_text: np.ndarray
    characters: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_char: Callable[[np.ndarray], np.ndarray] = is_letter,
    ) -> Self:
        """Lower-case texts and split them into runs of characters that satisfy ``is_word_char``."""
        lowercased = pc.utf8_lower(texts)
        characters = to_code_points(
            "\n".join([*lowercased.to_numpy(zero_copy_only=False), ""])
        )
        word_mask = is_word_char(characters)
        starts = np.flatnonzero(word_mask & ~np.roll(word_mask, 1))
        text_ends = np.cumsum(pc.utf8_length(lowercased).to_numpy() + 1)
        masked_text = (
            np.where(word_mask, characters, np.uint32(ord(" ")))
            .tobytes()
            .decode("utf-32-le")
        )
        words = pc.ascii_split_whitespace(pa.array([masked_text.lstrip(" ")])).flatten()
        encoded = words[: len(starts)].dictionary_encode()
        word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_counts,
            characters,
            starts,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(np.cumsum(self.per_text), word_indices, side="right")

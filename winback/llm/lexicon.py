"""Fuzzy matching of possibly misspelled words against a lexicon.

Each word has a Levenshtein automaton, stored as one bitmask per edit distance (Wu and Manber,
"Fast Text Searching Allowing Errors", 1992). All automata traverse the lexicon's trie together,
breadth-first, and a branch is pruned as soon as its automaton has no active state.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from winback.llm.tasks import ragged_ranges, ragged_offsets

# A term ending in this wildcard is a stem, which matches any word with that prefix.
STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 24
# A term allows one edit for each length threshold it meets.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)

# No match extends past this many characters of a word, and one extra bit still fits in 32 bits.
_MAX_PREFIX_LENGTH = MAX_TERM_LENGTH + MAX_EDITS + 1
_MAX_FRONTIER_CELLS = 1 << 18


class Lexicon:
    """An array-backed trie of terms, with each node's children stored contiguously."""

    def __init__(self, terms: Sequence[str]):
        self.terms = tuple(terms)
        literals = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LENGTH for literal in literals):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LENGTH} characters")
        self._allowed = np.searchsorted(
            EDIT_LENGTH_THRESHOLDS, list(map(len, literals)), side="right"
        )

        edit_limits = defaultdict(int, {"": 0})
        for literal, max_edits in zip(literals, self._allowed):
            for end in range(1, len(literal) + 1):
                edit_limits[literal[:end]] = max(edit_limits[literal[:end]], max_edits)
        prefixes = sorted(edit_limits, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._child_counts = np.bincount(parents, minlength=len(prefixes))
        self._first_children = ragged_offsets(self._child_counts) + 1
        self._budgets = np.array([edit_limits[prefix] for prefix in prefixes])
        # Symbol 0 represents both the root and any character outside the lexicon's alphabet.
        last_characters = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self._alphabet, self._symbols = np.unique(last_characters, return_inverse=True)
        self._word_terms, self._stem_terms = np.full((2, len(prefixes)), -1)
        for term_idx, (term, literal) in enumerate(zip(terms, literals)):
            node_terms = self._word_terms if term == literal else self._stem_terms
            node_terms[prefix_to_node[literal]] = term_idx

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (-1 if none matches) and the edit distance.

        Ties are broken by the lowest term index.
        """
        num_terms = max(len(self.terms), 1)
        no_match_rank = (MAX_EDITS + 1) * num_terms
        min_ranks = np.full(len(words), no_match_rank)
        batch_size = max(_MAX_FRONTIER_CELLS // len(self._alphabet), 1)
        for start in range(0, len(words), batch_size):
            for word_idx, term_idx, edits in self._walk(
                words[start : start + batch_size]
            ):
                np.minimum.at(min_ranks, start + word_idx, edits * num_terms + term_idx)
        return (
            np.where(min_ranks < no_match_rank, min_ranks % num_terms, -1),
            min_ranks // num_terms,
        )

    def _walk(self, words: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie and return the word index, term index and edit distance of each match.

        Bit i of ``states[e]`` is set if the current trie path is within e edits of the word's first
        i characters.
        """
        masks, end_bits = self._character_masks(words)
        valid_bits = 2 * end_bits - 1
        word_idx = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.array(
            [valid_bits & ((2 << edits) - 1) for edits in range(MAX_EDITS + 1)]
        )
        matches = []
        while len(word_idx):
            counts = self._child_counts[nodes]
            word_idx = np.repeat(word_idx, counts)
            prev_states = np.repeat(states, counts, axis=1)
            nodes = ragged_ranges(self._first_children[nodes], counts)
            states = (prev_states << 1) & masks[word_idx, self._symbols[nodes]]
            for e in range(MAX_EDITS):
                states[e + 1] |= prev_states[e] | ((prev_states[e] | states[e]) << 1)
            states &= valid_bits[word_idx]
            active = np.flatnonzero(states[self._budgets[nodes], np.arange(len(nodes))])
            word_idx = word_idx[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            for node_terms, accept_bits in (
                (self._word_terms, end_bits),
                (self._stem_terms, valid_bits),
            ):
                terminals = np.flatnonzero(node_terms[nodes] >= 0)
                term_idx = node_terms[nodes[terminals]]
                edits = (
                    (states[:, terminals] & accept_bits[word_idx[terminals]]) == 0
                ).sum(axis=0)
                is_match = edits <= self._allowed[term_idx]
                matches.append(
                    (word_idx[terminals][is_match], term_idx[is_match], edits[is_match])
                )
        return matches

    def _character_masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-symbol position bitmasks and its end-of-word bit."""
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), _MAX_PREFIX_LENGTH)
        padded = words.to_numpy(zero_copy_only=False).astype(f"<U{_MAX_PREFIX_LENGTH}")
        code_points = padded.view("<u4").reshape(len(words), _MAX_PREFIX_LENGTH)
        masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        for position in range(lengths.max()):
            rows = np.flatnonzero(lengths > position)
            chars = code_points[rows, position]
            symbols = np.searchsorted(self._alphabet, chars) % len(self._alphabet)
            masks[rows, symbols * (self._alphabet[symbols] == chars)] |= np.uint32(
                2 << position
            )
        return masks, (1 << lengths).astype(np.uint32)

"""Toxicity scoring based on fuzzy lexicon matches and their context.

A lexicon is mined from labelled documents and matched with Levenshtein automata to catch
misspellings. Each match is weighted by its context window: lower inside quotation marks or after a
reported-speech cue, and higher near a second-person word. Logistic regression converts the weighted
matches into a score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    row_number,
    transform,
    xxhash64,
)

from winback.llm.lexicon import MAX_EDITS, Lexicon
from winback.llm.lexicon_mining import find_false_matches, mine_terms, tokenize_words
from winback.llm.lookups import bounded_sample
from winback.llm.tasks import (
    make_batch_udf,
    to_list_array,
    iter_text_slices,
    sanitize_text,
)
from winback.llm.words import TokenizedTexts, to_code_points, is_letter
from winback.sources.scratch import materialize

# Opening and closing quotation marks, and symbols used to mask a letter in a word.
QUOTATION_MARKS = '"«»“”„「」'
MASKING_SYMBOLS = "*@$"
# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote called quoted word term slur sagte schrieb nannte wort begriff
    dit écrit traité mot terme dijo escribió llamó palabra término""".split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein toi vous tu tú usted eres".split()
)

# Match weights by context (neutral is 1), and the maximum distance to a cue in words.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5
CUE_WINDOW = 5
QUOTE_WINDOW = 40

# A term with evidence of at least FULL_EVIDENCE has prior log-odds of PRIOR_WEIGHT, multiplied by
# EDIT_DISCOUNT for each edit.
PRIOR_WEIGHT = 6.0
FULL_EVIDENCE = 25.0
EDIT_DISCOUNT = 0.8
PRIOR_STRENGTH = 0.25
TRAINING_STEPS = 300

_TYPICAL_WORDS = 250
_FEATURES_TYPE = "array<struct<feature: bigint, value: double>>"


@dataclass(frozen=True)
class MatchFeatures:
    """Extracts sparse features: matches per term and edit distance, text length and intercept."""

    lexicon: Lexicon
    innocent: pa.Array

    @property
    def match_count(self) -> int:
        """Number of match features. The length and intercept features follow them."""
        return len(self.lexicon.terms) * (MAX_EDITS + 1)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._of_slice(chunk) for chunk in iter_text_slices(texts)]
        )

    def _of_slice(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.of(texts, _word_character_mask)
        n_features = self.match_count + 2
        term_ids, edit_distances = self.lexicon.match(words.spellings)
        is_allowlisted = pc.is_in(words.spellings, self.innocent).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(((term_ids >= 0) & ~is_allowlisted)[words.codes])
        features = (term_ids * (MAX_EDITS + 1) + edit_distances)[words.codes[hits]]
        flat_indices, inverse = np.unique(
            words.text_of(hits) * n_features + features, return_inverse=True
        )
        # Use sublinear term frequency to dampen repeated matches.
        term_frequencies = np.log2(
            1 + np.bincount(inverse, _context_scores(words, hits))
        )

        length_indices = np.arange(len(texts)) * n_features + self.match_count
        log_lengths = np.log1p(words.per_text / _TYPICAL_WORDS)
        flat_indices = np.concatenate(
            [flat_indices, length_indices, length_indices + 1]
        )
        values = np.concatenate([term_frequencies, log_lengths, np.ones(len(texts))])
        order = np.argsort(flat_indices)
        columns = [flat_indices[order] % n_features, values[order]]
        entries = pa.StructArray.from_arrays(columns, ["feature", "value"])
        return to_list_array(entries, np.bincount(flat_indices // n_features))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one log-odds weight per feature."""

    features: MatchFeatures
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(_SparseMatrix(self.features(texts)).probabilities(self.weights))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    terms: Sequence[str] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents with a ``toxic`` value in ``labels``.

    ``terms`` are known abusive terms to add to the mined lexicon. Labels with a null id or value
    are ignored, and an id with multiple labels is toxic if any is positive. Near duplicates count
    once. Mining requires examples of both classes. With no examples at all, a text without matches
    scores 0.02.
    """
    by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = by_doc.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sample = broadcast(bounded_sample(doc_labels, max_examples, "doc_id"))
    labelled = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("text", sanitize_text())
    )
    examples = materialize(_deduplicate_examples(labelled))

    evidence = mine_terms(examples) | dict.fromkeys(
        map(str.lower, terms), FULL_EVIDENCE
    )
    lexicon = Lexicon(list(evidence))
    featurizer = MatchFeatures(lexicon, find_false_matches(examples, lexicon))
    features_udf = make_batch_udf(docs.sparkSession, featurizer, _FEATURES_TYPE)
    featurized = examples.select(
        "doc_id", "toxic", features_udf("text").alias("features")
    )
    table = featurized.toArrow().sort_by("doc_id")
    matrix = _SparseMatrix(table["features"].combine_chunks())
    targets = table["toxic"].to_numpy()
    prior = _prior_weights(matrix, targets, np.array(list(evidence.values())))
    return ToxicityModel(featurizer, _fit_weights(matrix, targets, prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score`` with the toxicity (0 to 1) of each row's full ``text``.

    Null or empty text scores like any short text without matches. Rows are processed independently
    with no shuffle, so duplicate rows and other columns are preserved.
    """
    score_udf = make_batch_udf(docs.sparkSession, model.score, "double")
    return docs.withColumn("score", score_udf(sanitize_text()))


def _word_character_mask(characters: np.ndarray) -> np.ndarray:
    is_word_char = is_letter(characters) | (
        (characters >= ord("0")) & (characters <= ord("9"))
    )
    gaps = np.flatnonzero(
        ~is_word_char & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
    )
    is_word_char[gaps] = np.isin(characters[gaps], to_code_points(MASKING_SYMBOLS))
    return is_word_char


def _context_scores(words: TokenizedTexts, hits: np.ndarray) -> np.ndarray:
    """Return the context weight of each matched word. Context windows never cross line breaks."""
    newlines = np.flatnonzero(words.characters == ord("\n"))
    line_indices = np.searchsorted(newlines, words.starts[hits])
    line_start = np.append(0, newlines)[line_indices]
    line_end = newlines[line_indices]
    first_word, end_word = np.searchsorted(words.starts, [line_start, line_end])

    def has_cue(cues: list[str], before: int, after: int) -> np.ndarray:
        is_cue = pc.is_in(words.spellings, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        window = [
            np.maximum(hits - before, first_word),
            np.minimum(hits + after + 1, end_word),
        ]
        start, end = np.searchsorted(np.flatnonzero(is_cue[words.codes]), window)
        return end > start

    # A word is quoted if, on its line, an odd number of quotation marks precede it and another
    # follows within QUOTE_WINDOW words.
    quotes = np.flatnonzero(
        np.isin(words.characters, to_code_points(QUOTATION_MARKS), kind="sort")
    )
    first_quote, next_quote, end_quote = np.searchsorted(
        quotes, [line_start, words.starts[hits], line_end]
    )
    closing_word = np.searchsorted(words.starts, np.append(quotes, 0)[next_quote])
    has_open_quote = (next_quote - first_quote) % 2 == 1
    is_quoted = (
        has_open_quote
        & (end_quote > next_quote)
        & (closing_word - hits <= QUOTE_WINDOW)
    )
    is_reported = has_cue(REPORTING_WORDS, CUE_WINDOW, 0)
    is_addressed = (
        has_cue(SECOND_PERSON_WORDS, CUE_WINDOW, CUE_WINDOW) & ~is_quoted & ~is_reported
    )
    return QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash so duplicates do not skew the lexicon."""
    tokenized = labelled.withColumn("words", tokenize_words(col("text")))
    shingle_hashes = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, 5))
    )
    dedup_window = Window.partitionBy("toxic", "lowest").orderBy("doc_id")
    hashed = tokenized.withColumn("lowest", array_min(shingle_hashes))
    ranked = hashed.withColumn("number", row_number().over(dedup_window))
    return ranked.filter("number = 1").select(*labelled.columns)


class _SparseMatrix:
    """Sparse matrix in coordinate (COO) format, built from lists of (feature, value) entries."""

    def __init__(self, feature_lists: pa.ListArray):
        entries = feature_lists.flatten()
        self.count = len(feature_lists)
        self.rows = pc.list_parent_indices(feature_lists).to_numpy()
        self.features = entries.field("feature").to_numpy()
        self.values = entries.field("value").to_numpy()

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        log_odds = np.bincount(
            self.rows, weights[self.features] * self.values, self.count
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def _prior_weights(
    matrix: _SparseMatrix, targets: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Compute priors, weighting misspellings close to their term unless seen in non-toxic texts."""
    confidence = np.minimum(evidence / FULL_EVIDENCE, 1)
    prior = (
        PRIOR_WEIGHT
        * np.outer(confidence, EDIT_DISCOUNT ** np.arange(MAX_EDITS + 1)).ravel()
    )
    presence = np.minimum(matrix.values, 1) ** 2
    counts = np.bincount(matrix.features, presence, len(prior) + 2)[:-2]
    toxic_counts = np.bincount(
        matrix.features, presence * targets[matrix.rows], len(prior) + 2
    )[:-2]
    return np.append(prior * ((toxic_counts + 1) / (counts + 1)) ** 2, [0.0, -4.0])


def _fit_weights(
    matrix: _SparseMatrix, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression, regularized towards ``prior``, with non-negative match weights."""
    weights = prior.copy()
    sum_sq_grad = np.zeros_like(prior)
    for _ in range(TRAINING_STEPS):
        errors = matrix.probabilities(weights) - targets
        grad = PRIOR_STRENGTH * (weights - prior)
        grad += np.bincount(
            matrix.features, errors[matrix.rows] * matrix.values, len(weights)
        )
        sum_sq_grad += grad**2
        weights -= grad / np.sqrt(sum_sq_grad + 1)
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights

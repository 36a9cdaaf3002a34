"""Language identification for potentially multilingual documents.

Each document is modelled as a mixture: every word comes from one language, with a likelihood given
by its character n-grams. Expectation-maximisation (EM) estimates the proportions, and languages are
added greedily while the log-likelihood gain exceeds a penalty (based on Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from winback.llm.tasks import (
    make_batch_udf,
    prepare_executors,
    ragged_offsets,
    iter_text_slices,
    sanitize_text,
)
from winback.llm.words import TokenizedTexts, to_code_points

UNDETERMINED = "und"

# The model holds NUM_BUCKETS hashed n-grams by at most MAX_LANGUAGES, regardless of corpus size.
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
MAX_LANGUAGES = 256

# Weight of the all-language background distribution in each language's n-gram distribution.
SMOOTHING = 0.001
# Cap on a single word's log-likelihood ratio between any two languages.
MAX_WORD_EVIDENCE = 12.0
EM_ITERATIONS = 12
# Log-likelihood gain required to add a language: a fixed penalty plus a per-word penalty.
LANGUAGE_PENALTY = 4.0
WORD_PENALTY = 0.01
# Word pseudocount that lowers the scores of very short texts.
PRIOR_WORDS = 0.25

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SLICE_CELLS = 32 << 20
_RESULT_TYPE = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each hashed n-gram (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the primary language, its score and the language proportions for each text."""
        chunks = iter_text_slices(
            texts, _MAX_SLICE_CELLS // max(len(self.languages), 4)
        )
        return pa.concat_arrays([self._identify_slice(chunk) for chunk in chunks])

    def _identify_slice(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        labels = pa.array(self.languages or (UNDETERMINED,))
        weights = np.zeros((len(texts), len(labels)))
        is_scorable = (words.per_text > 0) & bool(self.languages)
        if is_scorable.any():
            likelihoods = self._word_likelihoods(words.spellings)
            weights[is_scorable] = _select_mixtures(
                likelihoods, words.codes, words.per_text[is_scorable]
            ).T
        lang_pred = pc.if_else(
            is_scorable, labels.take(weights.argmax(axis=1)), UNDETERMINED
        )
        score = weights.max(axis=1) * words.per_text / (words.per_text + PRIOR_WORDS)
        rows, columns = np.nonzero(weights)
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        proportions = pa.MapArray.from_arrays(
            offsets, labels.take(columns), weights[rows, columns]
        )
        fields = {
            "lang_pred": lang_pred,
            "score": pa.array(score),
            "proportions": proportions,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return a (languages, words) matrix of likelihoods, relative to each word's maximum."""
        log_probs = np.zeros((len(words), len(self.languages)), np.float32)
        for word_idx, buckets in _hash_ngrams(words):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            log_probs[word_idx[starts]] += np.add.reduceat(
                self.log_probabilities[buckets], starts
            )
        # N-grams of different lengths cover the same characters, so average their log-likelihoods.
        log_ratios = (
            log_probs - log_probs.max(axis=1, keepdims=True)
        ) / MAX_NGRAM_LENGTH
        return np.ascontiguousarray(
            np.exp(np.maximum(log_ratios, -MAX_WORD_EVIDENCE)).T
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on every ``text`` with a non-null ``lang``, including duplicate rows.

    Tasks pre-aggregate their batches, so only partial counts are shuffled. Languages whose texts
    contain no letters are omitted, and empty input yields a model with no languages.
    """
    prepare_executors(docs.sparkSession)
    labelled = docs.select("lang", sanitize_text().alias("text")).filter(
        col("lang").isNotNull()
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column holds more than {MAX_LANGUAGES} different values"
        )
    ngram_counts = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket int, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    counts = np.zeros((NUM_BUCKETS, len(languages)))
    if not languages:
        return LanguageModel((), counts)
    lang_idx = pc.index_in(ngram_counts["lang"], pa.array(languages)).to_numpy()
    counts[ngram_counts["bucket"].to_numpy(), lang_idx] = ngram_counts[
        "count"
    ].to_numpy()
    probs = counts / counts.sum(axis=0)
    background = probs.mean(axis=1, keepdims=True) + 1 / NUM_BUCKETS
    return LanguageModel(
        tuple(languages), np.log(probs + SMOOTHING * background).astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``proportions`` using each row's full ``text``.

    ``proportions`` maps each selected language to its fraction of the words. ``lang_pred`` is the
    top language, with ties broken alphabetically, and ``score`` is its proportion, discounted
    slightly for very short texts. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows and other columns are preserved.
    """
    predictions = docs.withColumn("proportions", _predict_language(docs, model))
    field_names = ("lang_pred", "score", "proportions")
    return predictions.withColumns(
        {name: col("proportions")[name] for name in field_names}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose primary language scores at least ``min_score``, unmodified.

    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("found")
    )
    score = col("found.score")
    return predictions.filter((score > 0) & (score >= min_score)).select("row.*")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return make_batch_udf(docs.sparkSession, model.identify, _RESULT_TYPE)(
        sanitize_text()
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for the n-grams of space-padded words, for each n."""
    code_points = to_code_points(f" {'  '.join(words.to_numpy(zero_copy_only=False))} ")
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    hashes = np.zeros(len(word_idx), np.uint64)
    for offset in range(min(MAX_NGRAM_LENGTH, len(word_idx))):
        num_ngrams = len(word_idx) - offset
        hashes = (hashes[:num_ngrams] ^ code_points[offset:]) * _HASH_MULTIPLIER
        in_word = word_idx[:num_ngrams] == word_idx[offset:]
        yield word_idx[offset:][in_word], (
            hashes[in_word] >> np.uint64(64 - BUCKET_BITS)
        ).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(NUM_BUCKETS)
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = TokenizedTexts.of(texts)
                word_freqs = np.bincount(words.codes)
                for word_idx, buckets in _hash_ngrams(words.spellings):
                    counts += np.bincount(buckets, word_freqs[word_idx], NUM_BUCKETS)
            nonzero = np.flatnonzero(counts).astype(np.int32)
            columns = [
                pa.repeat(language, len(nonzero)),
                nonzero,
                counts[nonzero].astype(np.int64),
            ]
            yield pa.record_batch(columns, names=["lang", "bucket", "count"])


def _select_mixtures(
    likelihoods: np.ndarray, word_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Select languages by penalised likelihood and return a (languages, texts) proportion matrix.

    Each text's languages are ranked by weight in the full mixture and added greedily in that order.
    """
    full_weights, _ = _fit_mixtures(likelihoods.take(word_ids, axis=1), lengths)
    ranking = np.argsort(-full_weights, axis=0, kind="stable").astype(np.int16)
    best_weights = np.zeros(full_weights.shape)
    active_idx = np.arange(len(lengths))
    best_scores = np.full(len(lengths), -np.inf)
    for num_languages in range(1, len(ranking) + 1):
        languages = ranking[:num_languages, active_idx]
        weights, log_likelihoods = _fit_mixtures(
            likelihoods[np.repeat(languages, lengths, axis=1), word_ids], lengths
        )
        scores = log_likelihoods - num_languages * (
            LANGUAGE_PENALTY + WORD_PENALTY * lengths
        )
        improved = scores > best_scores
        if not improved.any():
            break
        word_ids = word_ids[np.repeat(improved, lengths)]
        active_idx = active_idx[improved]
        lengths = lengths[improved]
        best_scores = scores[improved]
        best_weights[languages[:, improved], active_idx] = weights[:, improved]
    return best_weights / best_weights.sum(axis=0)


def _fit_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their mixture weights and log-likelihoods."""
    starts = ragged_offsets(lengths)
    weights = np.full(
        (len(likelihoods), len(lengths)), 1 / len(likelihoods), np.float32
    )
    joint = likelihoods / len(likelihoods)
    for _ in range(EM_ITERATIONS if len(likelihoods) > 1 else 0):
        joint /= joint.sum(axis=0)
        weights = np.add.reduceat(joint, starts, axis=1) / lengths.astype(np.float32)
        # Clamp near-zero weights to avoid slow arithmetic on denormal floats.
        joint = np.repeat(np.maximum(weights, 1e-12), lengths, axis=1)
        joint *= likelihoods
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), starts, dtype=np.float64)

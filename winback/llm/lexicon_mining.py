"""Mine a lexicon of abusive words and stems from labelled documents, in any language."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
)

from winback.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from winback.llm.tasks import make_batch_udf

STEM_LENGTHS = range(4, 9)
MAX_CANDIDATES = 5_000
MAX_FALSE_MATCHES = 100_000

# A term's evidence is the log-likelihood ratio of its toxic rate against the overall toxic rate.
# A term whose documents are already covered by other terms must meet the higher threshold.
MIN_EVIDENCE = 10.0
MIN_EVIDENCE_IF_EXPLAINED = 20.0
# A term counts as redundant if a stronger term occurs in this fraction of its toxic documents.
COOCCURRENCE_THRESHOLD = 0.8


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}0-9]+"), 0)


def mine_terms(examples: DataFrame) -> dict[str, float]:
    """Return the terms that predict ``toxic`` texts with their evidence scores, highest first.

    ``examples`` must be a bounded sample: each candidate's toxic ids are collected to the driver.
    """
    base_rate = examples.agg(avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return {}
    toxic, count = col("toxic"), col("count")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return coalesce(observed * log(observed / (count * expected_rate)), lit(0.0))

    likelihood_ratio = llr_term(toxic, base_rate) + llr_term(
        count - toxic, 1 - base_rate
    )
    specificity_order = (
        col("term").endswith(STEM_WILDCARD),
        desc(F.length("term")),
        col("term"),
    )
    evidence_order = desc("evidence"), *specificity_order
    candidates = (
        _explode_terms(examples)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.count("*").alias("count"))
        .filter(toxic >= count * (1 + base_rate) / 2)
        .select("term", likelihood_ratio.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(*evidence_order)
        .limit(MAX_CANDIDATES)
    )
    occurrences = _explode_terms(examples.filter(toxic == 1)).join(
        broadcast(candidates), "term"
    )
    docs_by_term = occurrences.groupBy("term", "evidence").agg(collect_set("doc_id"))

    selected_terms = {}
    selected_doc_sets = []
    covered_docs = set()
    for term, evidence, doc_ids in docs_by_term.orderBy(*evidence_order).take(
        MAX_CANDIDATES
    ):
        term_docs = set(doc_ids)
        is_redundant = any(
            len(term_docs & other) >= COOCCURRENCE_THRESHOLD * len(term_docs)
            for other in selected_doc_sets
        )
        if len(term_docs - covered_docs) > 1 or (
            evidence >= MIN_EVIDENCE_IF_EXPLAINED and not is_redundant
        ):
            selected_terms[term] = evidence
            selected_doc_sets.append(term_docs)
            covered_docs |= term_docs
    return selected_terms


def find_false_matches(examples: DataFrame, lexicon: Lexicon) -> pa.Array:
    """Return false positives: words that fuzzy-match a term but occur in several clean texts."""
    fuzzy_match_udf = make_batch_udf(
        examples.sparkSession, partial(_is_fuzzy_match, lexicon), "boolean"
    )
    words = explode(array_distinct(tokenize_words(col("text")))).alias("word")
    clean_words = (
        examples.filter("toxic = 0")
        .select(words)
        .groupBy("word")
        .count()
        .filter("count > 1")
    )
    false_matches = clean_words.filter(fuzzy_match_udf("word"))
    most_frequent = false_matches.orderBy(desc("count"), "word").limit(
        MAX_FALSE_MATCHES
    )
    return most_frequent.toArrow()["word"].combine_chunks()


def _is_fuzzy_match(lexicon: Lexicon, words: pa.Array) -> pa.Array:
    term_indices, edit_distances = lexicon.match(words)
    return pa.array((term_indices >= 0) & (edit_distances > 0))


def _explode_terms(examples: DataFrame) -> DataFrame:
    """Return one row per distinct word and stem in each example."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter("words", lambda word: F.length(word) >= length)
        return transform(
            eligible_words, lambda w: concat(w.substr(1, length), lit(STEM_WILDCARD))
        )

    tokenized = examples.withColumn(
        "words", array_distinct(tokenize_words(col("text")))
    )
    whole_words = F.filter("words", lambda word: F.length(word) <= MAX_TERM_LENGTH)
    terms = array_distinct(concat(whole_words, *map(extract_stems, STEM_LENGTHS)))
    return tokenized.select("doc_id", "toxic", explode(terms).alias("term"))

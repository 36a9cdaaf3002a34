"""URL filtering with explicit rules, falling back to a lexical classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of host and path. It is a Spark
ML pipeline, so inference needs neither Python workers nor a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from winback.llm.lookups import bounded_sample
from winback.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
# Number of hash buckets per URL part; host and path are hashed separately.
NUM_BUCKETS = 1 << 15
REGULARISATION = 1e-4
MAX_ITERATIONS = 30

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_PARTS = ("host", "path")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host, its subdomains and a path prefix, e.g. ``example.org/a``."""

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        domain, slash, prefix = self.pattern.partition("/")
        return concat(lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + prefix
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or a constant probability if training lacked either class."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0


def train_url_classifier(
    labelled_df: DataFrame, *, max_examples: int = 50_000
) -> UrlClassifier:
    """Fit on at most ``max_examples`` distinct rows of ``url`` and a boolean ``blocked``.

    Rows with a null in either are ignored. Without examples, the classifier allows everything.
    """
    valid_df = labelled_df.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    training_df = materialize(bounded_sample(valid_df.distinct(), max_examples, "url"))
    block_rate = training_df.agg(avg("label")).first()[0] or 0.0
    if block_rate in (0, 1):
        return UrlClassifier(None, block_rate)
    estimator = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, standardization=False
    )
    return UrlClassifier(estimator.fit(_with_features(_with_url_parts(training_df))))


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    Both are empty if ``url`` is null or has no ``://``, and neither is truncated. The longest
    matching rule takes precedence, with block rules winning ties. If no rule matches, a page is
    blocked when its probability is at least ``threshold``. Rows are classified independently, so
    duplicates are preserved and other columns pass through.
    """
    parsed_df = _with_url_parts(pages.select("url", struct("*").alias("row")))
    probability = lit(classifier.constant)
    if classifier.regression is not None:
        parsed_df = classifier.regression.transform(_with_features(parsed_df))
        probability = vector_to_array(col("probability"))[1]
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
    )
    conditions = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    model_verdict = when(probability >= threshold, BLOCK).otherwise(ALLOW)
    null_rule = lit(None).cast("string")
    columns = {name: col("row")[name] for name in pages.columns} | {
        "host": col("host"),
        "path": col("path"),
        "rule": coalesce(
            *(when(matches, rule.pattern) for matches, rule in conditions), null_rule
        ),
        "verdict": coalesce(
            *(when(matches, rule.verdict) for matches, rule in conditions),
            model_verdict,
        ),
        "block_probability": probability,
    }
    return parsed_df.select(*(column.alias(name) for name, column in columns.items()))


def extract_host(url: Column) -> Column:
    """Extract the URL's host with A-Z lower-cased, or an empty string if it has none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def _with_url_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"host": extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )


def _with_features(rows: DataFrame) -> DataFrame:
    """Add hashed n-gram features, L2-normalized per part so long paths do not outweigh the host."""
    stages = []
    for part in _URL_PARTS:
        delimited = concat(lit("^"), lower(part), lit("$"))
        ngrams = [
            regexp_extract_all(delimited, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_LENGTHS
        ]
        rows = rows.withColumn(f"{part}_ngrams", concat(*ngrams))
        hashing_tf = HashingTF(numFeatures=NUM_BUCKETS, binary=True)
        stages.append(
            hashing_tf.setInputCol(f"{part}_ngrams").setOutputCol(f"{part}_counts")
        )
        stages.append(Normalizer(inputCol=f"{part}_counts", outputCol=f"{part}_vector"))
    assembler = VectorAssembler(
        inputCols=[f"{part}_vector" for part in _URL_PARTS], outputCol="features"
    )
    return PipelineModel([*stages, assembler]).transform(rows)

"""Tests for URL rules and the fallback classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import generate_random_words
from tests.support import collect_sorted_rows
from winback.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from winback.runtime import create_local_dataframe

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(ALLOW, "org/es/archive/2"),
]
RULES += [UrlRule(ALLOW, "org/es/same-len")]

# Maps each URL to its expected (host, path, matched rule).
CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.org/es/": ("", "", None),
    "HTTP://WWW.Example.ORG/es/A?q=/x#y": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org/es/archive/2": (
        "example.org",
        "/es/archive/2",
        "org/es/archive/2",
    ),
    "http://example.org/es/same-len": (
        "example.org",
        "/es/same-len",
        "example.org/es/",
    ),
    "http://example.org?to=http://a.org/": ("example.org", "", None),
    "://É.org:80/a\nb": ("É.org:80", "/a\nb", None),
    "http://a.test/" + "x" * 50_000: ("a.test", "/" + "x" * 50_000, None),
}


def generate_urls(seed, count):
    rng, rows = random.Random(seed), []
    templates = [("-casino", ""), ("", "cheap-pills/"), ("-news", ""), ("", "docs/")]
    for i in range(count):
        name, page = generate_random_words(rng, 2)
        host_suffix, path_prefix = templates[i % 4]
        rows.append(
            (f"https://{name}{host_suffix}.test/{path_prefix}{page}", i % 4 < 2)
        )
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*generate_urls(1, 200) * 2, (None, True), ("https://a.test/", None)]
    return train_url_classifier(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA), max_examples=150
    )


def test_classifies_unseen_urls_by_host_and_path(spark, classifier):
    predictions = classify_urls(
        create_local_dataframe(spark, generate_urls(2, 200), LABELLED_SCHEMA),
        classifier,
    ).toPandas()
    assert ((predictions.verdict == BLOCK) == predictions.blocked).mean() >= 0.98


def test_longest_matching_rule_takes_precedence(spark, classifier):
    urls_df = create_local_dataframe(spark, [(url,) for url in CASES] * 2, "url string")
    urls_df = urls_df.withColumns(
        dict.fromkeys(["host", "features", "probability"], lit("mine"))
    )
    predictions = classify_urls(urls_df, classifier, RULES).collect()
    rule_verdicts = {rule.pattern: rule.verdict for rule in RULES}
    assert len(predictions) == 2 * len(CASES)
    for row in predictions:
        assert (row.host, row.path, row.rule, row.features) == (*CASES[row.url], "mine")
        classifier_verdict = BLOCK if row.block_probability >= 0.5 else ALLOW
        assert row.verdict == rule_verdicts.get(row.rule, classifier_verdict)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.test/", True)], BLOCK)]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, rows, verdict
):
    classifier = train_url_classifier(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    )
    urls_df = create_local_dataframe(spark, generate_urls(3, 2), LABELLED_SCHEMA)
    assert (
        collect_sorted_rows(classify_urls(urls_df, classifier), "verdict")
        == [(verdict,)] * 2
    )
    assert classify_urls(urls_df.limit(0), classifier).isEmpty()

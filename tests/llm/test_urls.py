"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import math
import random
import re

import pytest
import xxhash

from rxassay.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import TINY_LIMITS, settings

LABELLED_DDL = "url string, blocked boolean"
RULE_DDL = "verdict string, host string, path string"
RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def labelled(seed):
    """Generate labelled URLs in which "casino" is blocked only in the host and "crack" only in the path."""
    labels = {
        "http://{}-casino.test/{}": True,
        "http://{}.test/{}/crack": True,
        "http://{}.test/{}/casino": False,
    }
    labels |= {"http://{}-crack.test/{}": False, "http://{}.test/{}": False}
    return [
        (template.format(*words(f"{seed}{i}{template}", 2)), labels[template])
        for template in labels
        for i in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*labelled("train") * 2, (None, True), ("http://a.test/", None)]
    return fit_url_model(
        with_conflicting_columns(make_documents_df(spark, rows, LABELLED_DDL), "label"),
        max_examples=250,
    )


def test_classifies_unseen_urls_by_host_and_path_features(spark, model):
    pages_df = with_conflicting_columns(
        make_documents_df(spark, labelled("test"), LABELLED_DDL), "verdict", "risk"
    )
    result = classify_urls(pages_df, model).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in result) >= 0.98 * len(
        result
    )
    assert_extra_columns_preserved(result, "host")


def test_longest_matching_rule_overrides_model(spark, model):
    long_path = "/" + "é" * 100_000
    expected = {
        "HTTP://WWW.Example.COM/en/a?q=/#x": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://big-casino.com/EN/": ("big-casino.com", "/EN/", "com/", ALLOW),
        "http://big-casino.test#://example.com/en/": (
            "big-casino.test",
            "",
            None,
            BLOCK,
        ),
        f"x://É.com{long_path}": ("É.com", long_path, "com/", ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    result = classify_urls(
        make_documents_df(spark, [(url,) for url in expected] * 2, "url string"),
        model,
        RULES,
    ).collect()
    assert len(result) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == expected


def reference_probability(model, host, path):
    feature_indices = set()
    for name, part in (("host", host), ("path", path)):
        text, seed = re.sub(
            r"[\W_]+", ".", f".{part}.".lower()
        ), xxhash.xxh64_intdigest(name.encode(), 42)
        ngrams = (
            text[i : i + size].encode("utf-32-be")
            for size in (3, 4, 5)
            for i in range(len(text))
        )
        feature_indices |= {
            xxhash.xxh64_intdigest(ngram, seed) % (len(model.weights) - 1)
            for ngram in ngrams
        }
    logit = sum(float(model.weights[i]) for i in feature_indices) / math.sqrt(
        len(feature_indices)
    ) + float(model.weights[-1])
    return 1 / (1 + math.exp(-logit))


def test_probabilities_match_reference_and_threshold_is_exclusive(spark, model):
    pages_df = make_documents_df(spark, labelled("plain")[::10], LABELLED_DDL)
    result = classify_urls(pages_df, model).collect()
    for row in result:
        assert row.block_probability == pytest.approx(
            reference_probability(model, row.host, row.path)
        )
    at_threshold_df = classify_urls(
        pages_df.where(pages_df.url == result[0].url),
        model,
        threshold=result[0].block_probability,
    )
    assert at_threshold_df.first().verdict == ALLOW


def reference_rule_match(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        default=None,
    )
    return (best.name, best.verdict) if best else (None, ALLOW)


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS])
def test_rule_table_verdicts_match_reference(spark, limits):
    rng = random.Random(0)

    def make_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 5)))

    rules = [
        UrlRule(rng.choice((ALLOW, BLOCK)), *make_host_and_path(2)) for _ in range(1000)
    ]
    rules += [UrlRule(BLOCK, "crowded.test", f"/{i}/") for i in range(2000)] + [
        UrlRule(BLOCK, "bare.test")
    ]
    rows = [(rule.verdict, rule.host, rule.path) for rule in rules[:-1]]
    rows += [
        (BLOCK, "bare.test", None),
        (BLOCK, None, "/"),
        (None, "a", "/"),
        ("maybe", "b", "/"),
    ]
    urls = [f"http://{''.join(make_host_and_path(1))}" for _ in range(400)] + [
        "http://x.bare.test/y",
        None,
        "",
    ]
    urls += [f"http://crowded.test/{i}/page" for i in range(1950, 2050)] * 2
    pages_df = with_conflicting_columns(
        make_documents_df(spark, [(url,) for url in urls], "url string"),
        "suffix",
        "ruling",
    )
    with settings(spark, limits):
        result = classify_urls(
            pages_df, None, make_documents_df(spark, rows, RULE_DDL)
        ).collect()
    assert (
        len(result) == len(urls)
        and 200 < sum(row.rule is not None for row in result) < 500
    )
    assert all(
        (row.rule, row.verdict) == reference_rule_match(rules, row.host, row.path)
        for row in result
    )
    assert_extra_columns_preserved(result, "host")


def test_handles_empty_inputs(spark, model):
    empty_df = make_documents_df(spark, [], LABELLED_DDL)
    assert (
        fit_url_model(empty_df) is None
        and classify_urls(empty_df, model, RULES).collect() == []
    )
    unscored_row = classify_urls(
        make_documents_df(spark, [("http://casino.test/",)], "url string"), None
    ).first()
    assert (unscored_row.verdict, unscored_row.block_probability) == (ALLOW, None)
    page_df = make_documents_df(spark, [("http://a.test/",)], "url string")
    assert (
        classify_urls(page_df, None, make_documents_df(spark, [], RULE_DDL))
        .first()
        .rule
        is None
    )

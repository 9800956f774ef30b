"""Tests that matching rules take precedence and the classifier generalizes to unseen URLs. All URLs are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from forecourt.llm.urls import UrlClassifier, UrlRule, filter_urls, train_url_classifier
from tests.llm.corpora import with_clashing_columns, words
from tests.support import row_counts, create_df, get_physical_plan, values

ALLOW_ALL = UrlClassifier(None)
RULES = [
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("block", "com", "/de/"),
]
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate random (url, blocked) rows. Every second URL is blocked and has a spam keyword in its host or path."""
    rng, rows = Random(seed), []
    for i in range(count):
        parts = words(rng.getrandbits(32), 2)
        parts[rng.randrange(2)] += rng.choice(["casino", "cheap-pills", "adtrack"]) * (
            i % 2
        )
        rows.append(("https://{}.test/{}".format(*parts), i % 2 == 1))
    return rows


def create_pages_df(spark, *urls):
    return with_clashing_columns(
        create_df(spark, [(url,) for url in urls], "url string")
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(
        create_df(spark, generate_labelled_urls(1, 200), LABELLED_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/21#1", "example.org", "/en/21", "org/", "allow"),
        ("https://myexample.org/en/1", "myexample.org", "/en/1", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("://Ä.COM/de/\n://x", "Ä.com", "/de/\n://x", "com/de/", "block"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    verdicts_df = filter_urls(
        create_pages_df(spark, *[row[0] for row in expected]), ALLOW_ALL, RULES
    )
    assert row_counts(verdicts_df, "url", "host", "path", "rule", "verdict") == Counter(
        expected
    )


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "org", "/xy")]
    for ordered_rules in (rules, rules[::-1]):
        assert values(
            filter_urls(
                create_pages_df(spark, "http://a.org/xy"), ALLOW_ALL, ordered_rules
            ),
            "verdict",
        ) == [ordered_rules[0].verdict]


def test_held_out_urls_are_classified_by_subwords_unless_rule_matches(
    spark, classifier
):
    held_out_df = create_df(spark, generate_labelled_urls(2, 200), LABELLED_SCHEMA)
    verdicts_df = filter_urls(held_out_df, classifier)
    assert row_counts(verdicts_df, "blocked", "verdict") == {
        (True, "block"): 100,
        (False, "allow"): 100,
    }
    assert set(
        values(
            filter_urls(held_out_df, classifier, [UrlRule("allow", "test")]), "verdict"
        )
    ) == {"allow"}
    assert not re.search("Exchange|Python", get_physical_plan(verdicts_df))


def test_scores_edge_case_urls_and_preserves_other_columns(spark, classifier):
    verdicts_df = filter_urls(
        create_pages_df(spark, None, "", "http://long.test/" + "é😀/" * 100_000),
        classifier,
    )
    assert row_counts(verdicts_df, "verdict", "features") == {("allow", "theirs"): 3}
    assert filter_urls(create_pages_df(spark), classifier).isEmpty()


@pytest.mark.parametrize(
    ("labels", "verdict"),
    [([], "allow"), ([False, None], "allow"), ([True, True], "block")],
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    rows = [
        *[("http://a.test/", label) for label in labels],
        (None, True),
        (None, False),
    ]
    trained_classifier = train_url_classifier(create_df(spark, rows, LABELLED_SCHEMA))
    assert values(
        filter_urls(create_pages_df(spark, "http://b.test/"), trained_classifier),
        "verdict",
    ) == [verdict]

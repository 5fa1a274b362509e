"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import pytest

from feedloom.llm.urls import Rule, UrlClassifier, classify_urls, train_classifier
from tests.llm.support import words
from tests.support import assert_same_rows, collect_rows

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def pages(spark, urls):
    rows = [(index or None, url, 0, 0, 0) for index, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id bigint, url string, host int, features int, verdict int"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.com/", "a.com", "/", "com/", "allow"),
        ("http://a.com/", "a.com", "/", "com/", "allow"),
        (
            "HTTPS://Blog.EXAMPLE.com/en/A?x=://y/#z",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://www.example.com/en/#top",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        ("http://É.com:80/a\nb", "É.com:80", "/a\nb", None, "block"),
        (
            "http://tie.org/" + "x" * 50_000,
            "tie.org",
            "/" + "x" * 50_000,
            "tie.org/",
            "block",
        ),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    tied_rules = [Rule("block", "tie.org", "/"), Rule("allow", "tie.org", "/")]
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]),
        UrlClassifier(None, 1.0),
        RULES + tied_rules,
    )
    assert_same_rows(
        classified_df.drop("block_probability"),
        [(n or None, *case[1:]) for n, case in enumerate(cases)],
    )


def test_classifier_generalises_to_unseen_hosts_and_paths(spark):
    def make_example(index, name):
        host = [
            f"{name}casino",
            f"pills-{name}",
            name,
            f"{name}-news",
            f"library.{name}",
            name,
        ][index % 6]
        path = "/jackpot/" if index % 6 == 2 else "/articles/"
        return f"https://{host}.test{path}{index}", index % 6 < 3

    examples = [
        make_example(index, name)
        for index, name in enumerate(sorted(set(words(900, "hosts"))))
    ]
    training = examples[:600] + [(None, False), ("http://a.test/", None)]
    held_out = examples[600:]
    classifier = train_classifier(
        spark.createDataFrame(training, LABELLED_URL_SCHEMA), max_examples=400
    )
    classified_df = classify_urls(
        pages(spark, [url for url, _ in held_out]), classifier
    )
    verdicts = dict(collect_rows(classified_df.select("page_id", "verdict")))
    is_correct = [
        (verdicts[index or None] == "block") == blocked
        for index, (_, blocked) in enumerate(held_out)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, None], "block")]
)
def test_single_class_labels_produce_constant_classifier(spark, labels, verdict):
    classifier = train_classifier(
        spark.createDataFrame(
            [("http://a.test/", label) for label in labels], LABELLED_URL_SCHEMA
        )
    )
    assert (
        classify_urls(pages(spark, ["http://b.test/"]), classifier).first().verdict
        == verdict
    )
    assert classify_urls(pages(spark, []), classifier, RULES).count() == 0

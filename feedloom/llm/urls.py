"""Allow or block URLs using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of host and path. It is trained on a
small table of labelled URLs, and recognises hosts that are spelled like the blocked ones. Classification is
a projection that runs in the JVM: there is no shuffle, so a host with many pages causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.corpus import lower_ascii, stored_steps, text_or_empty

NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 2**17

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or the constant `blocked_share` if all training labels were the same."""

    model: LogisticRegressionModel | None
    blocked_share: float

    def score(self, url_parts: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.model is None:
            return url_parts.withColumn("block_probability", F.lit(self.blocked_share))
        probability = vector_to_array(F.col("probability"))[1].alias(
            "block_probability"
        )
        return self.model.transform(_with_features(url_parts)).select(
            *url_parts.columns, probability
        )


def extract_host_and_path(url_col: str = "url") -> list[Column]:
    """Extract the lowercased host and the path after the first `://`. Both are empty if the URL is null or has no `://`."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def train_classifier(
    labelled_urls: DataFrame, max_examples: int = 50_000, reg_param: float = 1e-4
) -> UrlClassifier:
    """Train a classifier on rows with a `url` and a boolean `blocked` label.

    Unlabelled rows and duplicates are dropped, then the `max_examples` rows with the lowest hashes are used.
    Single-class labels give a constant classifier; with no labels, the classifier allows every URL.
    """
    examples = (
        labelled_urls.select(
            *extract_host_and_path(), F.col("blocked").cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    with stored_steps(labelled_urls.sparkSession) as save:
        sample = save(
            examples.orderBy(F.xxhash64("host", "path"), "label").limit(max_examples)
        )
        blocked_share = sample.agg(F.avg("label")).first()[0] or 0.0
        if blocked_share in (0.0, 1.0):
            return UrlClassifier(None, blocked_share)
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=60, tol=1e-5
        )
        return UrlClassifier(regression.fit(_with_features(sample)), blocked_share)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each (`page_id`, `url`) row.

    The longest matching rule applies, with ties resolved in favour of blocking. If none matches, `rule` is null
    and the page is blocked if its probability is at least `threshold`. A null or malformed URL is treated as an
    empty host and path. Duplicate rows and null ids are classified like any other; other columns are ignored.
    """
    scored = classifier.score(
        pages.select("page_id", *extract_host_and_path())
    ).withColumn("fit", _longest_matching_rule(rules))
    prediction = F.when(F.col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability"
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(url_parts: DataFrame) -> DataFrame:
    ngrams_df = url_parts.withColumn(
        "grams", F.concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    return HashingTF(
        inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(ngrams_df)


def _char_ngrams(col_name: str) -> Column:
    """Extract character n-grams with boundary markers, prefixed so that host and path get separate weights."""
    padded = F.concat(F.lit("^"), col_name, F.lit("$"))
    ngrams = F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
            for size in NGRAM_SIZES
        )
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name[0]), ngram))

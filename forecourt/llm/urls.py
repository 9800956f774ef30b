"""URL filtering with explicit allow/block rules, falling back to a classifier over hashed character n-grams.

The classifier is Spark ML's logistic regression, so both training and scoring run in the executors' JVMs.
Filtering is a map-only operation with no shuffle, so it is unaffected by host skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from forecourt.llm.frames import unpack_doc

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LABELS_PER_TASK = 50_000


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's identifier in results. When several rules match, the longest name takes precedence."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted logistic regression, or a ``constant`` score if the training data has fewer than two classes."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that a row's ``host`` and ``path`` should be blocked."""
        if self.regression is None:
            return urls.withColumn("block_score", lit(self.constant))
        scored = self.regression.transform(
            _with_features(urls, self.regression.numFeatures)
        )
        return scored.select(
            *urls.columns, vector_to_array(col("probability"))[1].alias("block_score")
        )


def host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` without query or fragment.

    Both are empty for a URL that is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def train_url_classifier(
    labelled_urls: DataFrame,
    prior: float = 0.15,
    num_features: int = 2**16,
    l2_penalty: float = 0.001,
) -> UrlClassifier:
    """Train a classifier on the rows of ``labelled_urls`` with a non-null ``url`` and boolean ``blocked`` label.

    Blocked URLs are heavily overrepresented in labelled data compared with a crawl, so they are reweighted to the
    class ``prior``. This allows URLs with only unseen words by default. N-grams are hashed into ``num_features``
    features, regularised by ``l2_penalty``. Rows are not deduplicated. With no labels, the classifier blocks nothing.
    """
    examples = labelled_urls.dropna(subset=["url", "blocked"])
    examples = examples.select(
        *host_and_path(col("url")), col("blocked").cast("double").alias("label")
    )
    count, blocked_fraction = examples.agg(F.count("*"), avg("label")).first()
    if blocked_fraction in (None, 0, 1):
        return UrlClassifier(None, blocked_fraction or 0.0)
    weight = when(col("label") == 1, prior / blocked_fraction).otherwise(
        (1 - prior) / (1 - blocked_fraction)
    )
    examples = examples.withColumn("weight", weight).repartition(
        count // _LABELS_PER_TASK + 1
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=l2_penalty, standardization=False, maxIter=40
    )
    return UrlClassifier(regression.fit(_with_features(examples, num_features)))


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule determines the verdict, with ties broken by list order. If no rule matches, ``rule``
    is null and the URL is blocked when ``block_score`` exceeds ``threshold``. Null or malformed URLs are scored
    with an empty host and path. Duplicate rows are preserved.
    """
    scored = classifier.score(
        pages.select(struct("*").alias("doc"), *host_and_path(col("url")))
    )
    host, path, score = map(col, ("host", "path", "block_score"))
    rule_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    prediction = when(score > threshold, "block").otherwise("allow")
    classified = scored.withColumn(
        "ruling", coalesce(*rule_matches, array(lit(None), prediction))
    )
    decision = col("ruling")
    return unpack_doc(
        classified,
        host=host,
        path=path,
        rule=decision[0],
        verdict=decision[1],
        block_score=score,
    )


def _with_features(urls: DataFrame, num_features: int) -> DataFrame:
    ngrams = concat(
        *[
            _ngrams(component, length)
            for component in ("host", "path")
            for length in NGRAM_LENGTHS
        ]
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(urls.withColumn("grams", ngrams))


def _ngrams(component: str, length: int) -> Column:
    """Extract overlapping n-grams from the host or path, with boundary markers and the component name as a prefix."""
    padded = concat(lit("^"), lower(component), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(f"{component}:"), ngram))

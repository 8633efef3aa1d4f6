"""Document quality scoring that combines a text classifier with host and path priors.

The fraction of good documents on a host is modeled as a beta distribution centered on the corpus
rate, and that of a path as one centered on its host's rate. Prior strengths are estimated from the
corpus (empirical Bayes), so small groups shrink toward their parent while large groups are
dominated by their own data. The smoothed path rate is the prior, which is then updated with the
evidence from each document's text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import (
    null_safe_key,
    hash_sample,
    utf8_bytes,
    with_arrow_columns,
)
from stayscope.llm.logistic import fit_weights
from stayscope.llm.texts import Texts
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed

WORD_BUCKETS = 256
SHAPE_FEATURES = 11
# Lower and upper bounds on the weight of the parent prior, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)
_EPSILON = 1e-6


def text_features(values: pa.Array) -> np.ndarray:
    """Return one feature row per text: intercept, text statistics and hashed word frequencies."""
    texts = Texts(values)
    n_words = np.maximum(texts.n_words, 1)
    n_chars = np.maximum(texts.word_chars, 1)
    ratios = [
        texts.n_symbols / n_chars,
        texts.n_capitals / n_chars,
        texts.n_digits / n_chars,
        texts.n_letterless_words / n_words,
        texts.n_repeat_words / n_words,
        np.maximum(texts.top_word_count - 1, 0) / n_words,
        texts.n_dup_lines / np.maximum(texts.n_lines, 1),
    ]
    sizes = np.log1p(
        [texts.n_words, n_chars / n_words, n_words / np.maximum(texts.n_lines, 1)]
    )
    hashes = np.fromiter(map(zlib.crc32, texts.words.dictionary.to_pylist()), np.int64)
    buckets = (hashes % WORD_BUCKETS)[texts.words.indices.to_numpy()]
    counts = np.bincount(
        buckets + WORD_BUCKETS * texts.word_owners, minlength=WORD_BUCKETS * len(texts)
    )
    frequencies = np.sqrt(counts.reshape(-1, WORD_BUCKETS) / n_words[:, None])
    # Scale up the intercept and ratios so that regularization has little effect on their weights.
    return np.column_stack(
        [np.full(len(texts), 10), *10 * np.array(ratios), *sizes, frequencies]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression weights and the fraction of good documents in the training set."""

    weights: np.ndarray
    good_share: float

    def evidence(self, values: pa.Array) -> list[np.ndarray]:
        """Return the log-likelihood ratio of good versus bad quality for each text."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return [(text_features(values) * self.weights).sum(axis=1) - prior_log_odds]


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192
) -> TextClassifier:
    """Fit a classifier on the ``text`` of at most ``max_examples`` labeled documents.

    ``labels`` has ``doc_id`` and ``quality``; values other than 0 and 1 are ignored, and duplicate
    rows count once. With no training examples, the classifier returns zero evidence for every text.
    """
    valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    sampled_labels = F.broadcast(hash_sample(valid_labels, max_examples, "doc_id"))
    examples = with_arrow_columns(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        lambda values: [list(text_features(values).astype(np.float32))],
        "features array<float>",
        utf8_bytes("text"),
    )
    columns = ["doc_id", "quality", "features"]
    sample = (
        examples.select(*columns)
        .distinct()
        .orderBy(*columns)
        .limit(max_examples)
        .toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    targets = sample["quality"].to_numpy().astype(float)
    weights = fit_weights(
        features.reshape(-1, SHAPE_FEATURES + WORD_BUCKETS), targets, penalty=1.0
    )
    return TextClassifier(weights, float(targets.sum() + 1) / (len(targets) + 2))


def _posterior(prior: Column) -> Column:
    """Return the probability that a document is good, given its ``evidence`` and a prior."""
    prior = F.least(F.greatest(prior, F.lit(_EPSILON)), F.lit(1 - _EPSILON))
    return prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count of the ``parent`` prior by the beta-binomial method of moments.

    The expected product of the deviations of two documents in the same group is the variance of the
    true group rates. Each group is weighted by its size minus one, so singletons have no effect.
    """
    deviation = "(good - n * parent)"
    sum_squares = "(good_squares - 2 * parent * good + n * parent * parent)"
    between_variance, total_variance = groups.selectExpr(
        f"sum(({deviation} * {deviation} - {sum_squares}) / n)",
        "sum((n - 1) * parent * (1 - parent))",
    ).first()
    if not total_variance or between_variance <= 0:
        return PRIOR_STRENGTH_RANGE[1]
    return float(np.clip(total_variance / between_variance - 1, *PRIOR_STRENGTH_RANGE))


def _shrink_to_prior(
    n_good: Column, n: Column, prior: Column, strength: float
) -> Column:
    return (n_good + strength * prior) / (n + strength)


def pool_evidence(
    scored: DataFrame, base_rate: float, threshold: float = 0.5
) -> DataFrame:
    """Combine each document's ``evidence`` with that of others on its ``host`` and ``path``.

    ``scored`` must also have ``doc_id``, and ``base_rate`` is the prior for text-only scores.
    Returns ``doc_id``, ``host``, ``path``, the text-only probability ``text_quality``, the smoothed
    leave-one-out rates ``host_quality`` and ``path_quality``, the posterior ``quality``, and a
    ``kept`` flag that is true when ``quality`` is at least ``threshold``.
    """
    scored = checkpointed(
        scored.select(
            "doc_id",
            "host",
            "path",
            "evidence",
            _posterior(F.lit(base_rate)).alias("text_quality"),
            null_safe_key(F.col("host")).alias("host_key"),
            null_safe_key(F.col("path")).alias("path_key"),
        )
    )
    # Decimal sums are exact, so the result does not depend on the partitioning.
    text_quality = F.col("text_quality")
    decimal_type = "decimal(28, 12)"
    path_sums = checkpointed(
        scored.groupBy("host_key", "path_key").agg(
            F.count("*").alias("n"),
            F.sum(text_quality.cast(decimal_type)).alias("good"),
            F.sum((text_quality * text_quality).cast(decimal_type)).alias(
                "good_squares"
            ),
        )
    )
    stat_columns = ("n", "good", "good_squares")
    sum_exprs = [F.sum(name).cast("double").alias(name) for name in stat_columns]
    corpus_sums = path_sums.agg(*sum_exprs).first()
    corpus_rate = F.lit(
        ((corpus_sums.good or 0) + base_rate) / ((corpus_sums.n or 0) + 1)
    )

    host_sums = path_sums.groupBy("host_key").agg(*sum_exprs)
    host_strength = _estimate_prior_strength(
        host_sums.withColumn("parent", corpus_rate)
    )
    site_stats = join_lookup(
        path_sums.withColumns(
            {name: F.col(name).cast("double") for name in stat_columns}
        ),
        host_sums.selectExpr("host_key", "n AS host_n", "good AS host_good"),
        ["host_key"],
    )
    host_rate = _shrink_to_prior(
        F.col("host_good"), F.col("host_n"), corpus_rate, host_strength
    )
    path_strength = _estimate_prior_strength(
        site_stats.filter("n < host_n").withColumn("parent", host_rate)
    )

    # Use leave-one-out priors to avoid counting a document's own text twice.
    host_prior = _shrink_to_prior(
        F.col("host_good") - text_quality,
        F.col("host_n") - 1,
        corpus_rate,
        host_strength,
    )
    path_prior = _shrink_to_prior(
        F.col("good") - text_quality, F.col("n") - 1, host_prior, path_strength
    )
    return (
        join_lookup(scored, site_stats, ["host_key", "path_key"])
        .withColumns({"host_quality": host_prior, "path_quality": path_prior})
        .withColumn("quality", _posterior(F.col("path_quality")))
        .select(
            "doc_id",
            "host",
            "path",
            "text_quality",
            "host_quality",
            "path_quality",
            "quality",
        )
        .withColumn("kept", F.col("quality") >= threshold)
    )


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the full ``text`` of every document. See ``pool_evidence`` for the output columns.

    ``host`` and ``path`` are any two nested grouping keys, such as those returned by
    ``urls.extract_host_and_folder``. A null host or path forms its own group, null text is treated
    as empty, and duplicate rows are each scored and counted. Other columns are ignored. Texts are
    read once and never shuffled.
    """
    keyed_docs = docs.select("doc_id", host.alias("host"), path.alias("path"), "text")
    scored = with_arrow_columns(
        keyed_docs, classifier.evidence, "evidence double", utf8_bytes("text")
    )
    return pool_evidence(scored, classifier.good_share, threshold)

"""Detect and redact PII using weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labelers vote on every candidate span in the corpus, and Spark counts
each vote pattern. Expectation-maximisation estimates each labeler's reliability from those counts,
which converts votes into probabilistic labels. These train a span classifier that also uses shape
and context features, so it generalises to spans on which the labelers abstain.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import utf8_bytes, with_arrow_columns
from stayscope.llm.logistic import fit_weights, sigmoid
from stayscope.llm.pii_candidates import KINDS, Candidate, find_candidates
from stayscope.llm.pii_labelers import (
    LABELERS,
    PRIOR_RELIABILITY,
    VOTE_FEATURES,
    Mention,
    span_features,
    apply_labelers,
)
from stayscope.session import checkpointed

# Probability that a candidate is PII when every labeler abstains.
PII_PRIOR_PROBABILITY = 0.2
# Strength of the reliability priors, as a pseudo-count of votes.
PRIOR_VOTES = 50
# Assume labelers are better than random but imperfect, which also makes the classes identifiable.
RELIABILITY_RANGE = (0.55, 0.99)
EXAMPLES_PER_PATTERN = 64
MAX_HASHED_FEATURES = 1024

_SPAN_TYPE = "struct<kind: string, start: bigint, end: bigint, is_base: boolean>"


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def vote_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming independent labeler errors."""
    return sigmoid(_log_odds(PII_PRIOR_PROBABILITY) + votes @ _log_odds(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, using expectation-maximisation.

    ``counts`` is the number of candidates for each row of ``votes``. Patterns with a single vote
    are excluded because no other labeler confirms or contradicts them.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = prior
    for _ in range(500):
        posteriors = vote_posteriors(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimates = (expected_correct + PRIOR_VOTES * prior) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


@dataclass(frozen=True)
class PiiModel:
    """Estimated reliabilities by labeler name and classifier weights by feature ID."""

    reliabilities: dict[str, float]
    weights: dict[int, float]

    def spans(self, text: str) -> list[Candidate]:
        """Return base spans and candidates classified as PII, sorted by kind and start offset."""

        def is_pii(candidate: Candidate) -> bool:
            mention = Mention.of(text, candidate)
            features = span_features(mention, apply_labelers(mention))
            return sum(self.weights.get(feature, 0) for feature in features) > 0

        pii_spans = [
            span for span in find_candidates(text) if span.is_base or is_pii(span)
        ]
        return sorted(pii_spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _decode_texts(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in values.to_pylist()]


def _ballots(values: pa.Array) -> list[list]:
    def label_span(text: str, candidate: Candidate) -> tuple:
        mention = Mention.of(text, candidate)
        votes = apply_labelers(mention)
        return mention.kind, votes, span_features(mention, votes)

    return [
        [
            [label_span(text, span) for span in find_candidates(text)]
            for text in _decode_texts(values)
        ]
    ]


def _fit_classifier(examples: list, reliabilities: np.ndarray) -> dict[int, float]:
    """Fit classifier weights to the vote posteriors, initialised from the labelers' log-odds.

    Each example is duplicated with its individual vote features masked, so that shape and context
    must also predict the label. Only the most frequent hashed features get a weight and the rest
    are dropped, so unrelated features never share a weight.
    """
    votes = np.reshape([example.votes for example in examples], (-1, len(LABELERS)))
    counts = Counter(feature for example in examples for feature in example.features)
    hashed_features = [
        feature for feature, _ in counts.most_common() if feature >= VOTE_FEATURES
    ]
    vocab = [*range(VOTE_FEATURES), *hashed_features[:MAX_HASHED_FEATURES]]
    columns = {feature: column for column, feature in enumerate(vocab)}
    features = np.zeros((len(examples), len(vocab)))
    for row, example in zip(features, examples):
        row[
            [columns[feature] for feature in example.features if feature in columns]
        ] = 1
    init_weights = np.zeros(len(vocab))
    vote_columns = slice(1, VOTE_FEATURES)
    init_weights[0] = _log_odds(PII_PRIOR_PROBABILITY)
    init_weights[vote_columns] = np.outer(_log_odds(reliabilities), [1, -1]).ravel()
    masked_features = features.copy()
    masked_features[:, vote_columns] = 0
    targets = np.tile(vote_posteriors(votes, reliabilities), 2)
    # Strongly regularise the bias and vote weights to avoid drift for kinds absent from the corpus.
    penalties = np.where(
        np.arange(len(vocab)) < VOTE_FEATURES, float(len(targets) + 1), 2.0
    )
    weights = fit_weights(
        np.vstack([features, masked_features]), targets, penalties, init_weights
    )
    return dict(zip(vocab, weights.tolist()))


def fit_pii_model(docs: DataFrame, max_examples: int = 2048) -> PiiModel:
    """Estimate reliabilities from all candidates in every ``text``, and train the span classifier.

    The classifier trains on at most ``max_examples`` spans, sampled evenly across kinds and vote
    patterns. No labels are needed. Without candidates, the model uses the prior reliabilities.
    """
    schema = "ballots array<struct<kind: string, votes: array<tinyint>, features: array<bigint>>>"
    votes_df = with_arrow_columns(
        docs.select("text"), _ballots, schema, utf8_bytes("text")
    )
    strata_df = checkpointed(
        votes_df.selectExpr("inline(ballots)")
        .withColumn("draw", F.xxhash64("features"))
        .groupBy(
            "kind", "votes", F.pmod("draw", F.lit(EXAMPLES_PER_PATTERN)).alias("turn")
        )
        .agg(F.count("*").alias("n"), F.min_by("features", "draw").alias("features"))
    )
    # Safe to collect: there are at most 3 ** len(LABELERS) patterns.
    patterns = sorted(strata_df.groupBy("votes").agg(F.sum("n").alias("n")).collect())
    reliabilities = estimate_reliabilities(
        np.reshape([pattern.votes for pattern in patterns], (-1, len(LABELERS))),
        np.array([pattern.n for pattern in patterns]),
        np.array([PRIOR_RELIABILITY[labeler] for labeler in LABELERS]),
    )
    examples = strata_df.orderBy("turn", "kind", "votes").take(max_examples)
    by_name = {
        labeler.__name__: float(value)
        for labeler, value in zip(LABELERS, reliabilities)
    }
    return PiiModel(by_name, _fit_classifier(examples, reliabilities))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or overwrite a ``pii_spans`` column with the spans detected in the full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_base``.
    Only base spans of different kinds can overlap. Null or empty text has no spans, and duplicate
    rows are preserved.
    """

    def detect(values: pa.Array) -> list[list]:
        return [[model.spans(text) for text in _decode_texts(values)]]

    return with_arrow_columns(
        docs, detect, f"pii_spans array<{_SPAN_TYPE}>", utf8_bytes("text")
    )


def _redact_spans(text: str, spans: list[Candidate]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as [EMAIL], keeping all rows and columns.

    Overlapping spans are merged into one tag. Null text and text without PII are left unchanged.
    """

    def redact(values: pa.Array) -> list[list]:
        detections = ((text, model.spans(text)) for text in _decode_texts(values))
        return [
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in detections
            ]
        ]

    nested_df = docs.select(F.struct("*").alias("doc"))
    redacted_df = with_arrow_columns(
        nested_df, redact, "redacted string", utf8_bytes("doc.text")
    )
    doc = F.col("doc").withField("text", F.coalesce("redacted", "doc.text"))
    return redacted_df.select(doc.alias("doc")).select("doc.*")

"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects cost but not which documents pass.
Each rule's cost and selectivity are measured on a sample. Rules with the most rejections per second
run first, and each rule is evaluated only on documents that passed all earlier rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.llm.frames import deterministic_uniform, utf8_bytes, with_arrow_columns
from stayscope.llm.texts import Texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Minimum denominator for line fractions, since short texts can reach high fractions by chance.
MIN_LINES = 5


class Rule(NamedTuple):
    """A named filter. ``rejects`` returns a boolean per text that must depend only on that text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _line_fraction(counts: np.ndarray, texts: Texts) -> np.ndarray:
    return counts / np.maximum(texts.n_lines, MIN_LINES)


# Thresholds for English-like prose, mostly from Rae et al. (2021), appendix A.
PROSE_RULES = (
    Rule("too_few_words", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: _line_fraction(t.n_dup_lines, t) > 0.3),
    Rule("short_words", lambda t: t.word_chars < 3 * t.n_words),
    Rule("long_words", lambda t: t.word_chars > 10 * t.n_words),
    Rule("symbols", lambda t: t.n_symbols > 0.1 * t.n_words),
    Rule("letterless_words", lambda t: t.n_letterless_words > 0.2 * t.n_words),
    Rule("capitals", lambda t: t.n_capitals > 0.4 * t.word_chars),
    Rule("digits", lambda t: t.n_digits > 0.3 * t.word_chars),
    Rule("dominant_word", lambda t: t.top_word_count > 0.3 * t.n_words),
    Rule("bullet_lines", lambda t: _line_fraction(t.n_bullet_lines, t) > 0.9),
    Rule("ellipsis_lines", lambda t: _line_fraction(t.n_ellipsis_lines, t) > 0.3),
)


class CascadeStage(NamedTuple):
    """A rule, its cost in CPU seconds per document, and its rejection rate on the stage's input."""

    rule: Rule
    cost: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, and the ``Texts`` metrics to report for every document."""

    stages: tuple[CascadeStage, ...]
    reported: tuple[str, ...] = ()

    def judge(self, values: pa.Array) -> list[np.ndarray]:
        texts = Texts(values)
        metrics = [getattr(texts, name) for name in self.reported]
        rejected_by = np.full(len(texts), None, object)
        remaining_indices = np.arange(len(texts))
        for stage in self.stages:
            if not len(remaining_indices):
                break
            rejected = stage.rule.rejects(texts)
            if rejected.any():
                rejected_by[remaining_indices[rejected]] = stage.rule.name
                remaining_indices, texts = remaining_indices[~rejected], texts.subset(
                    ~rejected
                )
        return [*metrics, np.equal(rejected_by, None), rejected_by]


def order_rules(
    rules: Sequence[Rule], costs: np.ndarray, rejections: np.ndarray
) -> list[CascadeStage]:
    """Greedily order rules by rejection rate per cost, given a (document, rule) rejection matrix.

    Each step considers only the remaining documents, so rejections already made by an earlier rule
    are not counted again. Rules with no additional rejections are ordered by increasing cost.
    """
    stages, pending = [], list(range(len(rules)))
    while pending:
        selectivity = (rejections.sum(axis=0) + 0.5) / (len(rejections) + 1)
        best = max(pending, key=lambda i: selectivity[i] / max(costs[i], 1e-12))
        stages.append(
            CascadeStage(rules[best], float(costs[best]), float(selectivity[best]))
        )
        pending.remove(best)
        rejections = rejections[~rejections[:, best]]
    return stages


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    reported: Sequence[str] = (),
    sample_size: int = 2000,
) -> Cascade:
    """Profile and order the rules using at most ``sample_size`` documents, sampled by ``doc_id``.

    The ``reported`` metrics are computed for all documents anyway, so they are excluded from rule
    costs. Texts are profiled in their input partitions to avoid collecting potentially long texts
    in one task. If there are no documents, the rules keep their original order.
    """

    def profile_rules(values: pa.Array) -> list[list]:
        texts = Texts(values)
        for name in reported:
            getattr(texts, name)
        rejected = np.zeros((len(texts), len(rules)), bool)
        costs = []
        for i, rule in enumerate(rules):
            texts_copy = texts.subset(np.ones(len(texts), bool))
            start_time = time.process_time()
            rejected[:, i] = rule.rejects(texts_copy)
            costs.append((time.process_time() - start_time) / len(texts))
        return [rejected.tolist(), [costs] * len(texts)]

    candidates = docs.select(
        (deterministic_uniform("sample", "doc_id") * docs.count()).alias("place"),
        "text",
    )
    sample = candidates.filter(f"place < {sample_size}")
    schema = "verdicts array<boolean>, costs array<double>"
    profiled = with_arrow_columns(
        sample, profile_rules, schema, utf8_bytes("text")
    ).drop("text")
    rows = profiled.orderBy("place").take(sample_size)
    shape = (len(rows), len(rules))
    rejections = np.array([row.verdicts for row in rows], bool).reshape(shape)
    costs = np.reshape([row.costs for row in rows], shape).sum(axis=0) / max(
        len(rows), 1
    )
    return Cascade(tuple(order_rules(rules, costs, rejections)), tuple(reported))


def apply_cascade(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Add the reported metrics, a ``kept`` flag and the first failing rule as ``rejected_by``.

    Rules are evaluated on full texts, without a shuffle. Null text has zero words, duplicate rows
    get the same result, and existing columns with an output column's name are replaced. Only
    ``rejected_by`` depends on rule order.
    """
    columns = [
        *(f"{name} bigint" for name in cascade.reported),
        "kept boolean, rejected_by string",
    ]
    return with_arrow_columns(
        docs, cascade.judge, ", ".join(columns), utf8_bytes("text")
    )

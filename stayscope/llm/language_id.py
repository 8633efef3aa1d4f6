"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of excerpts. Inference is a single pass with no shuffle:
each task splits its texts into windows, scores them in large vectorized batches, and averages the
probabilities over all positions of each text.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm import gru
from stayscope.llm.frames import deterministic_uniform, utf8_bytes, with_arrow_columns
from stayscope.llm.texts import Texts, indices_within_groups

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
EXCERPT_BYTES = 256
TRAINING_BATCH_SHAPE = (64, 64)
WINDOW_BYTES = 512
# Overlap read on each side of a window, so that bytes at its edges also have context.
MARGIN_BYTES = 16
UNITS_PER_BATCH = 8192
_CASE_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the trained network, which is ``None`` if there are no languages."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    def predict(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean probability over all positions."""
        texts = Texts(values)
        # Column 0 is "undetermined" and is selected only when no position was labelled.
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for text_ids, _, valid_mask, probabilities in self._label_windows(texts):
            probabilities *= valid_mask[:, None]
            np.add.at(totals[:, 1:], text_ids, probabilities.sum(axis=0).T)
        names = np.array([UNDETERMINED, *self.languages], object)
        return names[totals.argmax(axis=1)], totals.max(axis=1) / totals.sum(
            axis=1
        ).clip(1e-9)

    def runs(self, values: pa.Array) -> list[list[tuple[int, int, str]]]:
        """Return each text's contiguous byte ranges that share a predicted language."""
        texts = Texts(values)
        labels = np.zeros(len(texts.data), np.int16)
        for _, starts, valid_mask, probabilities in self._label_windows(texts):
            positions = starts + np.arange(len(valid_mask))[:, None]
            labels[positions[valid_mask]] = 1 + probabilities.argmax(axis=1)[valid_mask]
        names, runs = (UNDETERMINED, *self.languages), []
        for text_labels in np.split(labels, texts.offsets[1:-1]):
            bounds = np.flatnonzero(
                np.diff(text_labels, prepend=-1, append=-1)
            ).tolist()
            runs.append(
                [
                    (start, end, names[text_labels[start]])
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
        return runs

    def _label_windows(self, texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text indices, starts, non-padding mask, class probabilities) per window batch."""
        if self.network is None:
            return
        window_counts = -(-np.diff(texts.offsets) // WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_ids] + WINDOW_BYTES * indices_within_groups(
            window_counts
        )
        widths = np.minimum(texts.offsets[text_ids + 1] - starts, WINDOW_BYTES)
        widest_first = np.argsort(-widths, kind="stable")
        batch_size = max(UNITS_PER_BATCH // max(self.network.readout.shape), 1)
        for offset in range(0, len(text_ids), batch_size):
            batch = widest_first[offset : offset + batch_size]
            width = widths[batch[0]]
            sequences = _read(
                texts,
                text_ids[batch],
                starts[batch] - MARGIN_BYTES,
                width + 2 * MARGIN_BYTES,
            )
            window = slice(MARGIN_BYTES, MARGIN_BYTES + width)
            probabilities = self.network.probabilities(sequences)[window]
            yield text_ids[batch], starts[batch], sequences[
                window
            ] != gru.PADDING, probabilities


def _read(
    texts: Texts, text_ids: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Read one column of case-folded bytes per start offset, padding positions outside the text."""
    positions = starts + np.arange(length)[:, None]
    sequences = _CASE_FOLDED[texts.data.take(positions, mode="clip")]
    is_padding = (positions < texts.offsets[text_ids]) | (
        positions >= texts.offsets[text_ids + 1]
    )
    sequences[is_padding] = gru.PADDING
    return sequences


def _training_batches(
    excerpts: Texts, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random excerpt spans and their labels.

    About a quarter switch to another excerpt partway through, to simulate mixed-language text.
    """
    length, batch_size = TRAINING_BATCH_SHAPE
    max_offsets = np.maximum(np.diff(excerpts.offsets) - length, 0)
    sample_weights = 1 / np.bincount(labels)[labels]

    def sample_spans() -> tuple[np.ndarray, np.ndarray]:
        excerpt_ids = rng.choice(
            len(excerpts), batch_size, p=sample_weights / sample_weights.sum()
        )
        starts = excerpts.offsets[excerpt_ids] + rng.integers(
            max_offsets[excerpt_ids] + 1
        )
        return _read(excerpts, excerpt_ids, starts, length), labels[excerpt_ids]

    while True:
        switch_mask = np.arange(length)[:, None] >= rng.integers(
            4 * length, size=batch_size
        )
        yield tuple(
            np.where(switch_mask, *pair) for pair in zip(sample_spans(), sample_spans())
        )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8192,
    steps: int | None = None,
    units: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of at most ``max_examples`` documents, sampled by ``doc_id``.

    The sample is stratified equally across languages, and each document contributes one excerpt
    at a random offset. Rows with no language or no letters are ignored; if none remain, the model
    always predicts undetermined. By default, ``steps`` and ``units`` scale with the language count.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter("text"))
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), None)

    doc_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    sample_rank = (
        deterministic_uniform(f"language sample {seed}", "doc_id", "text") * doc_count
    )
    max_offset = F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0))
    start = (deterministic_uniform(f"excerpt {seed}", "doc_id") * max_offset).cast(
        "int"
    ) + 1
    excerpt = F.substring(utf8_bytes("text"), start, F.lit(EXCERPT_BYTES))
    sample = (
        labelled.filter(sample_rank < max_examples / len(counts))
        .select(sample_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .orderBy("place", "lang", "excerpt")
        .limit(max_examples)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    scale = max(np.sqrt(len(languages)) / 2, 1)
    network = gru.ByteGru.untrained(units or round(8 * scale), len(languages), rng)
    batches = _training_batches(Texts(sample["excerpt"].combine_chunks()), labels, rng)
    gru.train(
        network, batches, rates=np.linspace(0.02, 0.002, steps or round(300 * scale))
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its confidence ``score``, which ranges from 0 to 1.

    Texts are never truncated. Null texts and texts without letters get ``und`` with score 0. Ties
    resolve to the first language in sorted order. Duplicate rows are preserved.
    """
    text_bytes = F.when(_has_letter(text_col), utf8_bytes(text_col))
    return with_arrow_columns(
        docs, model.predict, "lang_pred string, score double", text_bytes
    )


def language_runs(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_runs``, the byte ranges of each language. Null or empty text yields no runs."""
    schema = "lang_runs array<struct<start: bigint, end: bigint, lang: string>>"
    return with_arrow_columns(
        docs, lambda values: [model.runs(values)], schema, utf8_bytes(text_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``.

    If ``languages`` is given, the prediction must be one of them. Rows are returned unchanged.
    """
    predictions = identify_languages(
        docs.select(F.struct("*").alias("doc")), model, "doc.text"
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("lang_pred").isin(sorted(allowed_languages)) & (
        F.col("score") >= min_score
    )
    return predictions.filter(is_accepted).select("doc.*")

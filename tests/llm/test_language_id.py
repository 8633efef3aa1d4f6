import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayscope.llm import gru, queries
from stayscope.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    language_runs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return fit_language_model(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.ByteGru(
        *(param.astype(float) for param in gru.ByteGru.untrained(3, 2, rng))
    )
    network.recurrent[:] *= 5
    sequences = rng.integers(4, size=(7, 5))
    labels = rng.integers(2, size=(7, 5))
    sequences[5:, 0] = gru.PADDING

    def loss() -> float:
        label_probs = np.take_along_axis(
            network.probabilities(sequences), labels[:, None], axis=1
        )
        return -np.log(label_probs[:, 0][sequences != gru.PADDING]).mean()

    for weights, grad in zip(network, network.gradient(sequences, labels)):
        direction = rng.normal(size=weights.shape)
        base_loss = loss()
        weights += 1e-7 * direction
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            np.sum(grad * direction), rel=1e-3
        )
        weights -= 1e-7 * direction


def test_padding_does_not_affect_predictions():
    network = gru.ByteGru.untrained(4, 3, np.random.default_rng(0))
    text = np.arange(10)[:, None]
    padded = np.pad(text, ((3, 5), (0, 0)), constant_values=gru.PADDING)
    assert np.allclose(network.probabilities(padded)[3:13], network.probabilities(text))


def test_predicts_language_of_unseen_texts(model):
    expected = list(SYLLABLES) * 20
    predicted, scores = model.predict(
        pa.array(prose(900 + i, 15, language) for i, language in enumerate(expected))
    )
    assert list(predicted) == expected and 0.5 < scores.min() <= scores.max() <= 1


def test_scores_full_text_and_labels_every_byte(spark, model):
    prefix = prose(1, 600, "south")
    text = f"{prefix} {prose(2, 2400, 'east')}"
    docs = documents(spark, [text, None, ""])
    mixed_row, *empty_rows = (
        language_runs(identify_languages(docs, model), model)
        .orderBy("doc_id")
        .collect()
    )
    assert mixed_row.lang_pred == "east" and 0.7 < mixed_row.score < 0.9
    labels = np.concatenate(
        [[run.lang] * (run.end - run.start) for run in mixed_row.lang_runs]
    )
    offset = len(prefix.encode())
    assert len(labels) == len(text.encode())
    assert (
        np.mean(labels[:offset] == "south") > 0.95
        and np.mean(labels[offset:] == "east") > 0.95
    )
    assert [row.lang_runs for row in empty_rows] == [[], []]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS[:4], prose(3, 40), prose(3, 40)],
        [0, 1, 2, 3, None, None],
    )
    docs = docs.withColumn("score", F.lit("mine"))
    rows = identify_languages(docs, model).orderBy(F.asc_nulls_last("doc_id")).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["north"] * 2
    assert [row.score for row in rows[:4]] == [0] * 4
    assert (
        filter_by_language(docs, model).collect() == [(None, prose(3, 40), "mine")] * 2
    )
    assert filter_by_language(docs, model, languages=["east"]).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "und"


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    ground_truth = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(ground_truth, "doc_id")
        .collect()
    )
    held_out_matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == ground_truth.count()
        and 0.2 < len(held_out_matches) / len(rows) < 0.3
    )
    assert np.mean(held_out_matches) > 0.98

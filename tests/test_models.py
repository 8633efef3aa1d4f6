"""Test each model family against a brute-force fit of the same rows and on held-out sample data."""

from dataclasses import replace

import numpy as np
import pytest
from stayscope.operators.scoring import with_scores
from stayscope.queries import training
from stayscope.schema import FEATURES
from stayscope.sources.saved_models import load_models, build_model_table
from tests import brute_force
from tests.brute_force import auc
from tests.builders import (
    make_customer,
    append_input_file,
    make_dataframe,
    with_row_keys,
    make_random_customers,
    collect_sorted_rows,
    make_saved_model,
)

ROWS = make_random_customers(400)
X = brute_force.feature_matrix(ROWS)
Y = brute_force.labels(ROWS)
INVALID_ROWS = [
    ROWS[0] | {"row_key": 9001},
    make_customer(row_key=9002, age=None),
    make_customer(row_key=9003, churn=5),
    make_customer(row_key=9004, gender="male"),
]


def scores(spark, model, rows=ROWS) -> np.ndarray:
    scored_df = with_scores(make_dataframe(spark, "churn_train", rows), model)
    return np.array(
        [score for _, score in collect_sorted_rows(scored_df, "row_key", "probability")]
    )


def get_fold_assignments() -> np.ndarray:
    folds = np.zeros(len(ROWS), dtype=int)
    for label in (0, 1):
        for fold, indices in enumerate(np.array_split(np.flatnonzero(Y == label), 3)):
            folds[indices] = fold
    return folds


def test_logistic_coefficients_match_brute_force_fit(spark, tmp_path):
    rows = [row for row in ROWS if row["subscription_type"] != "Premium"]
    append_input_file(tmp_path, "churn_train", rows)
    coefficients = {
        (c, term): value
        for c, term, value in training.logistic_regression_fit(
            spark, str(tmp_path)
        ).collect()
    }
    for c in ("0.1", "1", "10"):
        expected, _ = brute_force.fit_logistic(rows, float(c))
        actual = [coefficients[c, term] for term in (*FEATURES, "intercept")]
        assert actual == pytest.approx(expected, abs=1e-4)


def test_grid_search_reports_every_fold_and_flags_best_hyperparameter(spark, tmp_path):
    append_input_file(tmp_path, "churn_train", ROWS + INVALID_ROWS)
    report = training.logistic_grid_search(spark, str(tmp_path)).collect()
    folds = get_fold_assignments()
    rows = np.array(ROWS)
    best_row = max(report, key=lambda row: (row.mean_f1, -float(row.c_setting)))
    assert len(report) == 9
    for row in report:
        holdout_mask = folds == row.fold
        _, predict = brute_force.fit_logistic(rows[~holdout_mask], float(row.c_setting))
        assert row.f1_score == pytest.approx(
            brute_force.f1(Y[holdout_mask], predict(rows[holdout_mask]))
        )
        assert (row.n_held_out, row.chosen) == (
            holdout_mask.sum(),
            row.c_setting == best_row.c_setting,
        )


def test_all_tree_models_rank_only_informative_feature_first(spark, tmp_path):
    rows = [row | {"churn": int(row["tenure"] > 20)} for row in ROWS]
    append_input_file(tmp_path, "churn_train", rows + INVALID_ROWS[1:])
    importance_pdf = training.trained_feature_importance(
        spark, str(tmp_path)
    ).toPandas()
    assert len(importance_pdf) == 5 * len(FEATURES)
    assert list(importance_pdf.groupby("model_name").importance.sum()) == pytest.approx(
        [1] * 5
    )
    assert list(importance_pdf[importance_pdf.place == 1].feature) == ["tenure"] * 5
    assert importance_pdf.importance.min() == 0


@pytest.mark.parametrize(
    "stored",
    [
        make_saved_model("a", "NaiveBayes"),
        make_saved_model("b", "XGBoost", trees=6),
        make_saved_model("c", "RandomForest", "mean", trees=6, linear=False),
    ],
    ids=lambda saved_model: saved_model["model_name"],
)
def test_saved_model_scores_match_reference_and_survive_round_trip(spark, stored):
    (model,) = load_models(make_dataframe(spark, "saved_models", [stored]))
    (reloaded_model,) = load_models(build_model_table(spark, [model]))
    assert scores(spark, model) == pytest.approx(
        brute_force.predict_from_saved_model(stored, ROWS), abs=1e-12
    )
    assert list(scores(spark, reloaded_model)) == list(scores(spark, model))


def test_saved_model_auc_matches_pairwise_concordance(spark, tmp_path):
    saved_models = [
        make_saved_model("a", "NaiveBayes"),
        make_saved_model("b", "XGBoost", trees=1, linear=False),
    ]
    append_input_file(tmp_path, "saved_models", saved_models)
    append_input_file(
        tmp_path, "churn_test", [*ROWS, make_customer(row_key=9001, total_spend=np.nan)]
    )
    actual = [
        model_auc
        for _, model_auc in collect_sorted_rows(
            training.saved_model_auc(spark, str(tmp_path)), "run_id", "auc"
        )
    ]
    expected = [
        auc(Y, brute_force.predict_from_saved_model(model, ROWS))
        for model in saved_models
    ]
    assert actual == pytest.approx(expected, abs=1e-12)


def test_logistic_model_round_trip_preserves_scores_on_raw_columns(spark, tmp_path):
    test_rows = make_random_customers(50, seed=9)
    append_input_file(tmp_path, "churn_train", ROWS)
    append_input_file(tmp_path, "churn_test", test_rows)
    _, original_scores, reloaded_scores = zip(
        *collect_sorted_rows(training.model_roundtrip(spark, str(tmp_path)))
    )
    assert original_scores == reloaded_scores
    assert original_scores == pytest.approx(
        brute_force.fit_logistic(ROWS, 1)[1](test_rows), abs=1e-4
    )


@pytest.fixture(scope="module")
def logistic_auc(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/churn_test.parquet")
    scored_df = training.model_roundtrip(spark, medium_dir).join(labels_df, "row_key")
    return auc(
        *np.array(collect_sorted_rows(scored_df, "churn", "probability_after")).T
    )


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (training.decision_tree_scores, 0.79),
        (training.random_forest_scores, 0.82),
        (training.gradient_boosting_scores, 0.83),
        (training.adaboost_scores, 0.83),
        (training.newton_boosting_scores, 0.82),
    ],
)
def test_full_size_models_meet_minimum_holdout_auc(
    spark, medium_dir, logistic_auc, query, least_auc
):
    churn, probability, prediction = np.array(
        collect_sorted_rows(
            query(spark, medium_dir), "churn", "probability", "prediction"
        )
    ).T
    assert auc(churn, probability) >= least_auc
    assert list(prediction) == list(probability > 0.5)
    if query is not training.decision_tree_scores:
        assert auc(churn, probability) > logistic_auc
    if query is training.gradient_boosting_scores:
        assert -np.log(np.where(churn, probability, 1 - probability)).mean() < 0.5

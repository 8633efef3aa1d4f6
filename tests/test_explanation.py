"""Test Shapley values against brute-force enumeration of all feature coalitions."""

from collections import defaultdict

import numpy as np
import pytest
from stayscope.operators.what_if import compute_response_curves
from stayscope.schema import ATTRIBUTES, CATEGORY_LEVELS
from stayscope.sources.saved_models import load_models
from stayscope.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    make_dataframe,
    with_row_keys,
    make_random_customers,
    collect_sorted_rows,
    run,
    make_saved_model,
)

MODELS = {
    "linear": make_saved_model("a", "LogisticRegression"),
    "quadratic": make_saved_model("b", "NaiveBayes"),
    "boosted": make_saved_model("c", "XGBoost", trees=8, linear=False),
    "trees and terms": make_saved_model("d", "XGBoost", trees=3),
    "forest": make_saved_model("e", "RandomForest", "mean", trees=8, linear=False),
}


@pytest.mark.parametrize("kind", ["quadratic", "boosted"])
def test_response_curves_score_every_row_at_every_grid_value(spark, kind):
    rows = make_random_customers(12)
    (model,) = load_models(make_dataframe(spark, "saved_models", [MODELS[kind]]))
    curves = collect_sorted_rows(
        compute_response_curves(make_dataframe(spark, "churn_test", rows), model)
    )
    sorted_spends = sorted(row["total_spend"] for row in rows)
    grids = defaultdict(list)
    baseline_preds = brute_force.predict_from_saved_model(MODELS[kind], rows) > 0.5
    for attribute, grid_value, *metrics in curves:
        grids[attribute].append(grid_value)
        value = (
            CATEGORY_LEVELS[attribute][int(grid_value)]
            if attribute in CATEGORY_LEVELS
            else grid_value
        )
        probabilities = brute_force.predict_from_saved_model(
            MODELS[kind], [row | {attribute: value} for row in rows]
        )
        preds = probabilities > 0.5
        assert metrics == pytest.approx(
            [
                12,
                probabilities.mean(),
                *map(sum, (preds, preds > baseline_preds, preds < baseline_preds)),
            ]
        )
    assert grids["age"] == list(range(18, 91)) and grids["gender"] == [0, 1]
    assert set(grids) == set(ATTRIBUTES)
    assert grids["total_spend"] == sorted(
        {sorted_spends[-(-k * 12 // 10) - 1] for k in range(1, 10)}
    )

"""Test that saved-model ROC curves limit shuffled data and match the generic operator."""

from unittest import mock

import numpy as np
import pytest
from stayscope.operators.ordering import SLICE_COLUMN, build_ordered_groups
from stayscope.operators.scoring import (
    compute_roc_curve_by_model,
    score_with_saved_models,
)
from stayscope.sources.saved_models import assign_model_numbers
from stayscope.sources.tables import create_local_dataframe
from tests.builders import (
    make_dataframe,
    with_row_keys,
    make_random_customers,
    collect_sorted_rows,
    make_saved_model,
)

MODELS = [
    make_saved_model("a", "LogisticRegression"),
    make_saved_model("b", "DecisionTree", "mean", trees=1, linear=False),
    make_saved_model("c", "XGBoost", trees=3),
]


def test_roc_steps_are_shuffled_twice_without_model_names(spark, capsys):
    df = make_dataframe(spark, "churn_test", make_random_customers(40))
    spy_kwargs = {"autospec": True, "side_effect": type(df).checkpoint}
    with mock.patch.object(type(df), "checkpoint", **spy_kwargs) as checkpoint_spy:
        compute_roc_curve_by_model(df, make_dataframe(spark, "saved_models", MODELS))
    step_dfs = [
        call.args[0]
        for call in checkpoint_spy.call_args_list
        if "positives" in call.args[0].columns
    ]
    assert len(step_dfs) == 2
    for step_df in step_dfs:
        step_df.explain()
        assert "rangepartitioning" not in capsys.readouterr().out
        assert "string" not in dict(step_df.dtypes).values()


def test_model_numbers_are_stable_when_loaded_in_multiple_groups(spark):
    # Synthetic bad records: a duplicate model and a model with a null run ID.
    invalid_models = [MODELS[0], MODELS[0] | {"run_id": None}]
    models_df = make_dataframe(
        spark, "saved_models", [*reversed(MODELS), *invalid_models]
    )
    scores_df = score_with_saved_models(
        make_dataframe(spark, "churn_test", make_random_customers(1)), models_df, 1
    )
    model_numbers_df = assign_model_numbers(models_df)
    assert collect_sorted_rows(
        scores_df, *model_numbers_df.columns
    ) == collect_sorted_rows(model_numbers_df)
    assert collect_sorted_rows(model_numbers_df, "run_id", "model_no") == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
    ]


def test_roc_curve_is_origin_only_without_rows_and_empty_without_models(spark):
    def collect_roc_points(rows, models):
        input_dfs = make_dataframe(spark, "churn_test", rows), make_dataframe(
            spark, "saved_models", models
        )
        return collect_sorted_rows(
            compute_roc_curve_by_model(*input_dfs),
            "run_id",
            "point_no",
            "threshold",
            "tp",
            "tpr",
        )

    assert collect_roc_points([], MODELS[:1]) == [("a", 0, None, 0, None)]
    assert collect_roc_points(make_random_customers(3), []) == []


def test_numeric_slices_are_balanced_for_hot_key_with_narrow_value_range(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS g", "0.5D + id * 1e-9D AS score"
    )
    slice_sizes_df = (
        build_ordered_groups(df, ["g"], ["score"], along="g + score")
        .sliced.groupBy(SLICE_COLUMN)
        .count()
    )
    assert [size for _, size in slice_sizes_df.collect()] == pytest.approx(
        [20_000 / 8] * 8, rel=0.1
    )


def test_numeric_slices_sort_nulls_first_and_nan_last(spark):
    values = [None, -np.inf, *map(float, range(-5, 6)), np.inf, np.nan]
    df = create_local_dataframe(
        spark, enumerate(values, 1), "id int, v double"
    ).repartition(8)
    numbered_df = build_ordered_groups(df, [], ["v"], along="v").numbered().rows()
    assert collect_sorted_rows(numbered_df, "id", "position") == [
        (n, n) for n in range(1, len(values) + 1)
    ]

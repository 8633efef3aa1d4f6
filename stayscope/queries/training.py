"""Queries that fit, tune, evaluate and save models."""

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stayscope.models.families import FAMILIES
from stayscope.models.model import ChurnModel, probability
from stayscope.models.training_set import Fit, TrainingSet
from stayscope.models.tuning import grid_search
from stayscope.operators.encoding import FOLDS
from stayscope.operators.importance import feature_importances
from stayscope.operators.scoring import (
    compute_auc_by_model,
    compute_roc_curve_by_model,
    with_scores,
)
from stayscope.plans.features import write_feature_layer
from stayscope.plans.retraining import retrain
from stayscope.plans.training import (
    evaluate_saved_models,
    train_families,
    train_from_features,
)
from stayscope.queries.features import STANDARD_SCALE_SQL
from stayscope.queries.ingestion import export_locations
from stayscope.queries.inputs import (
    CELLS_SQL,
    METRICS_SQL,
    RATIOS_SQL,
    USABLE_SQL,
    VERDICT_SQL,
    probabilities_sql,
    read_usable_split,
)
from stayscope.schema import ATTRIBUTES, FEATURES, LABEL, SPLITS
from stayscope.session import map_concurrently, work_folder
from stayscope.sources.saved_models import build_model_table
from stayscope.sources.tables import read_splits, read_table, create_local_dataframe
from stayscope.sources.tracking import TrackingStore

EVALUATION_TIME = datetime(2025, 5, 26, 6, tzinfo=UTC)


def _read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "churn_train"), read_table(
        spark, data_dir, "churn_test"
    )


def _prepare_training_set(
    spark: SparkSession, data_dir: str, num_folds: int = 1
) -> TrainingSet:
    return TrainingSet.prepare(read_table(spark, data_dir, "churn_train"), num_folds)


def _score_test_split(
    spark: SparkSession, data_dir: str, family: str, **params
) -> DataFrame:
    model = FAMILIES[family].fit(_prepare_training_set(spark, data_dir), **params)
    scores_df = with_scores(read_usable_split(spark, data_dir, "test"), model)
    return scores_df.select("row_key", LABEL, "probability", "prediction")


def _save_model(model: ChurnModel, train_set: TrainingSet) -> tuple[TrackingStore, str]:
    store = TrackingStore(train_set.spark, work_folder(train_set.spark, "tracking"))
    return store, store.save_model(
        replace(model, run_id=uuid.uuid4().hex), train_set.rows
    )


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job over the full hyperparameter grids and return its leaderboard."""
    folder = work_folder(spark, "training")
    return train_families(
        *_read_train_test(spark, data_dir), f"{folder}/monitoring", f"{folder}/tracking"
    )


def train_from_feature_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature layer, train all model families on it, and return per-fold scores."""
    folder = work_folder(spark, "layer-training")
    split_paths = {split: f"{folder}/{split}" for split in SPLITS}
    write_feature_layer(
        read_splits(spark, data_dir), split_paths, f"{folder}/quarantine"
    )
    return train_from_features(
        spark, *split_paths.values(), f"{folder}/monitoring", f"{folder}/tracking"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from raw exports and return the test scores of the newly promoted model."""
    folder = work_folder(spark, "retraining")
    return retrain(
        spark,
        export_locations(data_dir, folder),
        monitoring_folder=f"{folder}/monitoring",
        tracking_folder=f"{folder}/tracking",
        experiment="churn_retrained",
        export_format="lines",
    )


def evaluate_and_log_models(
    spark: SparkSession, data_dir: str, run_time: datetime = EVALUATION_TIME
) -> DataFrame:
    """Evaluate each saved model and append its metrics to a monitoring log."""
    models_df = read_table(spark, data_dir, "saved_models")
    folder = work_folder(spark, "log")
    return evaluate_saved_models(
        models_df, *_read_train_test(spark, data_dir), folder, run_time
    )


EVALUATE_AND_LOG_MODELS_SQL = f"""
    WITH usable AS {USABLE_SQL},
    test AS (FROM usable WHERE split = 'test'),
    scores AS (
        SELECT *, {VERDICT_SQL}
        FROM {probabilities_sql("test", "row_key", "(FROM saved_models)")}),
    cells AS (
        SELECT run_id, model_name, {CELLS_SQL}
        FROM saved_models LEFT JOIN scores USING (run_id) LEFT JOIN test USING (row_key)
        GROUP BY ALL)
    SELECT run_id, '{EVALUATION_TIME.date()}' AS run_date, model_name, {METRICS_SQL},
           tp, fp, tn, fn, {RATIOS_SQL}, (SELECT count(*) FROM test) AS test_sample_size,
           (SELECT count(*) FROM usable WHERE split = 'train') AS train_sample_size
    FROM cells"""


def saved_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact test AUC, which the monitoring log does not include."""
    models_df = read_table(spark, data_dir, "saved_models")
    return compute_auc_by_model(read_usable_split(spark, data_dir, "test"), models_df)


def saved_model_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC curve on the test split."""
    models_df = read_table(spark, data_dir, "saved_models")
    return compute_roc_curve_by_model(
        read_usable_split(spark, data_dir, "test"), models_df
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised logistic regression coefficients for each value of ``C`` in the grid."""
    family = FAMILIES["LogisticRegression"]
    fits = [Fit(params) for params in family.points()]
    coefficients = [
        (str(fit.params["C"]), term, coefficient)
        for fit, model in zip(
            fits, family.fit_all(_prepare_training_set(spark, data_dir), fits)
        )
        for term, coefficient in [
            *zip(FEATURES, model.weight),
            ("intercept", model.intercept),
        ]
    ]
    return create_local_dataframe(
        spark, coefficients, "c_setting string, term string, coefficient double"
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression, save the refitted best model, and return per-fold F1 scores."""
    train_set = _prepare_training_set(spark, data_dir, FOLDS)
    result = grid_search(FAMILIES["LogisticRegression"], train_set)
    _save_model(result.model, train_set)
    scores = [
        (
            str(trial.params["C"]),
            fold,
            train_set.fold_size(fold),
            f1,
            trial.mean_f1,
            trial is result.best,
        )
        for trial in result.trials
        for fold, f1 in enumerate(trial.f1_scores)
    ]
    schema = """c_setting string, fold int, n_held_out bigint,
                f1_score double, mean_f1 double, chosen boolean"""
    return create_local_dataframe(spark, scores, schema)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fitted model's test scores before and after saving and reloading it."""
    train_set = _prepare_training_set(spark, data_dir)
    model = FAMILIES["LogisticRegression"].fit(train_set, C=1)
    store, uri = _save_model(model, train_set)
    test_df = read_usable_split(spark, data_dir, "test").select("row_key", *ATTRIBUTES)
    return test_df.select(
        "row_key",
        probability(spark, model).alias("probability_before"),
        probability(spark, store.load_model(uri)).alias("probability_after"),
    )


def gaussian_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with Gaussian naive Bayes."""
    return _score_test_split(spark, data_dir, "NaiveBayes")


GAUSSIAN_NB_SCORES_SQL = f"""
    WITH scaled AS (FROM ({STANDARD_SCALE_SQL}) UNPIVOT (z FOR feature IN ({", ".join(FEATURES)}))),
    classes AS (
        SELECT feature, 2 * churn - 1 AS sign, count(*) AS size,
               avg(z) AS mean, var_pop(z) + 1e-9 AS variance
        FROM scaled WHERE split = 'train' GROUP BY ALL),
    odds AS (
        SELECT row_key, churn,
               sum(sign * (ln(size) / {len(FEATURES)}
                           - ln(variance) / 2 - (z - mean) ** 2 / (2 * variance))) AS margin
        FROM scaled JOIN classes USING (feature) WHERE split = 'test' GROUP BY ALL)
    SELECT row_key, churn, 1 / (1 + exp(least(-margin, 700))) AS probability,
           (probability > 0.5)::INT AS prediction
    FROM odds"""


def decision_tree_scores(
    spark: SparkSession, data_dir: str, depth: int | None = 5
) -> DataFrame:
    """Score the test split with a class-balanced decision tree. ``depth=None`` means no limit."""
    return _score_test_split(spark, data_dir, "DecisionTree", max_depth=depth)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with a class-balanced random forest (100 trees, max depth 10)."""
    return _score_test_split(
        spark, data_dir, "RandomForest", max_depth=10, n_estimators=100
    )


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with 100 gradient-boosted trees."""
    return _score_test_split(
        spark, data_dir, "GradientBoosting", learning_rate=0.1, n_estimators=100
    )


def adaboost_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with Real AdaBoost using 50 decision stumps."""
    return _score_test_split(spark, data_dir, "AdaBoost", n_estimators=50)


def newton_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with 100 second-order boosted trees that upweight the churn class."""
    return _score_test_split(
        spark, data_dir, "XGBoost", learning_rate=0.1, n_estimators=100
    )


def trained_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised gain importances for the five tree families at their first grid points."""
    train_set = _prepare_training_set(spark, data_dir)
    names = ["XGBoost", "GradientBoosting", "RandomForest", "AdaBoost", "DecisionTree"]
    models = map_concurrently(
        spark, lambda name: replace(FAMILIES[name].fit(train_set), run_id=name), names
    )
    importances_df = feature_importances(build_model_table(spark, models))
    return importances_df.select("model_name", "feature", "importance", "place")

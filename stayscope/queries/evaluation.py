"""Queries that evaluate deployed models using their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.times import utc_day, utc_week
from stayscope.operators import curves, evaluation
from stayscope.operators.predictions import get_labelled_predictions
from stayscope.plans.upkeep import update_labels
from stayscope.queries.inputs import (
    CELLS_SQL,
    LABELLED_SQL,
    METRICS_SQL,
    PREDICTIONS_SQL,
    RATIOS_SQL,
)
from stayscope.schema import CATEGORICAL_COLUMNS, CATEGORY_LEVELS, METRICS
from stayscope.session import work_folder
from stayscope.sources.tables import read_table

MODEL_KEY = ["model_name"]


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *columns
) -> DataFrame:
    return get_labelled_predictions(
        read_table(spark, data_dir, "prediction_log"), *columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each deployed model."""
    confusion_counts = evaluation.confusion_cells(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )
    return evaluation.confusion_table(confusion_counts, MODEL_KEY)


CONFUSION_MATRIX_SQL = f"""
    WITH cells AS (SELECT model_name, {CELLS_SQL} FROM {LABELLED_SQL} GROUP BY ALL),
    pairs AS (
        SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
               unnest([tn, fp, fn, tp]) AS n_rows
        FROM cells)
    SELECT *, coalesce(n_rows / nullif(sum(n_rows) OVER (PARTITION BY model_name, actual), 0), 0)
                  AS share_of_actual
    FROM pairs"""


def served_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification metrics for the deployed models, ranked by F1 and by recall."""
    model_metrics = evaluation.quality(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    ).selectExpr(
        "model_name",
        "tp + fp + tn + fn AS n_rows",
        *METRICS,
        "actual_ratio",
        "predicted_ratio",
    )
    ranked_by_f1 = evaluation.with_place(model_metrics, "f1_score", "f1_place")
    return evaluation.with_place(ranked_by_f1, "recall", "recall_place")


SERVED_MODEL_LEADERBOARD_SQL = f"""
    SELECT model_name, n_rows, {METRICS_SQL}, {RATIOS_SQL},
           row_number() OVER (ORDER BY f1_score DESC, model_name)::INT AS f1_place,
           row_number() OVER (ORDER BY recall DESC, model_name)::INT AS recall_place
    FROM (SELECT model_name, count(*) AS n_rows, {CELLS_SQL} FROM {LABELLED_SQL} GROUP BY ALL)"""


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's metrics by gender, subscription type and contract length."""
    return evaluation.quality_by_level(
        _read_labelled_predictions(spark, data_dir, *CATEGORICAL_COLUMNS), MODEL_KEY
    )


_LEVEL_NAMES_SQL = ", ".join(
    f"IF({name} IN {CATEGORY_LEVELS[name]}, {name}, 'other')"
    for name in CATEGORY_LEVELS
)
SEGMENT_METRICS_SQL = f"""
    WITH kept AS {LABELLED_SQL},
    cells AS (
        SELECT model_name, attribute_name, level_name, {CELLS_SQL}
        FROM (SELECT *, unnest({list(CATEGORY_LEVELS)}) AS attribute_name,
                     unnest([{_LEVEL_NAMES_SQL}]) AS level_name FROM kept)
        GROUP BY ALL),
    overall AS (
        SELECT model_name, coalesce(avg(prediction) FILTER (churn = 1), 0) AS model_recall
        FROM kept GROUP BY ALL)
    SELECT cells.*, {METRICS_SQL}, model_recall FROM cells JOIN overall USING (model_name)"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's precision-recall trade-off across decision thresholds."""
    return evaluation.quality_by_cutoff(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH tried AS (
        SELECT model_name, churn, unnest(range(1, 100))::INT AS cutoff_percent,
               (probability > cutoff_percent / 100)::INT AS prediction
        FROM {LABELLED_SQL})
    SELECT *, {METRICS_SQL},
           row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, cutoff_percent) = 1
               AS is_best
    FROM (SELECT model_name, cutoff_percent, {CELLS_SQL} FROM tried GROUP BY ALL)"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the actual churn rate per deployed model and bin."""
    return evaluation.calibration(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY
    )


CALIBRATION_BINS_SQL = f"""
    SELECT model_name, len([k FOR k IN range(1, 10) IF probability >= k / 10])::INT AS bin_no,
           count(*) AS n_rows, avg(probability) AS mean_probability, avg(churn) AS actual_ratio,
           avg((probability - churn) ** 2) AS brier
    FROM {LABELLED_SQL} GROUP BY ALL"""


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's cumulative gains and lift by decile, highest scores first."""
    return evaluation.gains(
        _read_labelled_predictions(spark, data_dir), MODEL_KEY, key="prediction_id"
    )


GAINS_BY_DECILE_SQL = f"""
    WITH deciles AS (
        SELECT model_name, decile::INT AS decile, count(*) AS n_rows,
               sum(churn)::BIGINT AS n_churners, min(probability) AS min_probability
        FROM (SELECT *, ntile(10) OVER (PARTITION BY model_name
                                        ORDER BY probability DESC, prediction_id) AS decile
              FROM {LABELLED_SQL})
        GROUP BY ALL)
    SELECT *,
           sum(n_churners) OVER (model ORDER BY decile) / nullif(sum(n_churners) OVER model, 0)
               AS cumulative_recall,
           n_churners / n_rows * sum(n_rows) OVER model / nullif(sum(n_churners) OVER model, 0)
               AS lift
    FROM deciles WINDOW model AS (PARTITION BY model_name)"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each deployed model."""
    return curves.roc_points(
        curves.roc_steps(_read_labelled_predictions(spark, data_dir), MODEL_KEY)
    )


ROC_CURVE_SQL = f"""
    WITH steps AS (
        SELECT model_name, probability AS threshold, sum(1 - churn) AS across, sum(churn) AS up
        FROM {LABELLED_SQL} GROUP BY ALL),
    corners AS (
        SELECT model_name, threshold, sum(across) OVER curve AS fp, sum(up) OVER curve AS tp
        FROM steps WINDOW curve AS (PARTITION BY model_name ORDER BY threshold DESC)
        QUALIFY row_number() OVER curve = 1 OR lead(across) OVER curve IS DISTINCT FROM across
             OR lead(up) OVER curve IS DISTINCT FROM up),
    points AS (FROM corners UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM steps)
    SELECT model_name, row_number() OVER (model ORDER BY fp + tp) - 1 AS point_no, threshold,
           fp::BIGINT AS fp, tp::BIGINT AS tp,
           fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
    FROM points WINDOW model AS (PARTITION BY model_name)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each deployed model and week."""
    scores = _read_labelled_predictions(
        spark, data_dir, utc_week("scored_at").alias("week_start")
    )
    return curves.roc_area(curves.roc_steps(scores, [*MODEL_KEY, "week_start"]))


ROC_AUC_SQL = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank FROM {LABELLED_SQL}
        WINDOW scores AS (PARTITION BY model_name, week_start ORDER BY probability))
    SELECT model_name, week_start,
           count(*) FILTER (churn = 1) AS n_positive, count(*) FILTER (churn = 0) AS n_negative,
           (sum(mid_rank * churn) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY model_name, week_start"""


def roc_auc_to_date_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each deployed model's ROC AUC over all labelled predictions up to each day."""
    scores = _read_labelled_predictions(
        spark, data_dir, utc_day("scored_at").alias("score_day")
    )
    return curves.area_to_date(scores, MODEL_KEY)


def rolling_served_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's daily metrics over a trailing seven-day window."""
    scores = _read_labelled_predictions(
        spark, data_dir, "customerid", utc_day("scored_at").alias("score_day")
    )
    return evaluation.trailing_quality(scores, MODEL_KEY)


ROLLING_SERVED_METRICS_SQL = f"""
    WITH kept AS {LABELLED_SQL},
    calendar AS (
        SELECT model_name,
               unnest(generate_series(min(score_day), max(score_day), INTERVAL 1 DAY))::DATE AS day
        FROM kept GROUP BY model_name),
    cells AS (
        SELECT calendar.model_name, day, {CELLS_SQL}, count(DISTINCT customerid) AS n_customers
        FROM calendar LEFT JOIN kept
          ON kept.model_name = calendar.model_name AND score_day BETWEEN day - 6 AND day
        GROUP BY ALL)
    SELECT model_name, day AS score_day, tp, fp, tn, fn, {METRICS_SQL}, n_customers FROM cells"""


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prediction labels from late-arriving churn outcomes."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    outcomes = read_table(spark, data_dir, "churn_outcomes")
    return update_labels(prediction_log, outcomes, work_folder(spark, "labels")).drop(
        "observed_at"
    )


MERGE_LATE_LABELS_SQL = f"""
    WITH logged AS (
        SELECT *, CASE WHEN churn IN (0, 1) THEN churn END AS own FROM {PREDICTIONS_SQL})
    SELECT prediction_id, logged.customerid, scored_at, coalesce(own, report.churn) AS churn,
           outcome_id,
           CASE WHEN own IS NOT NULL THEN 'log' WHEN outcome_id IS NOT NULL THEN 'outcome'
                ELSE 'none' END AS label_source
    FROM logged LEFT JOIN (FROM churn_outcomes WHERE churn IN (0, 1)) AS report
      ON report.customerid = IF(own IS NULL, logged.customerid, NULL)
     AND observed_at BETWEEN scored_at AND scored_at + INTERVAL 720 HOUR
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY observed_at, outcome_id DESC) = 1
    """

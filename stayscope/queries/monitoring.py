"""Monitoring dashboard queries: metrics over time, drift and traffic."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.times import utc_week
from stayscope.operators.drift import Baseline, compute_weekly_score_drift
from stayscope.operators.monitoring import churn_rate_gaps, metric_series
from stayscope.operators.predictions import (
    get_scored_predictions,
    summarize_traffic_approx,
)
from stayscope.plans.monitoring import (
    compact_metric_files,
    monitor_weekly,
    update_daily_drift,
)
from stayscope.queries.evaluation import MERGE_LATE_LABELS_SQL
from stayscope.queries.inputs import (
    CELLS_SQL,
    COMPLETE_SQL,
    METRICS_SQL,
    PREDICTIONS_SQL,
    SCORED_SQL,
    USABLE_SQL,
    finite_sql,
    psi_sql,
    read_usable_split,
)
from stayscope.schema import METRICS
from stayscope.session import work_folder
from stayscope.sources.tables import read_table

_RECORDS_SQL = f"""(
    SELECT DISTINCT * REPLACE ({finite_sql(*METRICS, "actual_ratio", "predicted_ratio")})
    FROM monitoring_logs)"""


def _read_weekly_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return get_scored_predictions(
        prediction_log, utc_week("scored_at").alias("week_start"), *columns
    )


def monitoring_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-row metric files into a date-partitioned table and return the written rows."""
    metric_files = read_table(spark, data_dir, "monitoring_logs")
    return compact_metric_files(metric_files, work_folder(spark, "compacted"))


MONITORING_LOG_COMPACTION_SQL = f"""
    SELECT file_name,
           try_strptime(regexp_extract(file_name, '_metrics_([0-9]{{8}}_[0-9]{{6}})[.]parquet$', 1),
                        '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS written_at,
           * EXCLUDE (file_name)
    FROM {_RECORDS_SQL}"""


def metrics_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per model family and date, with changes since its previous run date."""
    return metric_series(read_table(spark, data_dir, "monitoring_logs"))


METRICS_OVER_TIME_SQL = f"""
    WITH daily AS (
        SELECT model_name, run_date, count(*) AS n_records,
               {", ".join(f"avg({name}) AS {name}" for name in METRICS)}
        FROM {_RECORDS_SQL} GROUP BY ALL)
    SELECT *, lag(run_date) OVER dates AS previous_date,
           accuracy - lag(accuracy) OVER dates AS accuracy_change,
           precision_score - lag(precision_score) OVER dates AS precision_change,
           recall - lag(recall) OVER dates AS recall_change,
           f1_score - lag(f1_score) OVER dates AS f1_change
    FROM daily WINDOW dates AS (PARTITION BY model_name ORDER BY run_date)"""


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring records, flagged where predicted and actual churn rates diverge."""
    return churn_rate_gaps(read_table(spark, data_dir, "monitoring_logs"))


PREDICTION_DRIFT_SQL = f"""
    SELECT file_name, run_date, model_name, actual_ratio, predicted_ratio,
           predicted_ratio - actual_ratio AS gap,
           CASE WHEN gap > 0.05 THEN 'over' WHEN gap < -0.05 THEN 'under'
                WHEN gap IS NULL THEN 'unknown' ELSE 'none' END AS drift
    FROM {_RECORDS_SQL}"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's drift (PSI) between the training and test splits."""
    baseline = Baseline.fit(read_usable_split(spark, data_dir, "train"))
    return baseline.compare(read_usable_split(spark, data_dir, "test"))


FEATURE_DRIFT_SQL = f"""
    SELECT * EXCLUDE (split) FROM ({psi_sql(USABLE_SQL, "split")}) WHERE split = 'test'"""

SERVED_INPUTS_SQL = f"(FROM {PREDICTIONS_SQL} WHERE {COMPLETE_SQL})"


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving input's daily drift (PSI) against the training split."""
    return update_daily_drift(
        read_table(spark, data_dir, "prediction_log"),
        Baseline.fit(read_usable_split(spark, data_dir, "train")),
        work_folder(spark, "daily-drift"),
    )


FEATURE_DRIFT_DAILY_SQL = f"""
    SELECT * EXCLUDE (n_baseline) FROM ({psi_sql(SERVED_INPUTS_SQL, "score_day")})"""


def monitor_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's daily metrics and feature drift, updated in weekly batches."""
    table_names = ("prediction_log", "churn_outcomes", "churn_train")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return monitor_weekly(*tables, work_folder(spark, "monitor"))


MONITOR_DEPLOYED_MODELS_SQL = f"""
    WITH cells AS (
        SELECT model_name, score_day, count(*) AS n_scored, count(churn) AS n_labelled, {CELLS_SQL}
        FROM (SELECT * EXCLUDE (churn) FROM {SCORED_SQL})
        JOIN ({MERGE_LATE_LABELS_SQL}) USING (prediction_id) GROUP BY ALL),
    drift AS (
        SELECT model_name, score_day, max(psi) AS max_psi
        FROM ({psi_sql(f"(FROM {SCORED_SQL} WHERE {COMPLETE_SQL})", "model_name, score_day")})
        GROUP BY ALL)
    SELECT cells.*, {METRICS_SQL}, (tp + fn) / nullif(n_labelled, 0) AS actual_ratio,
           (tp + fp) / nullif(n_labelled, 0) AS predicted_ratio, max_psi
    FROM cells LEFT JOIN drift USING (model_name, score_day)"""


def score_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's week-over-week score drift (Kolmogorov-Smirnov distance)."""
    return compute_weekly_score_drift(
        _read_weekly_scores(spark, data_dir), ["model_name"]
    )


SCORE_DRIFT_WEEKLY_SQL = f"""
    WITH kept AS {SCORED_SQL},
    pooled AS (
        SELECT model_name, week_start, probability, 1 AS own FROM kept
        UNION ALL SELECT model_name, week_start + 7, probability, 0 FROM kept),
    gaps AS (
        SELECT *, sum(own) OVER below / nullif(sum(own) OVER week, 0)
                  - sum(1 - own) OVER below / nullif(sum(1 - own) OVER week, 0) AS gap
        FROM pooled
        WINDOW week AS (PARTITION BY model_name, week_start),
               below AS (PARTITION BY model_name, week_start ORDER BY probability))
    SELECT model_name, week_start,
           count(*) FILTER (own = 1) AS n_rows, count(*) FILTER (own = 0) AS n_previous,
           avg(probability) FILTER (own = 1) AS mean_probability,
           avg((probability > 0.5)::INT) FILTER (own = 1) AS predicted_ratio,
           max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY ALL HAVING n_rows > 0"""


def serving_traffic_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct customer count and score distribution per deployed model and week."""
    scores = _read_weekly_scores(spark, data_dir, "customerid")
    return summarize_traffic_approx(scores, ["model_name", "week_start"])

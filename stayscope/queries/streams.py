"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.queries.inputs import (
    BY_RECALL_SQL,
    CELLS_SQL,
    FILLED_SQL,
    LABELLED_SQL,
    METRICS_SQL,
    PLAN_CODES_SQL,
    RATIOS_SQL,
    RECORD_SQL,
    RUNS_SQL,
    SCORED_SQL,
    load_production_model,
    psi_sql,
)
from stayscope.queries.monitoring import SERVED_INPUTS_SQL
from stayscope.queries.serving import (
    SCORE_CUSTOMERS_WITH_BEST_SQL,
    SCORE_JSON_REQUESTS_SQL,
)
from stayscope.schema import RECORD_COLUMNS
from stayscope.session import work_folder
from stayscope.sources.tables import read_table, stream_table
from stayscope.streaming.customers import clean_customers
from stayscope.streaming.monitors import (
    track_churn_rate_drift,
    track_feature_drift,
    track_quality,
)
from stayscope.streaming.outcomes import match_outcomes
from stayscope.streaming.runs import track_best_runs
from stayscope.streaming.serving import score_customer_stream, serve_requests


def stream_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of training customers and return the processed table."""
    customer_stream = stream_table(spark, data_dir, "churn_train")
    return clean_customers(
        customer_stream, work_folder(spark, "live-cleaning")
    ).finish()


STREAM_CLEAN_CUSTOMERS_SQL = f"""
    SELECT DISTINCT {RECORD_SQL}, (gender <> 'Male')::DOUBLE AS gender_index, {PLAN_CODES_SQL}
    FROM churn_train WHERE {FILLED_SQL}"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request, using the best model as of job startup."""
    model = load_production_model(spark, data_dir)
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    return serve_requests(
        request_stream, model, work_folder(spark, "live-replies")
    ).finish()


STREAM_SCORE_REQUESTS_SQL = f"""
    SELECT request_id, max(record_no) + 1 AS n_records, bool_and(success) AS success,
           CASE WHEN max(record_no) < 0 THEN 'bad_request'
                WHEN count(error) > 0 THEN 'invalid_record' END AS error,
           CASE WHEN count(error) = 0 THEN string_agg(prediction, ',' ORDER BY record_no) END
               AS predictions
    FROM ({SCORE_JSON_REQUESTS_SQL}) GROUP BY request_id"""


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of test customers from their raw columns."""
    model = load_production_model(spark, data_dir)
    customer_stream = stream_table(spark, data_dir, "churn_test")
    scores_df = score_customer_stream(
        customer_stream, model, work_folder(spark, "live-scores")
    ).finish()
    return scores_df.drop(*RECORD_COLUMNS)


SCORE_STREAM_SQL = SCORE_CUSTOMERS_WITH_BEST_SQL


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's classification metrics over six-hour tumbling windows."""
    log_stream = stream_table(spark, data_dir, "prediction_log")
    return track_quality(log_stream, work_folder(spark, "live-quality")).finish()


STREAM_WINDOW_METRICS_SQL = f"""
    SELECT *, {METRICS_SQL}, {RATIOS_SQL}
    FROM (SELECT model_name,
                 time_bucket(INTERVAL 6 HOUR, scored_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
                     AS window_start,
                 {CELLS_SQL}
          FROM {LABELLED_SQL} GROUP BY ALL)"""


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drift between each model's predicted and actual churn rates in 7-day sliding windows."""
    log_stream = stream_table(spark, data_dir, "prediction_log")
    return track_churn_rate_drift(
        log_stream, work_folder(spark, "live-rate-drift")
    ).finish()


STREAM_PREDICTION_DRIFT_SQL = f"""
    WITH windowed AS (
        SELECT *, (score_day - unnest(range(7))::INT)::TIMESTAMP AT TIME ZONE 'UTC' AS window_start
        FROM {LABELLED_SQL} WHERE logged_at <= scored_at + INTERVAL 48 HOUR)
    SELECT model_name, window_start, count(*) AS n_rows,
           avg(churn) AS actual_ratio, avg(prediction) AS predicted_ratio,
           20 * abs(sum(churn) - sum(prediction)) > count(*) AS drifted
    FROM windowed GROUP BY ALL"""


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's weekly feature drift against the training split."""
    log_stream = stream_table(spark, data_dir, "prediction_log")
    train_df = read_table(spark, data_dir, "churn_train")
    return track_feature_drift(
        log_stream, train_df, work_folder(spark, "live-feature-drift")
    ).finish()


STREAM_FEATURE_DRIFT_SQL = f"""
    SELECT * EXCLUDE (n_baseline)
    FROM ({psi_sql(SERVED_INPUTS_SQL, "model_name, week_start")})"""


def stream_outcome_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed outcome to the latest preceding prediction for that customer."""
    log_stream = stream_table(spark, data_dir, "prediction_log")
    outcome_stream = stream_table(spark, data_dir, "churn_outcomes")
    return match_outcomes(
        log_stream, outcome_stream, work_folder(spark, "live-matches")
    ).finish()


STREAM_OUTCOME_MATCHING_SQL = f"""
    SELECT outcome_id, report.customerid, observed_at, report.churn,
           prediction_id, model_name, probability, prediction = report.churn AS is_correct
    FROM churn_outcomes AS report LEFT JOIN {SCORED_SQL} AS served
      ON served.customerid = report.customerid
     AND scored_at BETWEEN observed_at - INTERVAL 720 HOUR AND observed_at
    WHERE report.customerid IS NOT NULL AND report.churn IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY outcome_id
                               ORDER BY scored_at DESC, prediction_id DESC) = 1"""


def stream_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each experiment's best run, per model family and overall, from the stream of runs."""
    run_stream = stream_table(spark, data_dir, "experiment_runs")
    return track_best_runs(run_stream, work_folder(spark, "live-best-runs")).finish()


STREAM_BEST_RUN_SQL = f"""
    SELECT experiment, model_name, count(*) OVER family AS n_runs, run_id, started_at, recall,
           'runs:/' || run_id || '/' || model_name AS model_uri,
           row_number() OVER (PARTITION BY experiment ORDER BY {BY_RECALL_SQL}) = 1 AS is_champion
    FROM {RUNS_SQL} WHERE model_name IS NOT NULL AND recall IS NOT NULL
    WINDOW family AS (PARTITION BY experiment, model_name)
    QUALIFY row_number() OVER (family ORDER BY {BY_RECALL_SQL}) = 1"""

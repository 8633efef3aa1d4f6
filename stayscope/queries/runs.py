"""Queries over the history of training runs."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.runs import (
    build_leaderboards,
    get_best_run_history,
    compute_selection_gaps,
    summarize_hyperparameters,
)
from stayscope.plans.selection import select_best
from stayscope.plans.upkeep import record_runs_monthly
from stayscope.queries.inputs import BY_RECALL_SQL, RUNS_SQL
from stayscope.schema import METRICS
from stayscope.session import work_folder
from stayscope.sources.tables import read_table


def select_best_run(
    spark: SparkSession, data_dir: str, experiment: str | None = None
) -> DataFrame:
    """Return each experiment's best run by recall, with its model URI and metrics."""
    return select_best(read_table(spark, data_dir, "experiment_runs"), experiment)


SELECT_BEST_RUN_SQL = f"""
    SELECT experiment, run_id, model_name, 'runs:/' || run_id || '/' || model_name AS model_uri,
           accuracy, recall, f1_score
    FROM {RUNS_SQL}
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY {BY_RECALL_SQL}) = 1"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ended runs to the run table in monthly batches and return the written rows."""
    runs = read_table(spark, data_dir, "experiment_runs")
    stored_runs = record_runs_monthly(runs, work_folder(spark, "tracking"))
    param_pairs_sql = "transform(array_sort(map_keys(params)), param -> param || '=' || params[param])"
    return stored_runs.selectExpr(
        *("run_id", "experiment", "run_status", "started_at", "ended_at", "model_name"),
        f"array_join({param_pairs_sql}, ';') AS params_text",
        *METRICS,
    )


RUN_LOG_APPEND_SQL = f"""
    SELECT run_id, experiment, run_status, started_at, ended_at, model_name,
           CASE WHEN len(params) = 0 THEN '' ELSE array_to_string(
               [entry.param || '=' || entry.setting FOR entry IN list_sort(params)], ';')
           END AS params_text,
           accuracy, precision_score, recall, f1_score
    FROM {RUNS_SQL} WHERE ended_at IS NOT NULL"""


def job_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each past training job by F1."""
    return build_leaderboards(read_table(spark, data_dir, "experiment_runs"))


JOB_LEADERBOARDS_SQL = f"""
    SELECT run_id, experiment, job_name,
           row_number() OVER (job ORDER BY f1_score DESC, model_name NULLS LAST, run_id)::INT
               AS place,
           model_name, accuracy, precision_score, recall, f1_score,
           (count(*) OVER job)::INT AS n_models, max(f1_score) OVER job - f1_score AS f1_behind
    FROM {RUNS_SQL} WHERE job_name IS NOT NULL AND f1_score IS NOT NULL
    WINDOW job AS (PARTITION BY experiment, job_name)"""


def best_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each experiment's best run by recall, with validity intervals."""
    return get_best_run_history(read_table(spark, data_dir, "experiment_runs"))


BEST_RUN_HISTORY_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY {BY_RECALL_SQL}) AS merit
        FROM {RUNS_SQL} WHERE ended_at IS NOT NULL AND recall IS NOT NULL),
    winners AS (
        FROM ranked QUALIFY merit = min(merit) OVER (PARTITION BY experiment ORDER BY ended_at))
    SELECT run_id, experiment, model_name, recall, ended_at AS valid_from,
           lead(ended_at) OVER history AS valid_to, recall - lag(recall) OVER history AS recall_gain
    FROM winners WINDOW history AS (PARTITION BY experiment ORDER BY ended_at)"""


def selection_metric_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 lost per experiment by selecting the best run by recall instead of by F1."""
    return compute_selection_gaps(read_table(spark, data_dir, "experiment_runs"))


SELECTION_METRIC_GAP_SQL = f"""
    WITH chosen AS (
        SELECT experiment, count(*) AS n_runs, first(run ORDER BY {BY_RECALL_SQL}) AS served,
               first(run ORDER BY f1_score DESC, started_at DESC, run_id) AS leader
        FROM {RUNS_SQL} AS run WHERE recall IS NOT NULL AND f1_score IS NOT NULL GROUP BY ALL)
    SELECT experiment, n_runs, served.run_id AS recall_run_id, served.model_name AS recall_model,
           leader.run_id AS f1_run_id, leader.model_name AS f1_model,
           served.run_id = leader.run_id AS same_run,
           leader.f1_score - served.f1_score AS f1_lost,
           served.recall - leader.recall AS recall_gained
    FROM chosen"""


def hyperparameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize selection frequency and run metrics per model family and hyperparameter value."""
    return summarize_hyperparameters(read_table(spark, data_dir, "experiment_runs"))


HYPERPARAMETER_SUMMARY_SQL = f"""
    SELECT model_name, param, setting, count(*) AS n_runs,
           count(DISTINCT experiment) AS n_experiments,
           count(*) / sum(count(*)) OVER (PARTITION BY model_name, param) AS share,
           avg(f1_score) AS mean_f1, max(f1_score) AS max_f1, avg(recall) AS mean_recall
    FROM (SELECT *, unnest(params, recursive := true) FROM {RUNS_SQL})
    WHERE model_name IS NOT NULL GROUP BY model_name, param, setting"""

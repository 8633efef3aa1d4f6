"""Queries that score customers and requests with saved models."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.request_json import FIELD_LIMITS
from stayscope.operators.encoding import with_form_requests
from stayscope.operators.predictions import get_top_risk_customers
from stayscope.operators.requests import count_rejections_by_caller
from stayscope.operators.scoring import (
    compare_models,
    find_form_violations,
    summarize_prediction_changes,
)
from stayscope.plans.scoring import answer_requests, score_table
from stayscope.plans.upkeep import upsert_scores_weekly
from stayscope.queries.inputs import (
    COMPLETE_SQL,
    PREDICTIONS_SQL,
    PRODUCTION_EXPERIMENT,
    PRODUCTION_MODEL_SQL,
    SCORED_SQL,
    VERDICT_SQL,
    read_model_history,
    probabilities_sql,
    load_production_model,
)
from stayscope.schema import (
    CATEGORICAL_COLUMNS,
    FORM_LIMITS,
    CATEGORY_LEVELS,
    RECORD_COLUMNS,
    REQUEST_FIELDS,
)
from stayscope.session import work_folder
from stayscope.sources.tables import read_table

_VIOLATION_SQL = (
    {
        name: f"""CASE WHEN NOT coalesce(isfinite({name}::DOUBLE), false) THEN 'missing'
                   WHEN {name} < {low} THEN 'too_low'
                   WHEN {name} > {high or "NULL"} THEN 'too_high' END"""
        for name, (low, high) in FORM_LIMITS.items()
    }
    | {
        name: f"""CASE WHEN {name} IS NULL THEN 'missing'
                   WHEN {name} NOT IN {levels} THEN 'unknown_level' END"""
        for name, levels in CATEGORY_LEVELS.items()
    }
)

_FIELD_NUMBERS_SQL = ", ".join(
    f"""CASE WHEN json_type(record, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(record ->> '$.{name}' AS DOUBLE) END AS {name}"""
    for name in REQUEST_FIELDS
)
_FIELD_CHECKS_SQL = " ".join(
    f"""WHEN NOT coalesce(isfinite({name}), false) OR {name} < {FIELD_LIMITS[name][0]}
             OR {name} > {FIELD_LIMITS[name][1] or "NULL"}
             OR '{name}' <> 'total_spend' AND {name} <> floor({name}) THEN 'invalid:{name}'"""
    for name in REQUEST_FIELDS
)
_DECODED_LEVELS_SQL = ", ".join(
    f"{list(levels)}[try_cast({name}_index AS TINYINT) + 1] AS {name}"
    for name, levels in CATEGORY_LEVELS.items()
)
_RECORDS_SQL = f"""
    WITH requests AS (
        SELECT DISTINCT *, json_extract(IF(json_valid(body), body, 'null'), '$.inputs[*]') AS inputs
        FROM scoring_requests),
    numbers AS (
        SELECT *, {_FIELD_NUMBERS_SQL}
        FROM (SELECT request_id, received_at, caller, len(inputs) AS n_records,
                     unnest(IF(len(inputs) = 0, [-1], range(len(inputs))))::INT AS record_no,
                     unnest(inputs) AS record
              FROM requests)),
    records AS (
        SELECT *, request_id || '/' || record_no AS record_id, {_DECODED_LEVELS_SQL},
               CASE WHEN record_no < 0 THEN 'bad_request' {_FIELD_CHECKS_SQL} END AS error
        FROM numbers)"""

_LATEST_SCORES_SQL = f"""(
    SELECT *, count(*) OVER customer AS n_predictions,
           min(scored_at) OVER customer AS first_scored_at
    FROM {SCORED_SQL} WHERE customerid IS NOT NULL WINDOW customer AS (PARTITION BY customerid)
    QUALIFY row_number() OVER (customer ORDER BY scored_at DESC, prediction_id DESC) = 1)"""


def score_customers_with_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test table with the best model, rejecting rows that fail form validation."""
    folder = work_folder(spark, "scores")
    scores_df = score_table(
        read_table(spark, data_dir, "churn_test"),
        *read_model_history(spark, data_dir),
        PRODUCTION_EXPERIMENT,
        scores_folder=f"{folder}/scores",
        quarantine_folder=f"{folder}/quarantine",
    )
    return scores_df.drop(*RECORD_COLUMNS)


_FAILING_SQL = ", ".join(
    f"IF({violation} IS NULL, NULL, '{name}')"
    for name, violation in _VIOLATION_SQL.items()
)
SCORE_CUSTOMERS_WITH_BEST_SQL = f"""
    WITH checked AS (SELECT *, nullif(concat_ws(',', {_FAILING_SQL}), '') AS error FROM churn_test),
    accepted AS (FROM checked WHERE error IS NULL),
    scores AS {probabilities_sql("accepted", "row_key", PRODUCTION_MODEL_SQL)}
    SELECT row_key, customerid, (SELECT run_id FROM {PRODUCTION_MODEL_SQL}) AS run_id,
           error IS NULL AS success, error, probability, {VERDICT_SQL}
    FROM checked LEFT JOIN scores USING (row_key)"""


def score_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's prediction or an error for each record of each JSON request."""
    return answer_requests(
        read_table(spark, data_dir, "scoring_requests"),
        *read_model_history(spark, data_dir),
        PRODUCTION_EXPERIMENT,
        work_folder(spark, "replies"),
    )


SCORE_JSON_REQUESTS_SQL = f"""{_RECORDS_SQL},
    accepted AS (FROM records WHERE error IS NULL),
    scores AS {probabilities_sql("accepted", "record_id", PRODUCTION_MODEL_SQL)}
    SELECT request_id, record_no, error IS NULL AS success, error, probability, {VERDICT_SQL}
    FROM records LEFT JOIN scores USING (record_id)"""


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rejected requests and records per caller and day."""
    return count_rejections_by_caller(read_table(spark, data_dir, "scoring_requests"))


REQUEST_ERROR_SUMMARY_SQL = f"""{_RECORDS_SQL}
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_day,
           coalesce(caller, 'unknown') AS caller,
           count(DISTINCT request_id) AS n_requests,
           count(*) FILTER (error = 'bad_request') AS n_bad_requests,
           count(*) FILTER (record_no >= 0) AS n_records,
           count(*) FILTER (error LIKE 'invalid:%') AS n_invalid_records,
           max(records.n_records)::INT AS max_records
    FROM records GROUP BY 1, 2"""


def encode_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test customer as the JSON request that the scoring form would send."""
    requests_df = with_form_requests(read_table(spark, data_dir, "churn_test"))
    return requests_df.select(
        "row_key", *(f"{name}_index" for name in CATEGORICAL_COLUMNS), "error", "body"
    )


def validate_served_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged inputs of deployed models that fail form validation."""
    log_df = read_table(spark, data_dir, "prediction_log")
    violations_df = find_form_violations(
        log_df, keep=["prediction_id", "model_name", "scored_at"]
    )
    # Violations are rare, so deduplicate them instead of the whole log.
    return violations_df.distinct().select(
        "prediction_id", "attribute_name", "reason", "model_name", "scored_at"
    )


VALIDATE_SERVED_INPUTS_SQL = f"""
    FROM (SELECT prediction_id, unnest({list(_VIOLATION_SQL)}) AS attribute_name,
                 unnest([{", ".join(_VIOLATION_SQL.values())}]) AS reason, model_name, scored_at
          FROM {PREDICTIONS_SQL})
    WHERE reason IS NOT NULL"""


def score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete test record with every saved model for a row-level comparison."""
    models_df = read_table(spark, data_dir, "saved_models")
    return compare_models(read_table(spark, data_dir, "churn_test"), models_df)


SCORE_WITH_ALL_MODELS_SQL = f"""
    WITH complete AS (FROM churn_test WHERE {COMPLETE_SQL}),
    scores AS {probabilities_sql("complete", "row_key", "(FROM saved_models)")}
    SELECT run_id, row_key, model_name, probability, (probability > 0.5)::INT AS prediction,
           (sum(prediction) OVER (PARTITION BY row_key))::INT AS churn_votes
    FROM scores JOIN saved_models USING (run_id)"""


def rescore_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the served predictions that would change if the best saved model were deployed."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return summarize_prediction_changes(log_df, load_production_model(spark, data_dir))


RESCORE_SERVED_PREDICTIONS_SQL = f"""
    WITH served AS (FROM {SCORED_SQL} WHERE {COMPLETE_SQL}),
    replayed AS (
        SELECT *, {VERDICT_SQL}
        FROM {probabilities_sql("served", "prediction_id", PRODUCTION_MODEL_SQL)})
    SELECT model_name, count(*) AS n_rows,
           count(*) FILTER (served.prediction = replayed.prediction) AS n_same,
           count(*) FILTER (served.prediction < replayed.prediction) AS n_to_churn,
           count(*) FILTER (served.prediction > replayed.prediction) AS n_to_stay,
           avg(abs(served.probability - replayed.probability)) AS mean_abs_change,
           coalesce(avg(served.prediction) FILTER (churn = 1), 0) AS old_recall,
           coalesce(avg(replayed.prediction) FILTER (churn = 1), 0) AS new_recall
    FROM served JOIN replayed USING (prediction_id) GROUP BY model_name"""


def customer_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest score from weekly batches of the prediction log."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return upsert_scores_weekly(log_df, work_folder(spark, "customer-scores"))


CUSTOMER_SCORES_UPSERT_SQL = f"""
    SELECT customerid, prediction_id, model_name, scored_at, probability,
           IF(prediction = 1, 'churn', 'stay') AS verdict, n_predictions, first_scored_at
    FROM {_LATEST_SCORES_SQL}"""


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 customers most likely to churn in each subscription and contract segment."""
    return get_top_risk_customers(read_table(spark, data_dir, "prediction_log"))


TOP_RISK_CUSTOMERS_SQL = f"""
    SELECT subscription_type, contract_length,
           row_number() OVER (PARTITION BY subscription_type, contract_length
                              ORDER BY probability DESC, customerid)::INT AS place,
           customerid, prediction_id, model_name, scored_at, probability
    FROM {_LATEST_SCORES_SQL}
    WHERE probability > 0.5 AND subscription_type IN {CATEGORY_LEVELS["subscription_type"]}
      AND contract_length IN {CATEGORY_LEVELS["contract_length"]}
    QUALIFY place <= 50"""

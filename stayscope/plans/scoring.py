"""Batch scoring with an experiment's best model."""

from pyspark.sql import DataFrame

from stayscope.operators.requests import build_record_responses
from stayscope.operators.scoring import score_customers
from stayscope.plans.selection import load_best_model
from stayscope.schema import ATTRIBUTES, require_columns
from stayscope.sources.tables import overwrite_table


def score_table(
    customers: DataFrame,
    runs: DataFrame,
    saved_models: DataFrame,
    experiment: str,
    scores_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Overwrite the scores table with one row per input row and return the stored table.

    Rows that fail form validation are also written to quarantine with their values and errors.
    """
    require_columns(customers, ATTRIBUTES)
    model = load_best_model(runs, saved_models, experiment)
    scores = overwrite_table(score_customers(customers, model), scores_folder)
    invalid_rows = scores.filter("NOT success").select(*customers.columns, "error")
    overwrite_table(invalid_rows, quarantine_folder)
    return scores


def answer_requests(
    requests: DataFrame,
    runs: DataFrame,
    saved_models: DataFrame,
    experiment: str,
    responses_folder: str,
) -> DataFrame:
    """Score each request record, write the responses as JSON Lines, and read them back."""
    responses = build_record_responses(
        requests, load_best_model(runs, saved_models, experiment)
    )
    responses.write.mode("overwrite").json(responses_folder)
    return requests.sparkSession.read.schema(responses.schema).json(responses_folder)

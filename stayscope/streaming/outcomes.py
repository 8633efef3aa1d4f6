"""Incremental matching of the outcome and prediction streams."""

from pyspark.sql import DataFrame

from stayscope.functions.metrics import has_valid_probability
from stayscope.operators.outcomes import (
    OUTCOME_COLUMNS,
    filter_by_customers,
    filter_valid_outcomes,
    with_last_prediction,
)
from stayscope.operators.predictions import SCORE_COLUMNS
from stayscope.session import checkpointed
from stayscope.sources import history
from stayscope.sources.incremental import BatchTable, keep_latest_per_key
from stayscope.streaming.runtime import StreamJob, start

PREDICTION_SCHEMA = """customerid bigint, prediction_id bigint, model_name string,
    scored_at timestamp, probability double"""
MATCH_SCHEMA = """outcome_id bigint, customerid bigint, observed_at timestamp, churn int,
    prediction_id bigint, model_name string, probability double, is_correct boolean"""


def match_outcomes(
    log: DataFrame, reports: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Match each outcome to the customer's latest prior prediction and record if it was correct.

    A stream-stream join would pair every outcome with every prediction in its horizon, and could
    not retract a match when a better one arrives late. Instead, each micro-batch rematches only the
    outcomes it can affect and reads only the weekly partitions within their horizon.
    """
    spark = log.sparkSession
    prediction_table = history.weekly_table(
        spark, f"{folder}/predictions", PREDICTION_SCHEMA, "prediction_id"
    )
    outcome_table = history.report_table(spark, folder)
    match_table = BatchTable(
        spark, f"{folder}/matches", MATCH_SCHEMA, keep_latest_per_key("outcome_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = checkpointed(batch_df.distinct())
        new_predictions_df = history.with_week(
            deduped_df.dropna(subset=["prediction_id"]), "scored_at"
        )
        new_outcomes_df = history.with_week(
            deduped_df.dropna(subset=["outcome_id"]), "observed_at"
        )
        rematch_weeks = history.get_lookahead_weeks(
            prediction_table.append_new(new_predictions_df)
        )
        weeks = rematch_weeks.union(outcome_table.append_new(new_outcomes_df))

        rematch_df = filter_by_customers(
            outcome_table.read(rematch_weeks), new_predictions_df
        )
        affected_df = new_outcomes_df.select(*OUTCOME_COLUMNS).union(
            rematch_df.select(*OUTCOME_COLUMNS)
        )
        outcomes_df = checkpointed(affected_df.distinct())
        candidates_df = filter_by_customers(
            prediction_table.read(history.get_lookback_weeks(weeks)), outcomes_df
        )
        match_table.apply(with_last_prediction(outcomes_df, candidates_df), batch_id)

    predictions_df = log.filter(has_valid_probability()).dropna(subset=["customerid"])
    events_df = predictions_df.select("customerid", *SCORE_COLUMNS).unionByName(
        filter_valid_outcomes(reports), allowMissingColumns=True
    )
    query = start(events_df, process_batch, "append", f"{folder}/checkpoint", interval)
    return StreamJob([query], match_table.read)

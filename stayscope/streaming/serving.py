"""Streaming inference for customer records and scoring requests."""

from pyspark.sql import DataFrame

from stayscope.models.model import ChurnModel
from stayscope.operators.requests import build_request_responses
from stayscope.operators.scoring import score_customers
from stayscope.sources.incremental import BatchTable
from stayscope.streaming.runtime import (
    StreamJob,
    start_append_stream,
    make_batch_sink,
    start,
)

RESPONSE_SCHEMA = "request_id bigint, n_records int, success boolean, error string, predictions string"


def serve_requests(
    requests: DataFrame, model: ChurnModel, folder: str, interval: str | None = None
) -> StreamJob:
    """Append exactly one response per request, even if it arrives late or more than once."""
    response_table = BatchTable(
        requests.sparkSession, f"{folder}/replies", RESPONSE_SCHEMA
    )
    deduped_df = requests.select("request_id", "body").dropDuplicates(["request_id"])
    sink = make_batch_sink(
        response_table, lambda df: build_request_responses(df, model)
    )
    query = start(deduped_df, sink, "append", f"{folder}/checkpoint", interval)
    return StreamJob([query], response_table.read)


def score_customer_stream(
    customers: DataFrame, model: ChurnModel, folder: str, interval: str | None = None
) -> StreamJob:
    """Append each incoming customer row with its score or the attributes that failed validation."""
    return start_append_stream(
        score_customers(customers, model), folder, "scores", interval
    )

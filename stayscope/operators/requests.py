"""Validate and score a table of JSON scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.request_json import first_invalid_field, parse_request_records
from stayscope.functions.times import utc_day
from stayscope.functions.values import pushdown_barrier, level_name
from stayscope.models.model import ChurnModel
from stayscope.operators.scoring import with_responses
from stayscope.schema import CATEGORICAL_COLUMNS


def parse_and_validate_records(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per record, with numeric fields and any validation ``error``.

    A request without records produces a single row with ``record_no`` -1. Input columns other
    than ``body`` are passed through.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    parsed = requests.select(
        *passthrough_cols,
        pushdown_barrier(parse_request_records("body").alias("records")),
    )
    with_counts = parsed.withColumn(
        "n_records", F.expr("zeroifnull(array_size(records))")
    )
    exploded = with_counts.selectExpr(
        *passthrough_cols, "n_records", "posexplode_outer(records) AS (at, record)"
    )
    flattened = exploded.selectExpr(
        *passthrough_cols, "n_records", "coalesce(at, -1) AS record_no", "record.*"
    )
    field_error = F.concat(F.lit("invalid:"), first_invalid_field())
    error = F.when(F.col("n_records") == 0, "bad_request").otherwise(field_error)
    return flattened.withColumn("error", error)


def _score_records(requests: DataFrame, model: ChurnModel) -> DataFrame:
    records = parse_and_validate_records(requests)
    return with_responses(
        records.withColumns({name: level_name(name) for name in CATEGORICAL_COLUMNS}),
        model,
    )


def build_record_responses(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Return one response per record. An invalid record does not affect the rest of its request."""
    return _score_records(
        requests.select("request_id", "body").distinct(), model
    ).select(
        "request_id",
        "record_no",
        "success",
        "error",
        "probability",
        "prediction",
        "verdict",
    )


def build_request_responses(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Return each distinct request's predicted classes, or an error if any record is invalid."""
    per_request = (
        _score_records(requests, model)
        .groupBy("request_id", "n_records")
        .agg(
            F.expr("every(success) AS success"),
            F.expr(
                "sort_array(collect_list(struct(record_no, prediction))) AS answers"
            ),
        )
    )
    return per_request.selectExpr(
        *("request_id", "n_records", "success"),
        """CASE WHEN n_records = 0 THEN 'bad_request'
                WHEN NOT success THEN 'invalid_record' END AS error""",
        "CASE WHEN success THEN array_join(CAST(answers.prediction AS array<string>), ',') END"
        " AS predictions",
    )


def count_rejections_by_caller(requests: DataFrame) -> DataFrame:
    """Count total and rejected requests and records per day and caller."""
    dated_requests = requests.select(
        "request_id",
        utc_day("received_at").alias("request_day"),
        F.expr("coalesce(caller, 'unknown') AS caller"),
        "body",
    )
    return (
        parse_and_validate_records(dated_requests.distinct())
        .groupBy("request_day", "caller")
        .agg(
            F.expr("count_if(record_no <= 0) AS n_requests"),
            F.expr("count_if(record_no < 0) AS n_bad_requests"),
            F.expr("count_if(record_no >= 0) AS n_records"),
            F.expr(
                "count_if(record_no >= 0 AND error IS NOT NULL) AS n_invalid_records"
            ),
            F.expr("max(record_no) + 1 AS max_records"),
        )
    )

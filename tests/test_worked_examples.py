"""Check queries on small inputs against hand-computed results, including ties and edge cases."""

import json
from datetime import date
from math import inf, nan

import pytest
from stayscope.operators.requests import parse_and_validate_records
from stayscope.queries.catalogue import discover_queries
from tests.builders import (
    at,
    append_input_file,
    make_dataframe,
    with_row_keys,
    prediction,
    record,
    make_request,
    collect_sorted_rows,
    run,
    make_saved_model,
)


@pytest.fixture
def result(spark, tmp_path):
    """Run a query over the given tables and return the selected columns with floats rounded."""

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        for table, rows in tables.items():
            append_input_file(tmp_path, table, rows)
        rows = collect_sorted_rows(
            discover_queries()[query_name].run(spark, str(tmp_path)), *columns.split()
        )
        return [
            tuple(round(x, 4) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_query


def served(*scores: tuple[float, int]) -> list[dict]:
    """Build predictions from (probability, label) pairs, plus duplicate and invalid rows to ignore."""
    rows = [
        prediction(n, probability, churn=churn)
        for n, (probability, churn) in enumerate(scores)
    ]
    return [
        *rows,
        rows[0],
        prediction(97, nan),
        prediction(98, 1.1),
        prediction(99, churn=2),
    ]


def make_metric_file_row(
    file_name: str, run_date: str = "2025-03-01", **metrics
) -> dict:
    return {
        "file_name": file_name,
        "run_date": run_date,
        "model_name": "AdaBoost",
    } | metrics


def test_duplicate_json_keys_and_non_object_element_do_not_affect_valid_records(spark):
    valid_json = json.dumps(record())
    body = '{"inputs":[%s,"x",{"b":1,"b":2,%s],"a":1,"a":2}' % (
        valid_json,
        valid_json[1:],
    )
    validated_df = parse_and_validate_records(
        make_dataframe(spark, "scoring_requests", [make_request(1, body=body)])
    )
    assert collect_sorted_rows(validated_df, "record_no", "error") == [
        (0, None),
        (1, "invalid:age"),
        (2, None),
    ]

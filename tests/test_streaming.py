"""Streaming results match batch results across split input, duplicates, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stayscope.queries import streams
from stayscope.queries.inputs import LABELLED_SQL, load_production_model
from stayscope.schema import RECORD_COLUMNS
from stayscope.sources.tables import read_table, stream_table, table_path
from stayscope.streaming.customers import clean_customers
from stayscope.streaming.monitors import (
    track_churn_rate_drift,
    track_feature_drift,
    track_quality,
)
from stayscope.streaming.outcomes import match_outcomes
from stayscope.streaming.runs import track_best_runs
from stayscope.streaming.serving import score_customer_stream, serve_requests
from tests.builders import at, append_input_file, prediction, collect_sorted_rows
from tests.comparison import assert_same_table, run_sql

NUM_DELIVERIES = 3


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    for commits_dir in job_dir.glob("*checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            *commits_dir.glob(str(last_batch_id)),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ):
            path.unlink()


@pytest.fixture
def in_instalments(spark, awkward_dir, tmp_path):
    """Write the input tables in chunks, restart the job for each, and return its final output."""

    def run_incrementally(job, *tables: str):
        rows_by_table = {}
        for name in tables:
            rows = pq.read_table(table_path(awkward_dir, name)).to_pylist()
            random.Random(0).shuffle(rows)
            rows_by_table[name] = rows
        for chunk in range(NUM_DELIVERIES):
            for name, rows in rows_by_table.items():
                start, end = (
                    len(rows) * boundary // NUM_DELIVERIES
                    for boundary in (chunk, chunk + 1)
                )
                append_input_file(tmp_path / "in", name, rows[start:end])
            if chunk == NUM_DELIVERIES - 1:
                delete_last_commit(tmp_path / "job")
            input_streams = [
                stream_table(spark, str(tmp_path / "in"), name) for name in tables
            ]
            result_df = job(*input_streams, str(tmp_path / "job")).finish()
        return result_df

    return run_incrementally


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (clean_customers, ["churn_train"], streams.STREAM_CLEAN_CUSTOMERS_SQL),
        (track_quality, ["prediction_log"], streams.STREAM_WINDOW_METRICS_SQL),
        (track_best_runs, ["experiment_runs"], streams.STREAM_BEST_RUN_SQL),
        (
            match_outcomes,
            ["prediction_log", "churn_outcomes"],
            streams.STREAM_OUTCOME_MATCHING_SQL,
        ),
    ],
    ids=["customers", "quality", "best runs", "outcomes"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    in_instalments, awkward_dir, job, tables, sql
):
    assert_same_table(in_instalments(job, *tables), run_sql(sql, awkward_dir))


def test_each_request_is_served_exactly_once(spark, in_instalments, awkward_dir):
    model = load_production_model(spark, awkward_dir)
    responses_df = in_instalments(
        lambda requests_df, job_dir: serve_requests(requests_df, model, job_dir),
        "scoring_requests",
    )
    assert_same_table(
        responses_df, run_sql(streams.STREAM_SCORE_REQUESTS_SQL, awkward_dir)
    )


def test_each_customer_is_scored_exactly_once(spark, in_instalments, awkward_dir):
    model = load_production_model(spark, awkward_dir)
    scores_df = in_instalments(
        lambda df, job_dir: score_customer_stream(df, model, job_dir), "churn_test"
    )
    assert_same_table(
        scores_df.drop(*RECORD_COLUMNS), run_sql(streams.SCORE_STREAM_SQL, awkward_dir)
    )


def test_backlog_is_processed_in_bounded_batches_without_dropping_old_rows(
    spark, tmp_path
):
    for day in (20, 40, 1):
        append_input_file(
            tmp_path, "prediction_log", [prediction(day, scored_at=at(days=day))]
        )
    log_df = stream_table(spark, str(tmp_path), "prediction_log", bytes_per_batch=1)
    job = track_churn_rate_drift(log_df, f"{tmp_path}/job")
    assert collect_sorted_rows(job.finish(), "n_rows") == [(1,)] * 21
    assert [progress.numInputRows for progress in job.queries[0].recentProgress] == [
        1,
        1,
        1,
    ]


def test_rows_past_allowed_lateness_go_to_side_output(
    spark, in_instalments, awkward_dir, tmp_path
):
    drift_df = in_instalments(track_churn_rate_drift, "prediction_log")
    assert_same_table(
        drift_df, run_sql(streams.STREAM_PREDICTION_DRIFT_SQL, awkward_dir)
    )
    late_rows_sql = f"""SELECT prediction_id FROM {LABELLED_SQL}
                   WHERE logged_at > scored_at + INTERVAL 48 HOUR"""
    late_df = spark.read.parquet(f"{tmp_path}/job/too_late").select("prediction_id")
    assert_same_table(late_df, run_sql(late_rows_sql, awkward_dir))


def test_baseline_is_reused_after_restart(spark, in_instalments, awkward_dir):
    train_df = read_table(spark, awkward_dir, "churn_train")
    baseline_inputs = iter([train_df, train_df.limit(5), train_df.limit(0)])
    drift_df = in_instalments(
        lambda log_df, job_dir: track_feature_drift(
            log_df, next(baseline_inputs), job_dir
        ),
        "prediction_log",
    )
    assert_same_table(drift_df, run_sql(streams.STREAM_FEATURE_DRIFT_SQL, awkward_dir))


@pytest.mark.parametrize(("false_alarms", "drifted"), [(3, False), (4, True)])
def test_drift_is_flagged_only_above_threshold(spark, tmp_path, false_alarms, drifted):
    predictions = [
        prediction(n, 0.9 if n < 30 + false_alarms else 0.1, churn=int(n < 30))
        for n in range(60)
    ]
    append_input_file(tmp_path, "prediction_log", predictions)
    job = track_churn_rate_drift(
        stream_table(spark, str(tmp_path), "prediction_log"), f"{tmp_path}/job"
    )
    assert collect_sorted_rows(job.finish(), "n_rows", "drifted") == [(60, drifted)] * 7


def test_running_job_updates_output_as_rows_arrive(spark, tmp_path):
    append_input_file(tmp_path, "prediction_log", [])
    log_df = stream_table(spark, str(tmp_path), "prediction_log", bytes_per_batch=1)
    job = track_quality(log_df, f"{tmp_path}/job", interval="100 milliseconds")
    (query,) = job.queries
    try:
        for count in (1, 2):
            append_input_file(
                tmp_path, "prediction_log", [prediction(n) for n in range(count)]
            )
            query.processAllAvailable()
            assert collect_sorted_rows(job.read(), "fp") == [(count,)]
    finally:
        query.stop()

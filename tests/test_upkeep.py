"""Tests for table maintenance with duplicate, late, out-of-order and interrupted batches."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stayscope.operators.drift import Baseline
from stayscope.plans.monitoring import (
    ModelMonitor,
    compact_metric_files,
    update_daily_drift,
)
from stayscope.plans.scoring import score_table
from stayscope.plans.upkeep import (
    customer_score_table,
    update_labels,
    upsert_scores,
    upsert_scores_weekly,
)
from stayscope.sources import files
from stayscope.sources.incremental import BatchTable, keep_latest_per_key
from stayscope.sources.partitioned import SPARE_FILES, PartitionedTable
from tests.builders import (
    at,
    make_customer,
    make_dataframe,
    with_row_keys,
    outcome,
    prediction,
    make_random_customers,
    collect_sorted_rows,
    run,
    make_saved_model,
)


@contextmanager
def stopping_at(owner: type, method: str):
    """Patch ``method`` on ``owner`` to raise InterruptedError, and assert the block raises it."""
    failure_patch = mock.patch.object(owner, method, side_effect=InterruptedError)
    with failure_patch, pytest.raises(InterruptedError):
        yield


def make_batch(spark, predictions=(), reports=()):
    return make_dataframe(spark, "prediction_log", predictions), make_dataframe(
        spark, "churn_outcomes", reports
    )


def test_snapshots_preserve_rows_and_limit_files_read(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "id bigint, v int",
        keep_latest_per_key("id"),
        snapshot_every=3,
    )
    for batch_id in range(7):
        table.apply(
            spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "v", F.lit(batch_id)
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(key, min(key, 6)) for key in range(8)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_upsert_scores_handles_replays_late_rows_and_failures(spark, tmp_path):
    def make_log(*rows):
        return make_dataframe(spark, "prediction_log", rows)

    def read_scores():
        columns = (
            "customerid",
            "prediction_id",
            "verdict",
            "n_predictions",
            "first_scored_at",
        )
        return collect_sorted_rows(table.read(), *columns)

    table_dir = str(tmp_path)
    table = customer_score_table(spark, table_dir)
    first_df = make_log(
        prediction(1, 0.9, scored_at=at(days=2)),
        prediction(2, 0.5, scored_at=at(days=2)),
    )
    second_df = make_log(
        prediction(3, 0.7, logged_at=at(days=8)),
        prediction(4, customerid=2, scored_at=at(days=8)),
    )
    for _ in range(2):
        upsert_scores(first_df, table_dir)
        assert read_scores() == [(1, 2, "stay", 2, at(days=2))]

    failing_df = second_df.repartition(2).withColumn(
        "model_name", F.expr("string(raise_error('stopped'))")
    )
    with pytest.raises(PySparkException):
        upsert_scores(failing_df, table_dir)
    with stopping_at(BatchTable, "apply"):
        upsert_scores(second_df, table_dir)
    assert read_scores() == [(1, 2, "stay", 2, at(days=2))]

    upsert_scores(second_df, table_dir)
    assert read_scores() == [(1, 2, "stay", 3, at()), (2, 4, "churn", 1, at(days=8))]


def test_weekly_upsert_resumes_midweek_without_double_counting(spark, tmp_path):
    predictions = [prediction(day, scored_at=at(days=day)) for day in range(10)]
    for num_rows in (3, 3, 10):
        scores_df = upsert_scores_weekly(
            make_dataframe(spark, "prediction_log", predictions[:num_rows] * 2),
            str(tmp_path),
        )
        assert collect_sorted_rows(scores_df, "prediction_id", "n_predictions") == [
            (num_rows - 1, num_rows)
        ]


def test_weekly_upsert_includes_rows_logged_before_last_run(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        files, "work_folder", lambda _, purpose: str(scratch_dir / purpose)
    )
    predictions = [
        prediction(n, customerid=n, logged_at=at(days=day))
        for n, day in enumerate([9, 9, 1])
    ]
    for rows in (predictions[:1], predictions):
        scores_df = upsert_scores_weekly(
            make_dataframe(spark, "prediction_log", rows), str(tmp_path)
        )
    assert collect_sorted_rows(scores_df, "customerid", "n_predictions") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert list(scratch_dir.iterdir()) == []


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    writer = spark.range(50).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{tmp_path}/000000001-changes-stopped-0")
    assert table.read().isEmpty()
    table.apply(spark.range(3), 0)
    assert table.read().count() == 3


def test_later_outcomes_update_backfilled_labels_but_not_logged_labels(spark, tmp_path):
    def merge_labels(*reports, predictions=()):
        labels_df = update_labels(
            *make_batch(spark, predictions, reports), str(tmp_path)
        )
        return collect_sorted_rows(
            labels_df, "prediction_id", "churn", "outcome_id", "label_source"
        )

    predictions = [
        prediction(1, churn=None),
        prediction(2, churn=0),
        prediction(3, churn=9, customerid=None),
    ]
    merge_labels(predictions=predictions)
    unchanged_rows = [(2, 0, None, "log"), (3, None, None, "none")]
    assert merge_labels(outcome(10, at(days=30, microseconds=1))) == [
        (1, None, None, "none"),
        *unchanged_rows,
    ]
    assert merge_labels(outcome(11, at(days=30))) == [
        (1, 1, 11, "outcome"),
        *unchanged_rows,
    ]
    assert merge_labels(outcome(12, at(days=30), churn=0)) == [
        (1, 0, 12, "outcome"),
        *unchanged_rows,
    ]
    merge_labels(predictions=predictions)
    assert merge_labels(outcome(11, at(days=30))) == [
        (1, 0, 12, "outcome"),
        *unchanged_rows,
    ]
    assert merge_labels(outcome(5, at())) == [(1, 1, 5, "outcome"), *unchanged_rows]


def test_outcome_arriving_before_prediction_is_used_as_label(spark, tmp_path):
    with stopping_at(PartitionedTable, "upsert"):
        update_labels(
            *make_batch(spark, reports=[outcome(1, at(days=1))]), str(tmp_path)
        )
    next_batch = make_batch(
        spark, [prediction(7, churn=None)], [outcome(2, at(days=9), churn=0)]
    )
    assert collect_sorted_rows(
        update_labels(*next_batch, str(tmp_path)), "churn", "outcome_id"
    ) == [(1, 1)]


def test_corrections_and_late_rows_update_daily_metrics(spark, tmp_path):
    baseline = Baseline.fit(
        make_dataframe(spark, "churn_train", make_random_customers(50))
    )
    monitor = ModelMonitor(spark, str(tmp_path), baseline)

    def apply_batch(*batch):
        monitor.apply(*make_batch(spark, *batch))
        return collect_sorted_rows(
            monitor.records.read(), "n_scored", "n_labelled", "tp", "fp", "actual_ratio"
        )

    sunday_fields = {"scored_at": at(days=6, hours=23), "churn": None}
    assert apply_batch(
        [prediction(1, age=None, **sunday_fields), prediction(2, 1.5)]
    ) == [(1, 0, 0, 0, None)]
    assert monitor.records.read().first().max_psi is None
    assert apply_batch([], [outcome(1, at(days=36, hours=23))]) == [(1, 1, 1, 0, 1.0)]
    correction = [prediction(3, **sunday_fields)] * 2, [
        outcome(2, at(days=36, hours=23), churn=0)
    ]
    with stopping_at(BatchTable, "apply"):
        apply_batch(*correction)
    assert apply_batch(*correction) == apply_batch(*correction) == [(2, 2, 0, 2, 0.0)]
    assert collect_sorted_rows(monitor.drift.read(), "n_current") == [(1,)] * 10


def test_retried_correction_updates_daily_metrics_despite_duplicate_and_invalid_rows(
    spark, tmp_path
):
    baseline = Baseline.fit(
        make_dataframe(spark, "churn_train", make_random_customers(50))
    )
    monitor = ModelMonitor(spark, str(tmp_path), baseline)

    def apply_batch(*batch):
        monitor.apply(*make_batch(spark, *batch))
        return collect_sorted_rows(
            monitor.records.read(), "n_scored", "n_labelled", "tp", "fp"
        )

    assert apply_batch() == []
    predictions = [
        prediction(1, churn=None),
        prediction(2, churn=None, customerid=None),
        prediction(3, churn=1, gender=None),
        prediction(4, None),
        prediction(5, churn=7, customerid=2, scored_at=at(days=1), age=None),
    ]
    reports = [
        outcome(1, at(days=20)),
        outcome(2, at(days=2), customerid=None),
        outcome(3, at(days=2), churn=None, customerid=2),
    ]
    assert (
        apply_batch(predictions * 2, reports * 2)
        == apply_batch()
        == [(1, 0, 0, 0), (3, 2, 2, 0)]
    )
    daily_max_psi = collect_sorted_rows(monitor.records.read(), "score_day", "max_psi")
    assert [psi is None for _, psi in daily_max_psi] == [False, True]

    correction = [], [outcome(4, at(days=20), churn=0)]
    with stopping_at(BatchTable, "apply"):
        apply_batch(*correction)
    assert apply_batch(*correction) == [(1, 0, 0, 0), (3, 2, 1, 1)]
    assert (
        collect_sorted_rows(monitor.records.read(), "score_day", "max_psi")
        == daily_max_psi
    )
    assert collect_sorted_rows(monitor.drift.read(), "n_current") == [(2,)] * 10


def test_files_read_per_batch_stay_bounded_as_table_grows(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, day string", "day", ["id"]
    )
    file_counts = []
    for batch_id in range(30):
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id", "concat('a/', id DIV 12) AS day"
        )
        file_counts.append(len(table.read(table.append_new(batch_df)).inputFiles()))
    assert max(file_counts) == max(file_counts[:SPARE_FILES]) == SPARE_FILES
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id") == list(
        zip(range(30))
    )


def test_interrupted_partition_rewrite_recovers_without_data_loss(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, day string", "day", ["id"]
    )
    df = spark.range(4).selectExpr("id", "IF(id < 3, 'a', 'b') AS day")
    table.append_new(df.filter("id < 2"))
    with stopping_at(PartitionedTable, "_clear_staging"):
        table.upsert(df.filter("id = 2"))
    for data_file in tmp_path.glob("day=a/*.parquet"):
        data_file.unlink()
    table.append_new(df.filter("id = 3"))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_late_metric_files_are_compacted_into_their_date_partition(spark, tmp_path):
    def compact(*file_numbers):
        metric_rows = [
            {
                "file_name": f"m_metrics_20250301_0000{n:02d}.parquet",
                "run_date": "2025-03-01",
                "model_name": "m",
            }
            for n in file_numbers
        ]
        return compact_metric_files(
            make_dataframe(spark, "monitoring_logs", metric_rows), str(tmp_path)
        ).count()

    assert [compact(*range(20), 0), compact(*range(20)), compact(19, 20)] == [
        20,
        20,
        21,
    ]
    assert len(list(tmp_path.glob("run_date=2025-03-01/*.parquet"))) == 2
    assert [compact(file_number) for file_number in range(21, 41)] == list(
        range(22, 42)
    )
    assert len(list(tmp_path.glob("run_date=2025-03-01/*.parquet"))) <= SPARE_FILES


def test_recomputing_drift_overwrites_only_target_day(spark, tmp_path):
    baseline = Baseline.fit(
        make_dataframe(spark, "churn_train", make_random_customers(50))
    )
    predictions = [prediction(n, scored_at=at(days=n % 2, hours=23)) for n in range(6)]
    update_daily_drift(
        make_dataframe(spark, "prediction_log", predictions[:2]),
        baseline,
        str(tmp_path),
    )
    drift_df = update_daily_drift(
        make_dataframe(spark, "prediction_log", predictions),
        baseline,
        str(tmp_path),
        date(2025, 3, 4),
    )
    unchanged_rows = [(date(2025, 3, 3), 1)] * 10
    recomputed_rows = [(date(2025, 3, 4), 3)] * 10
    assert (
        collect_sorted_rows(drift_df, "score_day", "n_current")
        == unchanged_rows + recomputed_rows
    )


def test_scoring_overwrites_output_and_quarantines_invalid_rows(spark, tmp_path):
    models_df = make_dataframe(
        spark, "saved_models", [make_saved_model("a", "XGBoost", trees=2)]
    )
    registry_dfs = make_dataframe(spark, "experiment_runs", [run("a")]), models_df
    output_dirs = f"{tmp_path}/scores", f"{tmp_path}/quarantine"
    customers_df = make_dataframe(
        spark,
        "churn_test",
        with_row_keys([make_customer(), make_customer(age=17, gender=None, tenure=72)]),
    )
    for _ in range(2):
        scores_df = score_table(customers_df, *registry_dfs, "churn_prod", *output_dirs)
    assert collect_sorted_rows(scores_df, "success", "error") == [
        (False, "age,gender"),
        (True, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(output_dirs[1]), "age", "error") == [
        (17, "age,gender")
    ]
    with pytest.raises(LookupError):
        score_table(customers_df, *registry_dfs, "other", *output_dirs)

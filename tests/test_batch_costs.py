"""Test that incremental batches avoid unnecessary table scans and rewrites."""

from unittest import mock

from stayscope.operators.drift import Baseline
from stayscope.plans import monitoring, upkeep
from stayscope.plans.monitoring import ModelMonitor
from stayscope.sources import files, partitioned
from stayscope.sources.incremental import BatchTable
from stayscope.sources.partitioned import PartitionedTable
from tests.builders import (
    at,
    make_dataframe,
    outcome,
    prediction,
    make_random_customers,
    collect_sorted_rows,
)


def spy_on(target, attribute: str):
    return mock.patch.object(
        target, attribute, autospec=True, side_effect=getattr(target, attribute)
    )


def get_scanned_partitions(df, table_name: str) -> set[str]:
    return {
        path.split("/")[-2] for path in df.inputFiles() if f"/{table_name}/" in path
    }


def test_append_to_many_partitions_writes_one_file_each_and_compacts_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "SPARE_FILES", 1)
    table = PartitionedTable(
        spark, str(tmp_path), "id bigint, team string", "team", ["id"]
    )
    df = spark.range(400).selectExpr("id", "concat('a/ ', least(id % 200, 33)) AS team")
    with mock.patch.object(
        files, "count_and_size", wraps=files.count_and_size
    ) as file_stats_spy:
        table.append_new(df.filter("id < 200"))
    assert (file_stats_spy.call_count, len(table.read().inputFiles())) == (0, 34)

    table.append_new(df)
    task_ids = [path.name.split("-")[1] for path in tmp_path.glob("team=*/*.parquet")]
    assert len(task_ids) == 34
    assert len(set(task_ids)) > 1
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_new_outcome_does_not_rewrite_logged_labels_or_drift(spark, tmp_path):
    def apply_batch(predictions=(), reports=()):
        existing_files = set(tmp_path.rglob("*.parquet"))
        monitor.apply(
            make_dataframe(spark, "prediction_log", predictions),
            make_dataframe(spark, "churn_outcomes", reports),
        )
        return [str(path) for path in set(tmp_path.rglob("*.parquet")) - existing_files]

    baseline = Baseline.fit(
        make_dataframe(spark, "churn_train", make_random_customers(50))
    )
    monitor = ModelMonitor(spark, str(tmp_path), baseline)
    apply_batch([prediction(n, churn=0 if n else None) for n in range(5)])
    new_files = apply_batch(reports=[outcome(1, at(days=1))])
    assert (
        spark.read.parquet(
            *(path for path in new_files if "/labels/week=" in path)
        ).count()
        == 1
    )
    assert not [path for path in new_files if "/drift/" in path or "/logged/" in path]
    (record,) = monitor.records.read().collect()
    assert (record.n_labelled, record.tp, record.fp, record.max_psi > 0) == (
        5,
        1,
        4,
        True,
    )


def test_batch_scans_only_affected_weeks_and_computes_metrics_once(spark, tmp_path):
    def apply_batch(predictions, reports):
        monitor.apply(
            make_dataframe(spark, "prediction_log", predictions),
            make_dataframe(spark, "churn_outcomes", reports),
        )

    baseline = Baseline.fit(
        make_dataframe(spark, "churn_train", make_random_customers(50))
    )
    monitor = ModelMonitor(spark, str(tmp_path), baseline)
    predictions = [
        prediction(week, scored_at=at(weeks=week), churn=None) for week in range(4)
    ]
    apply_batch(predictions[:3], [outcome(1, at(weeks=1, days=1))])
    with (
        spy_on(upkeep, "label_changes") as label_changes_spy,
        spy_on(monitoring, "checkpointed") as checkpoint_spy,
        spy_on(BatchTable, "apply") as write_spy,
    ):
        apply_batch(predictions[3:], [outcome(2, at(weeks=3, days=1), churn=0)])

    labels_df, reports_df = label_changes_spy.call_args.args
    assert get_scanned_partitions(reports_df, "reports") == {"week=2025-03-24"}
    assert (
        labels_df.inputFiles(),
        collect_sorted_rows(labels_df, "prediction_id"),
    ) == ([], [(2,), (3,)])
    materialized_dfs = [
        call.args[-1]
        for call in checkpoint_spy.call_args_list + write_spy.call_args_list
    ]
    scans = [
        partitions
        for df in materialized_dfs
        if (partitions := get_scanned_partitions(df, "labels"))
    ]
    assert scans == [{"week=2025-03-17", "week=2025-03-24"}]
    assert collect_sorted_rows(monitor.records.read(), "tp", "fp") == [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 0),
    ]

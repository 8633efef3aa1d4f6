"""Run a job from the command line. Paths can be on any file system that Spark can access."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayscope.models.families import FAMILIES, Family
from stayscope.operators.cleaning import get_usable_rows
from stayscope.operators.drift import Baseline
from stayscope.operators.monitoring import metric_series
from stayscope.operators.runs import SELECTION_METRIC
from stayscope.operators.what_if import compute_response_curves
from stayscope.plans.etl import SplitLocations, clean_exports, ingest_exports
from stayscope.plans.explanation import explain_coded_table, explain_experiment
from stayscope.plans.exploration import explore
from stayscope.plans.features import encode_by_index, write_feature_layer
from stayscope.plans.monitoring import (
    compact_metric_files,
    monitor_weekly,
    update_daily_drift,
)
from stayscope.plans.retraining import retrain
from stayscope.plans.scoring import answer_requests, score_table
from stayscope.plans.selection import load_best_model, select_best
from stayscope.plans.training import (
    DEFAULT_EXPERIMENT,
    evaluate_saved_models,
    train_families,
    train_from_features,
)
from stayscope.plans.upkeep import (
    record_runs_monthly,
    update_labels,
    upsert_scores_weekly,
)
from stayscope.queries.catalogue import discover_queries
from stayscope.schema import METRICS, SPLITS
from stayscope.session import build_session
from stayscope.sources.exports import csv_lines, read_csv
from stayscope.sources.monitoring_log import LOG_KEY, MonitoringLog, read_metric_files
from stayscope.sources.tables import (
    overwrite_splits,
    overwrite_table,
    read_table,
    union_splits,
    stream_table,
)
from stayscope.sources.tracking import TrackingStore
from stayscope.streaming import customers, monitors, outcomes, runs, serving
from stayscope.streaming.runtime import thin_copies

Options = argparse.Namespace


def _get_split_locations(options: Options) -> dict[str, SplitLocations]:
    return {split: SplitLocations(*getattr(options, split)) for split in SPLITS}


def _get_model_families(options: Options) -> list[Family]:
    return [FAMILIES[name] for name in options.families]


def _load_experiment(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame, str]:
    """Return the experiment's runs, the model from its best run, and the experiment name."""
    store = TrackingStore(spark, options.tracking)
    best_model = store.saved_models(options.experiment, best_by=SELECTION_METRIC)
    return store.runs(options.experiment), best_model, options.experiment


def _read_input_stream(
    spark: SparkSession, options: Options, table_name: str
) -> DataFrame:
    stream = stream_table(spark, options.data_dir, table_name)
    return thin_copies(stream) if options.thin_copies else stream


def _etl(spark: SparkSession, options: Options) -> DataFrame:
    """Clean and encode the CSV exports of both splits."""
    export_format = "multiline" if options.multi_line else "csv"
    return union_splits(
        clean_exports(spark, _get_split_locations(options), export_format)
    )


def _features(spark: SparkSession, options: Options) -> DataFrame:
    """Write the one-hot and index-encoded tables for both splits, plus the gender codes."""
    df = union_splits(
        {split: spark.read.parquet(getattr(options, split)) for split in SPLITS}
    )
    encoded_paths, one_hot_paths = (
        {split: f"{options.output}/{layer}/{split}" for split in SPLITS}
        for layer in ("coded", "one_hot")
    )
    overwrite_splits(
        encode_by_index(df, f"{options.output}/gender_codes"), encoded_paths
    )
    return union_splits(
        write_feature_layer(df, one_hot_paths, f"{options.output}/quarantine")
    )


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV exports into the typed raw layer, and show what was quarantined."""
    lines = union_splits({options.split: csv_lines(spark, options.exports)})
    return ingest_exports(lines, options.output, options.quarantine).quarantined


def _profile(spark: SparkSession, options: Options) -> DataFrame:
    """Profile every column of a table."""
    if options.csv:
        df = read_csv(spark, options.table, multi_line=options.multi_line)
    else:
        df = spark.read.parquet(options.table)
    return explore(df, options.output).profile


def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Tune, evaluate, save and log the classifier families."""
    paths = options.monitoring, options.tracking
    args = *paths, options.experiment, options.job_name, _get_model_families(options)
    if options.one_hot:
        return train_from_features(spark, options.train, options.test, *args)
    return train_families(
        spark.read.parquet(options.train), spark.read.parquet(options.test), *args
    )


def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Re-evaluate an experiment's saved models and log the results."""
    return evaluate_saved_models(
        TrackingStore(spark, options.tracking).saved_models(options.experiment),
        spark.read.parquet(options.train),
        spark.read.parquet(options.test),
        options.monitoring,
        datetime.now(UTC),
    )


def _select(spark: SparkSession, options: Options) -> DataFrame:
    """Show the best run for one experiment or for every experiment."""
    history = TrackingStore(spark, options.tracking).runs(options.experiment)
    return select_best(history, options.experiment, options.metric)


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Score a customer table with the best model."""
    df = spark.read.parquet(options.customers)
    return score_table(
        df, *_load_experiment(spark, options), options.output, options.quarantine
    )


def _answer(spark: SparkSession, options: Options) -> DataFrame:
    """Score a table of JSON requests with the best model."""
    requests = spark.read.parquet(options.requests)
    return answer_requests(requests, *_load_experiment(spark, options), options.output)


def _explain(spark: SparkSession, options: Options) -> DataFrame:
    """Rank the attributes by their impact on the best model's predictions."""
    test = spark.read.parquet(options.test)
    return explain_experiment(
        *_load_experiment(spark, options), test, options.output, options.exact
    )


def _explain_coded(spark: SparkSession, options: Options) -> DataFrame:
    """Score and explain every row of an index-encoded table with the best model."""
    encoded = spark.read.parquet(options.coded)
    codes = spark.read.parquet(options.gender_codes)
    return explain_coded_table(
        encoded, codes, *_load_experiment(spark, options), options.output
    )


def _what_if(spark: SparkSession, options: Options) -> DataFrame:
    """Compute the best model's response curve for each input."""
    model = load_best_model(*_load_experiment(spark, options))
    curves = compute_response_curves(
        get_usable_rows(spark.read.parquet(options.test)), model
    )
    return overwrite_table(curves, options.output)


def _retrain(spark: SparkSession, options: Options) -> DataFrame:
    """Clean, train, promote and score in a single run."""
    scores = retrain(
        spark,
        _get_split_locations(options),
        options.monitoring,
        options.tracking,
        options.experiment,
        families=_get_model_families(options),
    )
    return overwrite_table(scores, options.output)


def _serve(spark: SparkSession, options: Options) -> DataFrame:
    """Score a stream of JSON requests."""
    model = load_best_model(*_load_experiment(spark, options))
    requests = _read_input_stream(spark, options, "scoring_requests")
    return serving.serve_requests(
        requests, model, options.output, options.interval
    ).finish()


def _watch(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job that keeps a table up to date."""
    job, streaming_tables, static_tables = _STREAMING_JOBS[options.job]
    inputs = [_read_input_stream(spark, options, name) for name in streaming_tables]
    inputs += [read_table(spark, options.data_dir, name) for name in static_tables]
    return job(*inputs, options.output, interval=options.interval).finish()


def _catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Update a stored table in incremental batches."""
    job, tables = _INCREMENTAL_JOBS[options.job]
    return job(
        *(read_table(spark, options.data_dir, name) for name in tables), options.output
    )


def _drift(spark: SparkSession, options: Options) -> DataFrame:
    """Measure the drift of served inputs from the training table, for all days or for one."""
    baseline = Baseline.fit(get_usable_rows(spark.read.parquet(options.train)))
    prediction_log = spark.read.parquet(options.log)
    return update_daily_drift(prediction_log, baseline, options.output, options.day)


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Compact single-row metric files into one table."""
    return compact_metric_files(read_metric_files(spark, options.files), options.output)


def _series(spark: SparkSession, options: Options) -> DataFrame:
    """Show each family's metrics by date from a monitoring log, newest first."""
    series = metric_series(MonitoringLog(spark, options.monitoring).read(), LOG_KEY)
    return series.orderBy(series.run_date.desc(), "model_name")


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    result = discover_queries()[options.name].run(spark, options.data_dir)
    return overwrite_table(result, options.output) if options.output else result


# Job name -> (job function, streaming input tables, static input tables).
_STREAMING_JOBS = {
    "customers": (customers.clean_customers, ["churn_train"], []),
    "quality": (monitors.track_quality, ["prediction_log"], []),
    "churn-rate-drift": (monitors.track_churn_rate_drift, ["prediction_log"], []),
    "feature-drift": (
        monitors.track_feature_drift,
        ["prediction_log"],
        ["churn_train"],
    ),
    "outcomes": (outcomes.match_outcomes, ["prediction_log", "churn_outcomes"], []),
    "best-runs": (runs.track_best_runs, ["experiment_runs"], []),
}
_INCREMENTAL_JOBS = {
    "scores": (upsert_scores_weekly, ["prediction_log"]),
    "labels": (update_labels, ["prediction_log", "churn_outcomes"]),
    "monitoring": (monitor_weekly, ["prediction_log", "churn_outcomes", "churn_train"]),
    "runs": (record_runs_monthly, ["experiment_runs"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayscope", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        command = handler.__name__.strip("_").replace("_", "-")
        cmd = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for name in required_options:
            cmd.add_argument(f"--{name}", required=True)
        return cmd

    etl = add_command(_etl)
    ingest = add_command(_ingest, "exports", "output", "quarantine")
    add_command(_features, "train", "test", "output")
    profile = add_command(_profile, "table", "output")
    train = add_command(_train, "train", "test", "monitoring", "tracking")
    evaluate = add_command(_evaluate, "train", "test", "monitoring", "tracking")
    select = add_command(_select, "tracking")
    score = add_command(_score, "customers", "tracking", "output", "quarantine")
    answer = add_command(_answer, "requests", "tracking", "output")
    explain = add_command(_explain, "test", "tracking", "output")
    explain_coded = add_command(
        _explain_coded, "coded", "gender-codes", "tracking", "output"
    )
    what_if = add_command(_what_if, "test", "tracking", "output")
    retrain_cmd = add_command(
        _retrain, "monitoring", "tracking", "experiment", "output"
    )
    serve = add_command(_serve, "data-dir", "tracking", "output")
    watch = add_command(_watch, "data-dir", "output")
    catch_up = add_command(_catch_up, "data-dir", "output")
    drift = add_command(_drift, "train", "log", "output")
    add_command(_compact, "files", "output")
    add_command(_series, "monitoring")
    query = add_command(_query, "data-dir")

    for cmd in (etl, retrain_cmd):
        for split in SPLITS:
            cmd.add_argument(
                f"--{split}", nargs=2, required=True, metavar=("EXPORTS", "OUTPUT")
            )
    for cmd in (train, retrain_cmd):
        cmd.add_argument(
            "--families", nargs="+", choices=FAMILIES, default=list(FAMILIES)
        )
    for cmd in (train, evaluate, score, answer, explain, explain_coded, what_if, serve):
        cmd.add_argument("--experiment", default=DEFAULT_EXPERIMENT)
    for cmd in (serve, watch):
        cmd.add_argument(
            "--interval", help="such as '1 minute'; without it, stop when caught up"
        )
        cmd.add_argument(
            "--thin-copies", action="store_true", help="for floods of one repeated row"
        )
    for cmd in (etl, profile):
        cmd.add_argument(
            "--multi-line", action="store_true", help="quoted fields hold line breaks"
        )
    train.add_argument(
        "--one-hot", action="store_true", help="the tables hold the 15 features"
    )
    ingest.add_argument("--split", required=True, choices=SPLITS)
    profile.add_argument(
        "--csv", action="store_true", help="the table is CSV, not Parquet"
    )
    train.add_argument("--job-name", help="give the name of a stopped job to resume it")
    explain.add_argument(
        "--estimate",
        dest="exact",
        action="store_false",
        help="trade accuracy for speed",
    )
    select.add_argument("--experiment")
    select.add_argument("--metric", choices=METRICS, default="recall")
    watch.add_argument("job", choices=_STREAMING_JOBS)
    catch_up.add_argument("job", choices=_INCREMENTAL_JOBS)
    drift.add_argument("--day", type=date.fromisoformat, help="YYYY-MM-DD")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    options.run(spark, options).show(truncate=False)

"""Run history analysis: current and past best runs, leaderboards and run comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from stayscope.functions.values import finite_or_null, is_finite
from stayscope.operators.ordering import build_ordered_groups
from stayscope.schema import METRICS
from stayscope.session import checkpointed

# Serving selects by recall to minimise missed churners; tuning and leaderboards rank by F1.
SELECTION_METRIC = "recall"


def nullify_non_finite_metrics(runs: DataFrame) -> DataFrame:
    """Replace NaN and infinite metrics with null."""
    return runs.withColumns({name: finite_or_null(name) for name in METRICS})


def convert_params_to_map(runs: DataFrame) -> DataFrame:
    """Convert ``params`` from an array of entries to a map, unless it already is one."""
    if isinstance(runs.schema["params"].dataType, MapType):
        return runs
    return runs.withColumn("params", F.map_from_entries("params"))


def model_uri() -> Column:
    """Return the URI of a run's model, or null if the run has no model."""
    return F.expr("'runs:/' || run_id || '/' || model_name AS model_uri")


def run_sort_key(metric: str) -> Column:
    """Build a sort key that orders runs by ``metric`` descending.

    A missing metric sorts last. Ties are broken by latest start time, then lowest run id.
    """
    negated_metric = F.coalesce(-finite_or_null(metric), F.lit(float("inf")))
    return F.struct(negated_metric, F.expr("-unix_micros(started_at)"), "run_id")


def best_run_agg(metric: str, *columns: str) -> Column:
    """Build an aggregate that returns the given columns of the best run by ``metric``."""
    return F.min_by(F.struct(*columns), run_sort_key(metric))


def best_runs(runs: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """Return each experiment's best run, regardless of status, with its model URI and metrics."""
    metric_cols = ("accuracy", "recall", "f1_score")
    best_run = best_run_agg(metric, "run_id", "model_name", *metric_cols).alias("best")
    selected = (
        nullify_non_finite_metrics(runs)
        .groupBy("experiment")
        .agg(best_run)
        .select("experiment", "best.*")
    )
    return selected.select(
        "experiment", "run_id", "model_name", model_uri(), *metric_cols
    )


def compute_selection_gaps(runs: DataFrame) -> DataFrame:
    """Compute each experiment's F1 loss and recall gain from selecting by recall instead of F1."""
    columns = ("run_id", "model_name", "recall", "f1_score")
    return (
        runs.filter(is_finite("recall") & is_finite("f1_score"))
        .groupBy("experiment")
        .agg(
            F.count("*").alias("n_runs"),
            best_run_agg("recall", *columns).alias("served"),
            best_run_agg("f1_score", *columns).alias("leader"),
        )
        .selectExpr(
            "experiment",
            "n_runs",
            "served.run_id AS recall_run_id",
            "served.model_name AS recall_model",
            "leader.run_id AS f1_run_id",
            "leader.model_name AS f1_model",
            "served.run_id = leader.run_id AS same_run",
            "leader.f1_score - served.f1_score AS f1_lost",
            "served.recall - leader.recall AS recall_gained",
        )
    )


def build_leaderboards(runs: DataFrame) -> DataFrame:
    """Rank the runs of each training job by F1."""
    job_keys = ["experiment", "job_name"]
    valid_runs = nullify_non_finite_metrics(
        runs.filter(F.isnotnull("job_name") & is_finite("f1_score"))
    )
    run_metrics = valid_runs.select("run_id", *job_keys, "model_name", *METRICS)
    ordered = build_ordered_groups(
        run_metrics,
        job_keys,
        ["-f1_score", "model_name IS NULL", "model_name", "run_id"],
    )
    return (
        ordered.numbered()
        .greatest_before("f1_score", "best_f1")
        .rows()
        .selectExpr(
            "run_id",
            *job_keys,
            "int(position) AS place",
            "model_name",
            *METRICS,
            "int(group_size) AS n_models",
            "zeroifnull(best_f1 - f1_score) AS f1_behind",
        )
    )


def get_best_run_history(runs: DataFrame) -> DataFrame:
    """Return every run that was ever its experiment's best by recall, with its validity period."""
    candidates = (
        runs.filter(F.isnotnull("ended_at") & is_finite("recall"))
        .groupBy("experiment", "ended_at")
        .agg(
            best_run_agg(
                "recall", "run_id", "model_name", "recall", "started_at"
            ).alias("best")
        )
        .selectExpr(
            "experiment", "best.*", "ended_at", "-unix_micros(ended_at) AS earliness"
        )
    )
    # A run was the best if it ended before all higher-ranked runs, until the first of them ended.
    by_recall = build_ordered_groups(
        candidates, ["experiment"], ["-recall", "-unix_micros(started_at)", "run_id"]
    )
    periods = checkpointed(
        by_recall.greatest_before("earliness", "first_better")
        .rows()
        .filter("first_better IS NULL OR earliness > first_better")
        .selectExpr(
            *("run_id", "experiment", "model_name", "recall"),
            "ended_at AS valid_from",
            "timestamp_micros(-first_better) AS valid_to",
        )
    )
    previous_best = periods.selectExpr(
        "experiment", "valid_to AS valid_from", "recall AS replaced"
    )
    return periods.join(previous_best, ["experiment", "valid_from"], "left").selectExpr(
        *periods.columns, "recall - replaced AS recall_gain"
    )


def summarize_hyperparameters(runs: DataFrame) -> DataFrame:
    """Aggregate selection frequency and run metrics per model family and hyperparameter value."""
    model_runs = convert_params_to_map(
        nullify_non_finite_metrics(runs.dropna(subset=["model_name"]))
    )
    run_params = model_runs.select("*", F.explode("params").alias("param", "setting"))
    setting_stats = run_params.groupBy("model_name", "param", "setting").agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("experiment").alias("n_experiments"),
        F.avg("f1_score").alias("mean_f1"),
        F.max("f1_score").alias("max_f1"),
        F.avg("recall").alias("mean_recall"),
    )
    param_totals = run_params.groupBy("model_name", "param").agg(
        F.count("*").alias("n_with_param")
    )
    return setting_stats.join(param_totals, ["model_name", "param"]).selectExpr(
        *("model_name", "param", "setting", "n_runs", "n_experiments"),
        "n_runs / n_with_param AS share",
        *("mean_f1", "max_f1", "mean_recall"),
    )

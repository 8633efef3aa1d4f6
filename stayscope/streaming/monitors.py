"""Quality and drift monitoring for deployed models, based on the prediction log stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.metrics import (
    confusion_matrix_counts,
    churn_ratios,
    has_valid_probability,
    quality_metrics,
)
from stayscope.functions.times import utc_week
from stayscope.functions.values import has_label, is_complete
from stayscope.operators.monitoring import DRIFT_THRESHOLD
from stayscope.operators.predictions import SCORE_COLUMNS
from stayscope.plans.monitoring import load_or_create_baseline
from stayscope.schema import CONFUSION_COLUMNS, LABEL
from stayscope.sources.incremental import BatchTable, keep_latest_per_key
from stayscope.streaming.runtime import (
    StreamJob,
    start_append_stream,
    make_batch_sink,
    start,
)


def _get_labelled_stream(log: DataFrame, *columns: str) -> DataFrame:
    labelled_df = log.filter(has_valid_probability() & has_label())
    return labelled_df.select(*SCORE_COLUMNS, LABEL, *columns)


def _compute_windowed_confusion_counts(
    df: DataFrame, width: str, slide: str
) -> DataFrame:
    window = F.window("scored_at", width, slide)
    counts_df = df.groupBy("model_name", window).agg(*confusion_matrix_counts())
    return counts_df.select(
        "model_name", F.col("window.start").alias("window_start"), *CONFUSION_COLUMNS
    )


def _start_upsert_stream(
    metrics_df: DataFrame, key: list[str], folder: str, name: str, interval: str | None
) -> StreamJob:
    """Materialize a streaming aggregation by upserting the rows that each micro-batch updates."""
    schema = metrics_df.schema.toNullable().toDDL()
    table = BatchTable(
        metrics_df.sparkSession, f"{folder}/{name}", schema, keep_latest_per_key(*key)
    )
    query = start(
        metrics_df, make_batch_sink(table), "update", f"{folder}/checkpoint", interval
    )
    return StreamJob([query], table.read)


def track_quality(
    log: DataFrame, folder: str, width: str = "6 hours", interval: str | None = None
) -> StreamJob:
    """Track confusion matrix counts, metrics and churn rates per model and ``scored_at`` window.

    There is no watermark, so late rows always update their window.
    """
    predictions_df = _get_labelled_stream(log).dropDuplicates(["prediction_id"])
    counts_df = _compute_windowed_confusion_counts(predictions_df, width, slide=width)
    metrics_df = counts_df.select("*", *quality_metrics(), *churn_ratios())
    return _start_upsert_stream(
        metrics_df, ["model_name", "window_start"], folder, "metrics", interval
    )


def track_churn_rate_drift(
    log: DataFrame,
    folder: str,
    threshold: float = DRIFT_THRESHOLD,
    allowed_delay: timedelta = timedelta(hours=48),
    interval: str | None = None,
) -> StreamJob:
    """Flag 7-day sliding windows where a model's predicted churn rate drifts from the actual rate.

    Rows logged more than ``allowed_delay`` after they were scored go to the side table
    ``too_late``. Lateness depends only on the row's timestamps and there is no watermark, so the
    result is independent of arrival order and batch boundaries.
    """
    is_late = F.col("logged_at") > F.timestamp_micros(
        F.unix_micros("scored_at") + allowed_delay // timedelta(microseconds=1)
    )

    def filter_and_deduplicate(condition: Column) -> DataFrame:
        return (
            _get_labelled_stream(log, "logged_at")
            .filter(condition)
            .dropDuplicates(["prediction_id"])
        )

    metrics_df = _compute_windowed_confusion_counts(
        filter_and_deduplicate(~is_late), "7 days", "1 day"
    ).select(
        "model_name",
        "window_start",
        F.expr("tp + fp + tn + fn AS n_rows"),
        *churn_ratios(),
        # Use decimal arithmetic so rounding cannot flag a difference equal to the threshold.
        F.expr(f"abs(fp - fn) > {threshold}BD * (tp + fp + tn + fn) AS drifted"),
    )
    drift_job = _start_upsert_stream(
        metrics_df, ["model_name", "window_start"], folder, "drift", interval
    )
    late_job = start_append_stream(
        filter_and_deduplicate(is_late), folder, "too_late", interval
    )
    return StreamJob([*drift_job.queries, *late_job.queries], drift_job.read)


def track_feature_drift(
    log: DataFrame, train: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Track each attribute's population stability index per model and week against training data.

    The baseline is saved on the first run and reused on restart, as the state depends on its bins.
    """
    baseline = load_or_create_baseline(train, folder)
    week_start = utc_week("scored_at").alias("week_start")
    binned_df = log.filter(is_complete()).select(
        "prediction_id", "model_name", week_start, baseline.bin_code()
    )
    group_keys = ["model_name", "week_start"]
    metrics_df = baseline.stability(
        binned_df.dropDuplicates(["prediction_id"]), group_keys
    )
    return _start_upsert_stream(
        metrics_df, [*group_keys, "attribute_name"], folder, "drift", interval
    )

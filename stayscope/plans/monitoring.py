"""Jobs that maintain the monitoring dashboard tables."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.metrics import (
    confusion_matrix_counts,
    has_valid_probability,
    quality_metrics,
)
from stayscope.functions.times import parse_metric_file_timestamp, utc_day, utc_week
from stayscope.functions.values import is_complete
from stayscope.operators.cleaning import get_usable_rows
from stayscope.operators.drift import Baseline
from stayscope.operators.monitoring import tidy_records
from stayscope.operators.predictions import deduplicate_predictions
from stayscope.plans.upkeep import LabelStore, batches_by
from stayscope.schema import ATTRIBUTES
from stayscope.session import checkpointed
from stayscope.sources import files
from stayscope.sources.incremental import BatchTable, keep_latest_per_key
from stayscope.sources.partitioned import PartitionedTable
from stayscope.sources.tables import (
    CONFUSION_SCHEMA,
    METRIC_SCHEMA,
    MONITORING_SCHEMA,
    overwrite_partitions,
)

COMPACTED_SCHEMA = f"file_name string, written_at timestamp, {MONITORING_SCHEMA}"
DAILY_RECORD_SCHEMA = f"""model_name string, score_day date, n_scored bigint, n_labelled bigint,
    {CONFUSION_SCHEMA}, {METRIC_SCHEMA}, actual_ratio double, predicted_ratio double, max_psi double"""
DAILY_DRIFT_SCHEMA = """model_name string, score_day date, attribute_name string,
    n_current bigint, psi double"""
_MODEL_DAY = ["model_name", "score_day"]


def compact_metric_files(metric_files: DataFrame, folder: str) -> DataFrame:
    """Compact single-row metric files into a date-partitioned table and return it.

    Late-arriving files are appended to their partition, which is rewritten once it has more
    than a few files.
    """
    spark = metric_files.sparkSession
    table = PartitionedTable(spark, folder, COMPACTED_SCHEMA, "run_date", ["file_name"])
    table.append_new(
        tidy_records(metric_files).withColumn(
            "written_at", parse_metric_file_timestamp("file_name")
        )
    )
    # Spark reads an empty-string partition value back as null.
    return table.read().fillna("", ["run_date"])


def load_or_create_baseline(train: DataFrame, folder: str) -> Baseline:
    """Load the job's drift baseline, fitting and saving it on the first run.

    The baseline must stay fixed because the job's stored results depend on its bins.
    """
    spark = train.sparkSession
    path = f"{folder}/baseline"
    if not files.is_write_complete(spark, path):
        Baseline.fit(get_usable_rows(train)).save(spark, path)
    return Baseline.load(spark, path)


@dataclass(frozen=True)
class ModelMonitor:
    """Maintains daily quality and input drift metrics for each deployed model in ``folder``."""

    spark: SparkSession
    folder: str
    baseline: Baseline

    @property
    def records(self) -> BatchTable:
        """The dashboard table, with one row per model and day."""
        merge_fn = keep_latest_per_key(*_MODEL_DAY)
        return BatchTable(
            self.spark, f"{self.folder}/records", DAILY_RECORD_SCHEMA, merge_fn
        )

    @property
    def drift(self) -> BatchTable:
        """The per-attribute population stability index (PSI) table used to derive ``max_psi``."""
        merge_fn = keep_latest_per_key(*_MODEL_DAY, "attribute_name")
        return BatchTable(
            self.spark, f"{self.folder}/drift", DAILY_DRIFT_SCHEMA, merge_fn
        )

    def apply(self, log: DataFrame, reports: DataFrame) -> None:
        """Update stored labels and metrics from one batch of predictions and outcome reports.

        Days that the batch may affect are recomputed from stored predictions, so late rows and
        corrections are handled exactly and replays are idempotent. Drift does not depend on
        labels, so it is recomputed only for days with predictions in the batch. Quality and
        drift are computed in a single pass over the stored rows.
        """
        extra_columns = ("model_name string", "probability double", "bin_code bigint")
        store = LabelStore(self.spark, self.folder, extra_columns)
        bin_code = F.when(is_complete(), self.baseline.bin_code())
        log = log.filter(has_valid_probability())
        affected_weeks, scored_days = store.merge(
            log.withColumn("bin_code", bin_code), reports
        )
        predictions = store.read(affected_weeks).withColumn(
            "score_day", utc_day("scored_at")
        )

        include_in_drift = (
            predictions.score_day.isin(scored_days) & predictions.bin_code.isNotNull()
        )
        predictions = predictions.withColumn("can_drift", include_in_drift)
        count_aggs = [
            F.count("*").alias("n_scored"),
            F.count("churn").alias("n_labelled"),
        ]
        daily_stats = checkpointed(
            self.baseline.stability(
                predictions,
                _MODEL_DAY,
                "can_drift",
                [*count_aggs, *confusion_matrix_counts()],
            )
        )
        if scored_days:
            self.drift.apply(daily_stats.filter("n_current > 0"))
        confusion_counts = daily_stats.filter(F.col("attribute_name") == ATTRIBUTES[0])
        quality = confusion_counts.select(
            "*",
            *quality_metrics(),
            F.expr("try_divide(tp + fn, n_labelled) AS actual_ratio"),
            F.expr("try_divide(tp + fp, n_labelled) AS predicted_ratio"),
        )
        max_psi = (
            self.drift.read().groupBy(*_MODEL_DAY).agg(F.max("psi").alias("max_psi"))
        )
        self.records.apply(quality.join(max_psi, _MODEL_DAY, "left"))


def monitor_weekly(
    log: DataFrame, reports: DataFrame, train: DataFrame, folder: str
) -> DataFrame:
    """Process a backlog in weekly batches by arrival time and return the daily records."""
    monitor = ModelMonitor(
        log.sparkSession, folder, load_or_create_baseline(train, folder)
    )
    with (
        batches_by(log, "logged_at", utc_week) as log_batches,
        batches_by(reports, "received_at", utc_week) as report_batches,
    ):
        for week in sorted({*log_batches, *report_batches}):
            monitor.apply(
                log_batches.get(week, log.limit(0)),
                report_batches.get(week, reports.limit(0)),
            )
    return monitor.records.read()


def update_daily_drift(
    log: DataFrame, baseline: Baseline, folder: str, day: date | None = None
) -> DataFrame:
    """Compute daily input drift against the baseline and return the stored drift table.

    If ``day`` is given, only that day is read from the log and only its partition is overwritten.
    """
    if day:
        day_start = datetime.combine(day, time(), UTC)
        scored_at = F.col("scored_at")
        log = log.filter(
            (scored_at >= day_start) & (scored_at < day_start + timedelta(days=1))
        )
    score_day = utc_day("scored_at").alias("score_day")
    binned = deduplicate_predictions(
        log.filter(is_complete()), score_day, baseline.bin_code()
    )
    drift = baseline.stability(binned, ["score_day"])
    return overwrite_partitions(
        drift.hint("rebalance", "score_day"), folder, "score_day"
    )

"""Jobs that incrementally update the score, label and run history tables."""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.times import utc_day, utc_month, utc_week
from stayscope.operators.outcomes import (
    label_changes,
    get_logged_labels,
    get_affected_labels,
    filter_valid_outcomes,
)
from stayscope.operators.predictions import (
    SCORE_COLUMNS,
    customer_scores,
    merge_customer_scores,
    get_scored_predictions,
)
from stayscope.session import checkpointed
from stayscope.sources import files, history
from stayscope.sources.incremental import BatchTable
from stayscope.sources.partitioned import PartitionedTable
from stayscope.sources.tables import overwrite_partitions
from stayscope.sources.tracking import TrackingStore

SCORE_SCHEMA = """customerid bigint, prediction_id bigint, model_name string, scored_at timestamp,
    probability double, verdict string, n_predictions bigint, first_scored_at timestamp"""
LABEL_SCHEMA = """prediction_id bigint, customerid bigint, scored_at timestamp, churn int,
    outcome_id bigint, label_source string, observed_at timestamp"""


def _collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a period or batch id column."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@contextmanager
def batches_by(
    rows: DataFrame, time: str, period_of: Callable[[str], Column]
) -> Iterator[dict[date, DataFrame]]:
    """Split a backlog into one batch per calendar period, oldest first.

    While the context is open, the data is staged in one partition per period so that no batch
    scans the full backlog.
    """
    with_period = rows.withColumn("period", period_of(time)).hint("rebalance", "period")
    with files.scratch_folder(rows.sparkSession, "backlog") as folder:
        staged = overwrite_partitions(with_period, folder, "period")
        yield {
            period_start: staged.filter(F.col("period") == period_start).drop("period")
            for period_start in _collect_distinct_values(staged, "period")
        }


def customer_score_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table holding each customer's current score."""
    return BatchTable(spark, f"{folder}/scores", SCORE_SCHEMA, merge_customer_scores)


def upsert_scores(log: DataFrame, folder: str) -> None:
    """Upsert customer scores. A late-arriving row never overwrites a newer score.

    Batches may overlap and arrive in any order. Each batch first records its prediction ids under
    its batch id; they count as processed only once the batch itself is committed.
    """
    table = customer_score_table(log.sparkSession, folder)
    schema = "prediction_id bigint, batch string"
    key_cols = ("prediction_id", "batch")
    dedup_table = history.weekly_table(
        table.spark, f"{folder}/counted", schema, *key_cols
    )
    log = history.with_week(log.dropna(subset=["customerid"]), "logged_at")
    dedup_table.restore()
    recorded_ids = dedup_table.read(_collect_distinct_values(log, "week"))
    committed_ids = recorded_ids.filter(
        F.col("batch").isin(
            table.applied(_collect_distinct_values(recorded_ids, "batch"))
        )
    )
    incoming = get_scored_predictions(log, "customerid", "scored_at", "week")
    new_predictions = checkpointed(
        incoming.join(committed_ids, "prediction_id", "left_anti")
    )
    if not new_predictions.isEmpty():
        batch_id = uuid.uuid4().hex
        dedup_table.append_new(new_predictions.withColumn("batch", F.lit(batch_id)))
        table.apply(customer_scores(new_predictions), batch_id)


def upsert_scores_weekly(log: DataFrame, folder: str) -> DataFrame:
    """Upsert a backlog in weekly batches by ``logged_at`` and return the score table."""
    backlog = log.select("customerid", "logged_at", *SCORE_COLUMNS)
    with batches_by(backlog, "logged_at", utc_week) as weekly_batches:
        for batch in weekly_batches.values():
            upsert_scores(batch, folder)
    return customer_score_table(log.sparkSession, folder).read()


@dataclass(frozen=True)
class LabelStore:
    """Stores each prediction with its label and label source, plus all valid outcome reports.

    ``carried`` lists extra log columns to store, as DDL strings such as 'model_name string'.
    """

    spark: SparkSession
    folder: str
    carried: tuple[str, ...] = ()

    @property
    def logged(self) -> PartitionedTable:
        """Predictions that were logged with a label. Reports never update them."""
        return self._table("logged")

    @property
    def labels(self) -> PartitionedTable:
        """Predictions that were logged without a label.

        Their weekly partitions are rewritten as reports backfill or correct labels.
        """
        return self._table("labels")

    def read(self, weeks: Collection[date] | None = None) -> DataFrame:
        """Read predictions for the given ``scored_at`` weeks, or for all weeks by default."""
        return self.labels.read(weeks).unionByName(self.logged.read(weeks))

    def merge(self, log: DataFrame, reports: DataFrame) -> tuple[set[date], list[date]]:
        """Merge a batch of predictions and outcome reports into the store.

        Reports are persisted, so one that arrives before its prediction still labels it. Only new
        predictions and stored ones that the batch's reports may affect are matched.

        Returns the weeks that may have changed and the batch's scored days. Replaying a batch
        returns the weeks it changed before, so an interrupted caller can recover.
        """
        report_table = history.report_table(self.spark, self.folder)
        reports = history.with_week(filter_valid_outcomes(reports), "observed_at")
        observed_weeks = report_table.append_new(reports.distinct())

        self.logged.restore()
        self.labels.restore()
        log = history.with_week(log, "scored_at")
        scored_days = _collect_distinct_values(
            log.withColumn("day", utc_day("scored_at")), "day"
        )
        scored_weeks = history.get_week_starts(scored_days)
        incoming = get_logged_labels(
            log, "week", *(column_ddl.split()[0] for column_ddl in self.carried)
        )
        new_predictions = incoming.join(
            self.read(scored_weeks), "prediction_id", "left_anti"
        )
        existing_labels = self.labels.read(history.get_lookback_weeks(observed_weeks))
        affected_labels = get_affected_labels(existing_labels, reports).withColumn(
            "is_new", F.lit(False)
        )
        pending = new_predictions.withColumn("is_new", F.lit(True)).unionByName(
            affected_labels
        )
        weeks_observation = Observation()
        pending = checkpointed(
            pending.observe(weeks_observation, F.collect_set("week").alias("weeks"))
        )
        self.logged.append(pending.filter("label_source = 'log'"))

        # Stored predictions were already matched against earlier reports, so only new ones need
        # the full lookahead window.
        candidate_reports = report_table.read(
            history.get_lookahead_weeks(scored_weeks).union(observed_weeks)
        )
        changes = checkpointed(label_changes(pending, candidate_reports))
        new_predictions = pending.filter("is_new AND label_source != 'log'")
        self.labels.upsert(
            changes.unionByName(
                new_predictions.join(changes, "prediction_id", "left_anti")
            )
        )
        return scored_weeks.union(weeks_observation.get["weeks"]), scored_days

    def _table(self, name: str) -> PartitionedTable:
        schema = ", ".join([LABEL_SCHEMA, *self.carried])
        return history.weekly_table(
            self.spark, f"{self.folder}/{name}", schema, "prediction_id"
        )


def update_labels(log: DataFrame, reports: DataFrame, folder: str) -> DataFrame:
    """Add new predictions, backfill and correct labels from reports, and return the label table."""
    store = LabelStore(log.sparkSession, folder)
    store.merge(log, reports)
    return store.read().drop("week")


def record_runs_monthly(runs: DataFrame, tracking_folder: str) -> DataFrame:
    """Append ended runs in monthly batches and return the stored run history."""
    store = TrackingStore(runs.sparkSession, tracking_folder)
    with batches_by(
        runs.dropna(subset=["ended_at"]), "ended_at", utc_month
    ) as monthly_batches:
        for batch in monthly_batches.values():
            store.record_runs(batch)
    return store.runs()

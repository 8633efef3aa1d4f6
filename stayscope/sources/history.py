"""Predictions and outcome reports partitioned by week, so a batch reads only the weeks it needs."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.times import utc_week
from stayscope.operators.outcomes import LABEL_HORIZON
from stayscope.sources.partitioned import PartitionedTable

REPORT_SCHEMA = "outcome_id bigint, customerid bigint, observed_at timestamp, churn int"
_WEEK = timedelta(weeks=1)
_HORIZON_WEEK_OFFSETS = range(math.ceil(LABEL_HORIZON / _WEEK) + 1)


def weekly_table(
    spark: SparkSession, path: str, schema: str, *key_cols: str
) -> PartitionedTable:
    """Return a table with ``schema`` plus the ``week`` partition column added by ``with_week``."""
    return PartitionedTable(spark, path, f"{schema}, week date", "week", key_cols)


def report_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return a job's table of valid outcome reports, partitioned by the week of ``observed_at``."""
    return weekly_table(spark, f"{folder}/reports", REPORT_SCHEMA, "outcome_id")


def with_week(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("week", utc_week(timestamp_col))


def get_week_starts(days: Iterable[date]) -> set[date]:
    return {day - timedelta(days=day.weekday()) for day in days}


def get_lookback_weeks(weeks: Iterable[date]) -> set[date]:
    """Return the prediction weeks within the label horizon of the given outcome weeks."""
    return {week - offset * _WEEK for week in weeks for offset in _HORIZON_WEEK_OFFSETS}


def get_lookahead_weeks(weeks: Iterable[date]) -> set[date]:
    """Return the outcome weeks within the label horizon of the given prediction weeks."""
    return {week + offset * _WEEK for week in weeks for offset in _HORIZON_WEEK_OFFSETS}

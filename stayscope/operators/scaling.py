"""Feature statistics and z-score standardisation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.values import feature_columns, feature_sql
from stayscope.operators.cleaning import get_split_keys
from stayscope.schema import FEATURES, LABEL
from stayscope.sources.tables import overwrite_table, create_local_dataframe

SCALER_SCHEMA = "feature string, center double, spread double"

# Squares of values up to this magnitude can be summed over any table without overflowing.
MAX_ABS_VALUE = 1e140


@dataclass(frozen=True)
class Moments:
    """Row count, feature means and population variances of a set of rows."""

    size: int
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def pooled(cls, groups: Iterable[Moments]) -> Moments:
        """Combine the moments of disjoint groups without rescanning their rows."""
        groups = [group for group in groups if group.size]
        if not groups:
            return cls(0, np.zeros(len(FEATURES)), np.zeros(len(FEATURES)))
        sizes = [group.size for group in groups]
        mean = np.average([group.mean for group in groups], axis=0, weights=sizes)
        mean_squared_deviations = [
            group.variance + (group.mean - mean) ** 2 for group in groups
        ]
        return cls(
            sum(sizes), mean, np.average(mean_squared_deviations, axis=0, weights=sizes)
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 where the variation is only rounding error."""
        stddev = np.sqrt(self.variance)
        return np.where(stddev > 1e-12 * np.abs(self.mean), stddev, 0.0)


def compute_feature_moments(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the feature moments of each group in a single pass.

    Results are collected to the driver, so use low-cardinality keys such as fold or class.
    """
    features = df.select(*group_cols, *feature_columns())
    group_stats = features.groupBy(*group_cols).agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in FEATURES)),
        F.array(*(F.var_pop(name) for name in FEATURES)),
    )
    moments_by_group = {
        tuple(key): Moments(size, np.array(mean), np.array(variance))
        for *key, size, mean, variance in sorted(group_stats.collect())
        if size
    }
    for moments in moments_by_group.values():
        for name, magnitude in zip(
            FEATURES, np.abs(moments.mean) + np.sqrt(moments.variance)
        ):
            if not magnitude < MAX_ABS_VALUE:
                raise OverflowError(f"{name} holds values too large to standardise")
    return moments_by_group


@dataclass(frozen=True)
class Scaler:
    """Standardises features as (value - center) / spread."""

    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments) -> Scaler:
        """Build a scaler from moments. Constant features get a spread of 1, so they scale to 0."""
        return cls(
            moments.mean, np.where(moments.deviation > 0, moments.deviation, 1.0)
        )

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        return cls.from_moments(Moments.pooled(compute_feature_moments(df).values()))

    def columns(self) -> list[Column]:
        """Return expressions that compute the standardised features from raw attributes."""
        return [
            F.expr(f"({feature_sql(name)} - {center}D) / {spread}D AS {name}")
            for name, center, spread in zip(FEATURES, self.center, self.spread)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*get_split_keys(df), "row_key", *self.columns(), LABEL)

    def save(self, spark: SparkSession, path: str) -> None:
        entries = zip(FEATURES, self.center.tolist(), self.spread.tolist())
        overwrite_table(create_local_dataframe(spark, entries, SCALER_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        rows = spark.read.schema(SCALER_SCHEMA).parquet(path).collect()
        entries = {feature: (center, spread) for feature, center, spread in rows}
        return cls(*np.array([entries[name] for name in FEATURES]).T)

"""A common format for fitted models of all families, and Spark columns for churn probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.values import encode_attributes
from stayscope.models.losses import sigmoid
from stayscope.models.trees import Tree, make_cached_comparer
from stayscope.operators.scaling import Scaler
from stayscope.schema import (
    ATTRIBUTES,
    FEATURES,
    INDICATORS,
    CATEGORY_LEVELS,
    NUMERIC_COLUMNS,
)
from stayscope.session import broadcast_with_package

# Index of the source attribute for each feature.
FEATURE_ATTRIBUTE = np.array(
    [
        ATTRIBUTES.index(INDICATORS[name][0] if name in INDICATORS else name)
        for name in FEATURES
    ]
)
_INDICATOR_CODES = [
    CATEGORY_LEVELS[category].index(level) for category, level in INDICATORS.values()
]

# Standardised values are clipped to this bound so that squares and sums stay finite.
_FARTHEST = 1e100

# Models are held in memory on the driver and every executor; this many nodes take about 400 MB.
MAX_NODES = 8_000_000


def check_broadcast_size(nodes: int) -> None:
    """Raise ``ValueError`` if there are too many tree nodes to collect or broadcast."""
    if nodes > MAX_NODES:
        raise ValueError(
            f"{nodes} tree nodes exceed the limit of {MAX_NODES}; lower max_depth"
        )


def _zero_weights() -> np.ndarray:
    return np.zeros(len(FEATURES))


@dataclass(frozen=True)
class ChurnModel:
    """A classifier bundled with its feature encoding and scaling, so callers pass raw attributes.

    With the ``mean`` link, the probability is the mean of the trees' leaf values. With
    ``logistic``, the log-odds are the intercept, plus weight * z + square_weight * z^2 for each
    standardised feature z, plus the sum of the trees' leaf values.
    """

    model_name: str
    link: Literal["logistic", "mean"]
    scaler: Scaler
    intercept: float = 0.0
    weight: np.ndarray = field(default_factory=_zero_weights)
    square_weight: np.ndarray = field(default_factory=_zero_weights)
    trees: Sequence[Tree] = ()
    run_id: str = ""

    @property
    def nodes(self) -> int:
        return sum(len(tree.feature) for tree in self.trees)

    def standardise(self, attributes: np.ndarray) -> np.ndarray:
        """Build the standardised feature matrix from attributes with index-encoded categories."""
        features = attributes.take(FEATURE_ATTRIBUTE, axis=1)
        features[:, len(NUMERIC_COLUMNS) :] = (
            features[:, len(NUMERIC_COLUMNS) :] == _INDICATOR_CODES
        )
        return np.clip(
            (features - self.scaler.center) / self.scaler.spread, -_FARTHEST, _FARTHEST
        )

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Return each standardised feature's contribution to the log-odds, excluding trees."""
        return (self.weight + self.square_weight * features) * features

    def predict(self, attributes: np.ndarray) -> np.ndarray:
        """Predict churn probabilities for one batch of rows within a task."""
        features = self.standardise(attributes)
        exceeds_threshold = make_cached_comparer(features)
        leaf_sum = sum(
            tree.leaf_values(features, exceeds_threshold) for tree in self.trees
        )
        if self.link == "mean":
            return leaf_sum / len(self.trees)
        return sigmoid(self.intercept + self.terms(features).sum(axis=1) + leaf_sum)


def attribute_vector() -> Column:
    """Pack the ten attributes into a struct of doubles, the input format for Python tasks."""
    return F.struct(*encode_attributes())


def _linear_probability_expr(model: ChurnModel) -> Column:
    """Build a native Spark SQL expression for the churn probability of a model without trees.

    The expression is kept short because the JVM does not JIT-compile very large generated methods.
    """
    center = model.scaler.center
    scale = model.scaler.spread
    margin_terms = [f"{model.intercept}D"]
    for idx, name in enumerate(NUMERIC_COLUMNS):
        centered = f"({name} - {center[idx]}D)"
        slope = f"{model.weight[idx] / scale[idx]}D"
        if model.square_weight[idx]:
            slope += f" + {model.square_weight[idx] / scale[idx] ** 2}D * {centered}"
        margin_terms.append(f"({slope}) * {centered}")
    for name, levels in CATEGORY_LEVELS.items():
        level_codes = np.outer(np.arange(len(levels)), np.ones(len(ATTRIBUTES)))
        terms = model.terms(model.standardise(level_codes))
        effects = terms[:, FEATURE_ATTRIBUTE == ATTRIBUTES.index(name)].sum(axis=1)
        cases = " ".join(
            f"WHEN '{level}' THEN {effect}D" for level, effect in zip(levels, effects)
        )
        margin_terms.append(f"CASE {name} {cases} END")
    return F.expr(f"1 / (1 + exp(-({' + '.join(margin_terms)})))")


def probability_array(spark: SparkSession, models: Sequence[ChurnModel]) -> Column:
    """Return an array column with each model's churn probability, using a single Arrow transfer.

    Rows must have no missing attributes. Trees with thousands of nodes are too large to compile
    into an expression, so batches are scored with NumPy. The models are broadcast so that
    executors receive them once rather than with every task.
    """
    check_broadcast_size(sum(model.nodes for model in models))
    broadcast_models = broadcast_with_package(spark, list(models))

    @F.pandas_udf("array<double>")
    def score(batch: pd.DataFrame) -> pd.Series:
        attributes = batch.to_numpy()
        scores = np.empty((len(batch), len(broadcast_models.value)))
        for idx, model in enumerate(broadcast_models.value):
            scores[:, idx] = model.predict(attributes)
        return pd.Series(list(scores))

    # Mark as nondeterministic, or the optimizer copies the UDF into filters and scores rows twice.
    return score.asNondeterministic()(attribute_vector())


def probability(spark: SparkSession, model: ChurnModel) -> Column:
    """Return the churn probability column for complete rows. Only tree models need a Python UDF."""
    return (
        probability_array(spark, [model])[0]
        if model.trees
        else _linear_probability_expr(model)
    )

"""Tests for scoring rows with fitted decision trees."""

from unittest import mock

import numpy as np

from stayscope.models.model import ChurnModel
from stayscope.models.trees import LEAF, Tree
from stayscope.operators.scaling import Scaler
from stayscope.schema import ATTRIBUTES, FEATURES


def staircase(steps: int) -> Tree:
    """Build a tree that predicts its integer-valued first feature, clipped to ``[0, steps]``."""
    node_ids = np.arange(2 * steps + 1)
    split_features = np.where((node_ids % 2 == 0) & (node_ids < 2 * steps), 0, LEAF)
    return Tree(
        split_features,
        node_ids / 2,
        node_ids[:, None] + [1, 2],
        0 * node_ids,
        node_ids // 2,
    )


def test_shared_splits_are_evaluated_once_across_tree_depths():
    depths = (0, 3, 7, 8, 12)
    scaler = Scaler(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
    model = ChurnModel(
        "RandomForest", "mean", scaler, trees=list(map(staircase, depths))
    )
    rows = np.outer(np.arange(15.0), np.ones(len(ATTRIBUTES)))
    with mock.patch.object(np, "packbits", wraps=np.packbits) as packbits_spy:
        predictions = model.predict(rows)
    assert list(predictions) == list(
        np.minimum.outer(np.arange(15), depths).mean(axis=1)
    )
    # One call for each of the seven split levels, plus one for the leaf placeholder split.
    assert packbits_spy.call_count == 8

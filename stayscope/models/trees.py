"""Decision trees stored as flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

LEAF = -1

# Number of top levels evaluated with packed bitmasks. Deeper levels are traversed per row.
PACKED_LEVELS = 7

COMPARISON_CACHE_SIZE = 4096

Comparer = Callable[[int, float], np.ndarray]


def make_cached_comparer(features: np.ndarray) -> Comparer:
    """Return a cached function that computes a packed row bitmask of ``feature > threshold``."""
    columns = np.ascontiguousarray(features.T)

    @lru_cache(COMPARISON_CACHE_SIZE)
    def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
        return np.packbits(columns[feature] > threshold)

    return exceeds_threshold


def find_leaf_positions(level_masks: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Return each row's leaf position in a complete tree with at most 8 levels of splits.

    Each level has one packed bitmask per node, with a bit set for each row that would go right.
    For a small number of nodes, combining bitmasks is much faster than per-row traversal.
    """
    position = np.zeros(num_rows, dtype=np.uint8)
    reached = np.full((1, (num_rows + 7) // 8), 255, dtype=np.uint8)
    right = None
    for goes_right in level_masks:
        if right is not None:
            reached = np.stack([reached ^ right, right], axis=1).reshape(
                goes_right.shape
            )
        right = reached & goes_right
        position += position
        position += np.unpackbits(np.bitwise_or.reduce(right), count=num_rows)
    return position


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 0. Rows go left if the standardised feature <= the threshold.

    Leaves are marked with the feature ``LEAF``. During tuning, split nodes also store the value
    they would have as leaves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def leaf_values(
        self, features: np.ndarray, comparer: Comparer | None = None
    ) -> np.ndarray:
        """Return the leaf value for each row of a feature matrix.

        Trees that score the same rows can share a ``comparer`` from ``make_cached_comparer``.
        """
        comparer, (levels, frontier) = (
            comparer or make_cached_comparer(features),
            self._crown,
        )
        level_masks = (
            np.array([comparer(*split) for split in level]) for level in levels
        )
        position = find_leaf_positions(level_masks, len(features))
        if (self.feature[frontier] == LEAF).all():
            return self.value[frontier].take(position)
        flat_features = features.ravel()
        node_ids = frontier.take(position)
        active_rows = np.flatnonzero(self.feature.take(node_ids) != LEAF)
        current = node_ids.take(active_rows)
        offsets = active_rows * features.shape[1]
        while len(active_rows):
            goes_right = flat_features.take(
                offsets + self.feature.take(current)
            ) > self.threshold.take(current)
            current = self.children.take(2 * current + goes_right).astype(
                np.intp, copy=False
            )
            is_split = self.feature.take(current) != LEAF
            if not is_split.all():
                node_ids[active_rows] = current
                active_rows = active_rows[is_split]
                current = current[is_split]
                offsets = offsets[is_split]
        return self.value.take(node_ids)

    @cached_property
    def _crown(self) -> tuple[list[list[tuple[int, float]]], np.ndarray]:
        """The splits of the top levels, padded to a complete tree, and the frontier nodes below."""
        levels, nodes = [], np.zeros(1, dtype=np.intp)
        while (
            len(levels) < PACKED_LEVELS
            and (is_split := self.feature[nodes] != LEAF).any()
        ):
            thresholds = np.where(is_split, self.threshold[nodes], np.inf)
            levels.append(list(zip(self.feature[nodes].tolist(), thresholds.tolist())))
            nodes = np.where(
                is_split[:, None], self.children[nodes], nodes[:, None]
            ).ravel()
        return levels, nodes

    def cut(self, max_depth: int) -> Tree:
        """Return the tree pruned to ``max_depth``, with nodes renumbered breadth-first."""
        levels = [np.zeros(1, dtype=np.intp)]
        for _ in range(max_depth):
            parents = levels[-1][self.feature[levels[-1]] != LEAF]
            levels.append(self.children[parents].ravel())
        node_ids = np.concatenate(levels)
        feature = self.feature[node_ids]
        feature[len(node_ids) - len(levels[-1]) :] = LEAF
        children = np.zeros((len(node_ids), 2), dtype=np.intp)
        children[feature != LEAF] = np.arange(1, len(node_ids)).reshape(-1, 2)
        return Tree(
            feature,
            self.threshold[node_ids],
            children,
            self.gain[node_ids],
            self.value[node_ids],
        )

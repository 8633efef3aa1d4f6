"""Cover trees over blocks of integer vectors, and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006) and is built top-down. The node-pair bound
follows Curtin and Ram (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stayscope.llm.texts import indices_within_groups

BASE = 1.3
CANDIDATE_BATCH_SIZE = 512
NO_SCORE = np.iinfo(np.int64).min + 1
# Relative tolerance added to bounds so that floating-point rounding never prunes a valid match.
_TOLERANCE = 1e-9


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return np.repeat(starts, stops - starts) + indices_within_groups(stops - starts)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _build_epsilon_net(
    points: np.ndarray, epsilon: float
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the point indices and radius of each cluster in a greedy epsilon-net.

    A cluster's first point is its centre. Members are within ``epsilon`` of their centre, and
    centres are more than ``epsilon`` apart.
    """
    unassigned = np.arange(len(points))
    while len(unassigned):
        distances = _l2_norms(points - points[0])
        is_covered = distances <= epsilon
        yield unassigned[is_covered], distances[is_covered].max()
        unassigned = unassigned[~is_covered]
        points = points[~is_covered]


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree, rooted at node 0.

    Node ``i`` covers ``vectors[starts[i]:stops[i]]``, all within ``radii[i]`` of the first vector,
    its centre. Its children are ``range(child_starts[i], child_starts[i + 1])``, and the first
    child shares its centre. A leaf has radius 0 and holds all duplicates of a vector.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_starts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        points = vectors.astype(float)
        order = np.arange(len(ids))
        nodes = [(0, len(ids), _l2_norms(points - points[0]).max())]
        child_starts = []
        for start, stop, radius in nodes:
            child_starts.append(len(nodes))
            if radius == 0:
                continue
            members = order[start:stop].copy()
            epsilon = BASE ** math.floor(math.log(radius, BASE) - _TOLERANCE)
            for cluster, cluster_radius in _build_epsilon_net(points[members], epsilon):
                order[start : start + len(cluster)] = members[cluster]
                nodes.append((start, start + len(cluster), cluster_radius))
                start += len(cluster)
        downcast = vectors[order].astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        node_arrays = map(np.array, zip(*nodes))
        return cls(
            ids[order], downcast, *node_arrays, np.array([*child_starts, len(nodes)])
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.child_starts[nodes], self.child_starts[nodes + 1])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return _concat_ranges(self.starts[nodes], self.stops[nodes])


class DualTreeSearch:
    """Find each query's top ``k`` data rows, ordered by descending score, then ascending id.

    Self-matches are excluded by default. ``evaluated`` counts the unpruned query-data pairs.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool = True
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.skip_own_id = skip_own_id
        # Unshared dimensions add zero to the inner product, and the radii stay valid without them.
        dim = min(queries.vectors.shape[1], data.vectors.shape[1])
        self.query_points = queries.vectors[:, :dim].astype(float)
        self.data_points = data.vectors[:, :dim].astype(float)
        self.query_norms, self.data_norms = _l2_norms(self.query_points), _l2_norms(
            self.data_points
        )
        fits_double = self.query_norms.max() * self.data_norms.max() < 2**52
        self.exact_type = float if fits_double else np.int64
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.matches = np.zeros_like(self.scores)
        self.evaluated = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of every match."""
        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = stack.pop()
            query_nodes = self._descend_queries(query_nodes, data_nodes)
            if not len(query_nodes):
                continue
            if self.data.radii[data_nodes[0]] == 0:
                self._compare(
                    query_nodes,
                    data_nodes[self._promising(query_nodes, data_nodes).any(axis=0)],
                )
                continue
            children = self.data.children(data_nodes)
            is_leaf = self.data.radii[children] == 0
            internal_nodes = children[~is_leaf]
            # Visit the child with the highest bound first to raise the pruning threshold early.
            order = np.argsort(self._bounds(query_nodes, internal_nodes).mean(axis=0))
            stack += [(query_nodes, child) for child in internal_nodes[order, None]]
            if is_leaf.any():
                stack.append((query_nodes, children[is_leaf]))
        rows, ranks = np.nonzero(self.scores > NO_SCORE)
        return (
            self.queries.ids[rows],
            self.matches[rows, ranks],
            self.scores[rows, ranks],
        )

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of query and data nodes."""
        query_centres = self.queries.starts[query_nodes]
        data_centres = self.data.starts[data_nodes]
        query_norms = self.query_norms[query_centres]
        data_norms = self.data_norms[data_centres]
        norm_bounds = np.outer(
            query_norms + self.queries.radii[query_nodes],
            data_norms + self.data.radii[data_nodes],
        )
        centre_scores = (
            self.query_points[query_centres] @ self.data_points[data_centres].T
        )
        return (
            centre_scores
            + norm_bounds * (1 + _TOLERANCE)
            - np.outer(query_norms, data_norms)
        )

    def _promising(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose bound is at least the query node's lowest k-th score."""
        sizes = self.queries.stops[query_nodes] - self.queries.starts[query_nodes]
        kth_scores = self.scores[self.queries.members(query_nodes), -1]
        thresholds = np.minimum.reduceat(kth_scores, np.cumsum(sizes) - sizes)
        return self._bounds(query_nodes, data_nodes) >= thresholds[:, None]

    def _descend_queries(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Prune and expand query nodes until none has a larger radius than the data nodes."""
        frontier = []
        while len(query_nodes):
            query_nodes = query_nodes[
                self._promising(query_nodes, data_nodes).any(axis=1)
            ]
            should_expand = (
                self.queries.radii[query_nodes] > self.data.radii[data_nodes[0]]
            )
            frontier.append(query_nodes[~should_expand])
            query_nodes = self.queries.children(query_nodes[should_expand])
        return np.concatenate(frontier)

    def _compare(self, query_nodes: np.ndarray, data_leaves: np.ndarray) -> None:
        query_rows = self.queries.members(query_nodes)
        data_rows = self.data.members(data_leaves)
        data_rows = data_rows[np.argsort(self.data.ids[data_rows])]
        self.evaluated += len(query_rows) * len(data_rows)
        queries = self.query_points[query_rows].astype(self.exact_type, copy=False)
        for start in range(0, len(data_rows), CANDIDATE_BATCH_SIZE):
            batch = data_rows[start : start + CANDIDATE_BATCH_SIZE]
            scores = (
                queries @ self.data_points[batch].astype(self.exact_type).T
            ).astype(np.int64)
            if self.skip_own_id:
                scores[self.queries.ids[query_rows, None] == self.data.ids[batch]] = (
                    NO_SCORE
                )
            can_improve = scores.max(axis=1) >= self.scores[query_rows, -1]
            self._admit(
                query_rows[can_improve], scores[can_improve], self.data.ids[batch]
            )

    def _admit(
        self, query_rows: np.ndarray, scores: np.ndarray, sorted_ids: np.ndarray
    ) -> None:
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        scores = np.hstack(
            [self.scores[query_rows], np.take_along_axis(scores, top_k, axis=1)]
        )
        matches = np.hstack([self.matches[query_rows], sorted_ids[top_k]])
        top_k = np.lexsort((matches, -scores))[:, : self.k]
        self.scores[query_rows] = np.take_along_axis(scores, top_k, axis=1)
        self.matches[query_rows] = np.take_along_axis(matches, top_k, axis=1)

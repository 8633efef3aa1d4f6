"""Distributed connected components using iterative task-local graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.frames import rebatch
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed, ship_package

EDGES_PER_TASK = 250_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each node pair's sets in place. ``roots`` maps a node to the lowest node in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_local_roots(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, per batch of ``size`` edges."""
    for edges in rebatch(batches, size):
        endpoints = np.append(edges["left"].to_numpy(), edges["right"].to_numpy())
        ranks = np.append(edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy())
        _, first_idx, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(first_idx))
        union_sets(roots, *local_ids.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its component's ``root``, given bigint edges ``left``, ``right``.

    In each iteration, tasks contract their local edges, and the roots that different tasks found
    for the same node form the next iteration's edges. The edge count never grows. Nodes are
    re-ranked every iteration with a hash that is injective on bigints, so even long chains converge
    quickly. A node has at most one root per task, so high-degree nodes do not cause skew.
    """
    ship_package(edges.sparkSession)
    edges = checkpointed(edges.select("left", "right"))
    root_mappings = []
    while num_edges := edges.count():
        seed = len(root_mappings)
        ranked = edges.selectExpr(
            "*",
            f"xxhash64({seed}, left) AS left_rank",
            f"xxhash64({seed}, right) AS right_rank",
        )
        local_roots = checkpointed(
            ranked.coalesce(math.ceil(num_edges / links_per_task))
            .mapInArrow(
                partial(_find_local_roots, links_per_task), "node bigint, root bigint"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"sort_array(collect_set((xxhash64({seed}, root), root))).root AS roots"
                )
            )
        )
        root_mappings.append(local_roots.selectExpr("node", "roots[0] AS root"))
        root_edges = local_roots.selectExpr(
            "roots[0] AS left", "explode(roots) AS right"
        )
        edges = root_edges.filter("left != right")

    labels = (
        root_mappings.pop()
        if root_mappings
        else edges.selectExpr("left AS node", "right AS root")
    )
    for mapping in reversed(root_mappings):
        final_roots = labels.selectExpr("node AS root", "root AS final")
        labels = join_lookup(mapping, final_roots, ["root"]).selectExpr(
            "node", "coalesce(final, root) AS root"
        )
    return labels

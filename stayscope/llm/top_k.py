"""Exact top-k maximum inner product search for any number of query and data vectors.

Both sides are hash-partitioned into blocks of bounded size, and each block is indexed once with a
cover tree. Tasks search every (query tree, data tree) pair with dual-tree pruning; Spark then merges
up to k hits per query and block. Neither side is broadcast or collected.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.cover_tree import CoverTree, DualTreeSearch
from stayscope.operators.ordering import top_n_per_group
from stayscope.session import ship_package

BLOCK_ROWS = 8192
# The inner product of two vectors with squared norms below this limit cannot overflow a bigint.
MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if ``x`` is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    return F.transform(vector, quantize_component)


def _build_tree(block: pa.Table) -> pa.Table:
    list_array = block["vector"].combine_chunks()
    dims = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(block), dims.max()), np.int64)
    vectors[np.arange(dims.max()) < dims[:, None]] = list_array.flatten().to_numpy()
    tree = CoverTree.build(block["vec_id"].to_numpy(), vectors)
    return pa.table({"block": block["block"][:1], "tree": [pickle.dumps(tree)]})


def _index(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return a DataFrame with one cover tree per block of valid vectors, and the block count."""
    n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid_df = (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {squared_norm} < {MAX_SQUARED_NORM}")
        .distinct()
        .withColumn("block", F.expr(f"int(pmod(xxhash64(vec_id, vector), {n_blocks}))"))
    )
    return (
        valid_df.groupBy("block").applyInArrow(_build_tree, "block int, tree binary"),
        n_blocks,
    )


def _search_tree_pairs(
    k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            query_tree, data_tree = (pickle.loads(tree.as_buffer()) for tree in pair)
            hits = DualTreeSearch(query_tree, data_tree, k, skip_own_id).run()
            yield pa.record_batch(list(hits), names=["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties are
    broken by the smaller id, and a query returns fewer rows if there are fewer than ``k``
    candidates. Input rows are deduplicated and shorter vectors are zero-padded. A row is excluded
    if its id, vector or any component is null, or if its norm is so large that a score could
    overflow a bigint.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(data.sparkSession)
    query_trees, n_query_blocks = _index(queries, block_rows)
    data_trees, n_data_blocks = _index(data, block_rows)
    cores = data.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_query_blocks * n_data_blocks, max(n_query_blocks, n_data_blocks, 4 * cores)
    )

    def replicate_trees(
        trees: DataFrame, side: str, other_side: str, n_copies: int
    ) -> DataFrame:
        return trees.selectExpr(
            f"block AS {side}_block",
            f"explode(sequence(0, {n_copies - 1})) AS {other_side}_block",
            f"tree AS {side}_tree",
        ).repartition(n_partitions, "query_block", "data_block")

    pairs = replicate_trees(query_trees, "query", "data", n_data_blocks).join(
        replicate_trees(data_trees, "data", "query", n_query_blocks).hint("merge"),
        ["query_block", "data_block"],
    )
    hits = pairs.select("query_tree", "data_tree").mapInArrow(
        partial(_search_tree_pairs, k, skip_own_id),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")

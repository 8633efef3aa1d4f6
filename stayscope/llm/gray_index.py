"""Hamming-distance search over 64-bit fingerprints using a hierarchical Gray-order index.

Neighbours in Gray order share most of their leading bits. Each internal node stores the bits common
to its subtree as a mask and a pattern, and each lower level fixes more bits. The distance between
two nodes is therefore a lower bound for their descendants, so node pairs that exceed the threshold
are pruned along with their subtrees (Tang et al., 2015).

To distribute the search, the bits are split into blocks. Similar fingerprints match on all but a
few blocks, so the index is built once per combination of matching blocks (the key) and sorted by
key first. Spark splits the sorted entries into pages of bounded size, regardless of key skew. Page
roots are compared in a join, and the lower levels are compared within tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.components import union_sets
from stayscope.llm.frames import rebatch
from stayscope.session import checkpointed, ship_package

BITS = 64
PAGE_SIZE = 65_536
FINGERPRINTS_PER_KEY = 256
MAX_KEY_BLOCKS = 4
PAIR_BATCH_SIZE = 2**16
_PAGE_SCHEMA = """key_mask bigint, first_key bigint, last_key bigint, pattern bigint, mask bigint,
    members binary"""


class Level(NamedTuple):
    """One tree level: a representative fingerprint and a mask of the common bits for each node."""

    patterns: np.ndarray
    masks: np.ndarray

    def above(self) -> "Level":
        left = np.arange(0, len(self.masks), 2)
        right = np.minimum(left + 1, len(self.masks) - 1)
        common_bits = ~(self.patterns[left] ^ self.patterns[right])
        return Level(
            self.patterns[left], self.masks[left] & self.masks[right] & common_bits
        )


def build_levels(fingerprints: np.ndarray, width: int) -> list[Level]:
    """Build tree levels bottom-up from sorted fingerprints, with capacity for ``width`` leaves."""
    levels = [Level(fingerprints, np.full(len(fingerprints), -1))]
    for _ in range((width - 1).bit_length()):
        levels.append(levels[-1].above())
    return levels


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, key_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs that share a key and are within ``max_distance``.

    Pass the same array as ``left`` and ``right`` to search within a single page.
    """
    width = max(len(left), len(right))
    levels = list(zip(build_levels(left, width), build_levels(right, width)))
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        level_a, level_b = levels[height]
        valid = (
            (a < len(level_a.masks))
            & (b < len(level_b.masks))
            & ((a <= b) | (left is not right))
        )
        a, b = a[valid], b[valid]
        diff_bits = (
            (level_a.patterns[a] ^ level_b.patterns[b])
            & level_a.masks[a]
            & level_b.masks[b]
        )
        distances = np.bitwise_count(diff_bits.view(np.uint64))
        is_candidate = (diff_bits & key_mask == 0) & (distances <= max_distance)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b
            continue
        for offset in range(0, len(a), PAIR_BATCH_SIZE):
            batch = slice(offset, offset + PAIR_BATCH_SIZE)
            children_a = np.add.outer([0, 0, 1, 1], 2 * a[batch]).ravel()
            children_b = np.add.outer([0, 1, 0, 1], 2 * b[batch]).ravel()
            stack.append((height - 1, children_a, children_b))


def build_key_masks(count: int, max_distance: int) -> list[int]:
    """Return masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get longer keys, and thus more masks, to keep the work per key roughly constant.
    """
    for n_key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + n_key_blocks
        if count <= FINGERPRINTS_PER_KEY * 2 ** (BITS * n_key_blocks / n_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(block_masks, n_key_blocks)]
    return np.unique(np.array(masks, np.uint64)).view(np.int64).tolist()


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the position of each ``fingerprint`` in reflected binary (Gray) code order."""
    ranked = fingerprints.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


def _split_into_pages(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in rebatch(batches, size):
        masks, starts = np.unique(entries["key_mask"].to_numpy(), return_index=True)
        members_by_mask = np.split(entries["fingerprint"].to_numpy(), starts[1:])
        for key_mask, members in zip(masks, members_by_mask):
            root = build_levels(members, len(members))[-1]
            page = {
                "key_mask": [key_mask],
                "first_key": members[:1] & key_mask,
                "last_key": members[-1:] & key_mask,
                "pattern": root.patterns,
                "mask": root.masks,
                "members": [members.tobytes()],
            }
            yield pa.record_batch(page)


def build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Build and checkpoint the index: one row per page, with its root node and sorted members."""
    count = fingerprints.count()
    masks = build_key_masks(count, max_distance)
    sort_cols = ["key_mask", "key", "rank"]
    entries = (
        with_gray_rank(fingerprints)
        .withColumn("key_mask", F.explode(F.lit(masks).cast("array<bigint>")))
        .withColumn("key", F.expr("fingerprint & key_mask"))
        .repartitionByRange(
            max(math.ceil(count * len(masks) / (4 * PAGE_SIZE)), 1), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select("key_mask", "fingerprint")
    )
    pages = entries.mapInArrow(partial(_split_into_pages, page_size), _PAGE_SCHEMA)
    return checkpointed(pages.withColumn("page", F.monotonically_increasing_id()))


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return page pairs that share a key and whose roots are within ``max_distance``.

    Entries are sorted by key, so a page can only share its first or last key with another page.
    """
    roots = pages.selectExpr(
        "key_mask",
        "explode(array_distinct(array(first_key, last_key))) AS key",
        "struct(page, pattern, mask) AS a",
    )
    return (
        roots.join(roots.withColumnRenamed("a", "b"), ["key_mask", "key"])
        .filter("a.page < b.page")
        .filter(
            f"bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr("a.page AS page", "b.page AS other_page")
    )


def _search_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page_pair in rebatch(batches, 1):
        key_mask, members, other_members = page_pair.to_pylist()[0].values()
        left = np.frombuffer(members, np.int64)
        right = np.frombuffer(other_members, np.int64) if other_members else left
        nodes = np.frombuffer(members + other_members, np.int64)
        roots = np.arange(len(nodes))
        for a, b in find_similar_pairs(left, right, key_mask, max_distance):
            union_sets(roots, a, b + len(nodes) - len(right))
        has_edge = nodes != nodes[roots]
        yield pa.record_batch(
            {"left": nodes[roots][has_edge], "right": nodes[has_edge]}
        )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (``left``, ``right``) edges that preserve the similarity graph's connected components.

    The bigint ``fingerprint`` column must be unique. Each task returns a spanning forest of the
    similar pairs it finds, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    ship_package(fingerprints.sparkSession)
    pages = build_pages(fingerprints.select("fingerprint"), max_distance, page_size)
    other_pages = pages.selectExpr("page AS other_page", "members AS others")
    cross_page_pairs = (
        _find_candidate_page_pairs(pages, max_distance)
        .join(pages.hint("merge"), "page")
        .join(other_pages.hint("merge"), "other_page")
        .select("key_mask", "members", "others")
    )
    page_pairs = pages.selectExpr("key_mask", "members", "X'' AS others").unionByName(
        cross_page_pairs
    )
    return page_pairs.mapInArrow(
        partial(_search_pages, max_distance), "left bigint, right bigint"
    )

"""Enumerate the full-length maximal repeats in an index, with all their occurrences.

An interval tree holds every occurrence of one window, but is truncated at segment boundaries. These
occurrences are therefore mapped to document positions as a group (``bundle``) and extended one
chunk (``piece``) at a time. Each bundle splits into one ``branch`` per distinct chunk, and the
longest common prefix (LCP) intervals of the sorted chunks give the repeats that end within them. A
branch becomes a bundle in the next pass as long as two of its occurrences differ in left context.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayscope.llm.frames import stage_to_parquet
from stayscope.llm.repeats import DOCUMENT_KEY, RepeatIndex, join_by_document
from stayscope.llm.suffix_array import (
    LEFT_DIVERSE,
    Suffix,
    common_prefix_length,
    interval_trees,
)

PIECE_BYTES = 1024
# Multiplier applied to the maximum read depth after each pass.
GROWTH_FACTOR = 8
ROWS_PER_BATCH = 10_000

_MEMBER_SCHEMA = pa.schema(
    {
        "branch": pa.binary(),
        "mark": pa.int64(),
        "length": pa.int64(),
        "n_occurrences": pa.int64(),
    }
)


def _get_suffix_positions(index: RepeatIndex) -> DataFrame:
    """Map each indexed suffix to document positions and the ``end`` of its longest known repeat."""
    bundle_id = "binary(concat_ws(' ', hex(suffixes[0].segment), suffixes[0].offset))"
    suffixes = index.trees.selectExpr(f"{bundle_id} AS bundle", "inline(suffixes)")
    if index.parts is not None:
        origin_suffixes = suffixes.join(index.parts, "segment").selectExpr(
            "bundle", "longest", "origin AS segment", "shift + offset AS offset"
        )
        suffixes = suffixes.unionByName(origin_suffixes)
    return (
        suffixes.join(index.occurrences, "segment")
        .selectExpr("*", "explode(sequence(0L, times - 1)) AS turn")
        .withColumn("start", F.expr("start + offset + turn * windows"))
        .selectExpr("bundle", *DOCUMENT_KEY, "start", "start + longest AS end")
    )


def _with_covered_length(positions: DataFrame) -> DataFrame:
    """Add ``room``, the number of contiguous bytes covered by repeats from each start position."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy(*DOCUMENT_KEY, "run")
    return (
        positions.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .withColumn("room", F.max("end").over(run_window) - F.col("start"))
    )


def _read_pieces(
    positions: DataFrame, texts: DataFrame, depth: int, max_depth: int
) -> DataFrame:
    """Read the chunk between byte offsets ``depth`` and ``max_depth`` from each position.

    Adds the chunk as ``piece``, the byte preceding the position as ``before``, and a ``branch`` id.
    """
    requests = positions.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list((bundle, start, room)) AS asked")
    )
    prev_byte = "int(conv(hex(substring(content, start, 1)), 16, 10))"
    chunks = (
        join_by_document(requests, texts.dropDuplicates(DOCUMENT_KEY))
        .selectExpr(*DOCUMENT_KEY, "content", "inline(asked)")
        .selectExpr(
            "* EXCEPT (content)",
            f"IF(start = 0, {LEFT_DIVERSE}, {prev_byte}) AS before",
            f"substring(content, start + {depth} + 1, least(room, {max_depth}) - {depth}) AS piece",
        )
        .withColumn(
            "branch",
            F.expr("unhex(sha2(concat(unhex(sha2(piece, 256)), bundle), 256))"),
        )
    )
    return stage_to_parquet(chunks, "repeat-pieces")


def _group_into_branches(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Group each bundle's identical chunks into branches, marking full-size ones ``is_open``."""
    branches = chunks.groupBy("bundle", "branch", "piece").agg(
        F.count("*").alias("copies"),
        F.expr(f"IF(min(before) = max(before), min(before), {LEFT_DIVERSE}) AS before"),
        F.min(F.xxhash64(*DOCUMENT_KEY, "start")).alias("mark"),
    )
    return stage_to_parquet(
        branches.withColumn("is_open", F.length("piece") == chunk_size),
        "repeat-branches",
    )


def _scan_bundle(branches: Iterable[dict], depth: int) -> Iterator[tuple]:
    """Yield one row per branch of each maximal repeat that ends within the sorted chunks.

    Chunks are streamed rather than retained in memory.
    """
    suffixes, terminal_counts, summaries = [], [], []
    for i, (row, next_row) in enumerate(pairwise(chain(branches, [None]))):
        lcp = (
            depth + common_prefix_length(row["piece"], next_row["piece"])
            if next_row
            else 0
        )
        suffixes.append(Suffix(i, 0, depth + len(row["piece"]), row["before"], lcp))
        # Count an open branch once: its copies form a repeat only when they diverge in a later pass.
        terminal_counts.append(1 if row["is_open"] else row["copies"])
        summaries.append((row["branch"], row["mark"], row["copies"]))
    for entries, repeats in interval_trees(suffixes, terminal_counts):
        for length, first, size in repeats:
            members = (
                summaries[entry.string] for entry in entries[first : first + size]
            )
            branch_ids, position_hashes, copies = zip(*members)
            group = min(position_hashes), length, sum(copies)
            yield from ((branch_id, *group) for branch_id in branch_ids)


def _scan_bundles(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bundles = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    )
    members = (
        member for _, branches in bundles for member in _scan_bundle(branches, depth)
    )
    while batch_rows := list(islice(members, ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_MEMBER_SCHEMA)


def _find_completed_repeats(
    chunks: DataFrame, branches: DataFrame, depth: int
) -> DataFrame:
    """Return the occurrences of the maximal repeats that end within the current chunks."""
    members = (
        branches.repartition("bundle")
        .sortWithinPartitions("bundle", "piece")
        .mapInArrow(partial(_scan_bundles, depth), from_arrow_schema(_MEMBER_SCHEMA))
    )
    return chunks.join(members, "branch").selectExpr(
        "xxhash64(mark, length) AS group_id",
        "length",
        "n_occurrences",
        "doc_id",
        "start",
    )


def _find_continuing_repeats(
    chunks: DataFrame, branches: DataFrame
) -> tuple[DataFrame, int]:
    """Return the start positions of longer maximal repeats and the next pass's bundle count."""
    extendable = branches.where(
        f"is_open AND copies > 1 AND before = {LEFT_DIVERSE}"
    ).select("branch")
    positions = chunks.join(extendable, "branch", "left_semi")
    return (
        positions.selectExpr("branch AS bundle", *DOCUMENT_KEY, "start", "room"),
        extendable.count(),
    )


def find_repeat_groups(index: RepeatIndex, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Return one row per occurrence of each maximal repeat.

    The columns are ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and the ``start`` byte
    offset. Groups are exactly the maximal repeats of at least the minimum length: substrings that
    cannot be extended on either side by the same byte in every occurrence. All occurrences are
    listed, so a run of n identical bytes produces about n * n / 2 rows. ``piece_bytes`` sets how
    much of each occurrence the first pass reads and does not affect the result.
    """
    if piece_bytes < 1:
        raise ValueError("piece_bytes must be at least 1")
    # Most bundles only mark the start of a segment. Zero-length chunks are enough to prune them.
    chunks = _read_pieces(
        _with_covered_length(_get_suffix_positions(index)), index.texts, 0, 0
    )
    positions, _ = _find_continuing_repeats(chunks, _group_into_branches(chunks, 0))
    results, depth, max_depth = [], 0, piece_bytes
    while True:
        chunks = _read_pieces(positions, index.texts, depth, max_depth)
        branches = _group_into_branches(chunks, max_depth - depth)
        results.append(_find_completed_repeats(chunks, branches, depth))
        positions, n_bundles = _find_continuing_repeats(chunks, branches)
        if not n_bundles:
            return reduce(DataFrame.unionByName, results)
        depth = max_depth
        max_depth = max_depth * GROWTH_FACTOR

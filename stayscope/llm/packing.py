"""Pack document pieces into training sequences and check the result against a lower bound.

Pieces are hashed into partitions of bounded size, each packed with best-fit decreasing. A partition
that meets its lower bound is certified optimal. Partially filled sequences from the remaining
partitions are repartitioned and packed again. Only lengths and keys are shuffled.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.bin_packing import (
    best_fit_decreasing,
    histogram_lower_bound,
    lower_bound,
)
from stayscope.llm.frames import stage_to_parquet, with_arrow_columns
from stayscope.llm.tokens import ID_TYPE, tokenize_into_pieces
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed, ship_package

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]


def _pack_partition(capacity: int, pieces: pa.Table) -> pa.Table:
    """Pack one partition, keeping the previous assignment if it uses fewer sequences."""
    pieces = pieces.sort_by([(name, "ascending") for name in _PIECE_KEY])
    lengths = pieces["length"].to_numpy()
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    bins, offsets = best_fit_decreasing(lengths, capacity)
    previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
    if previous_bins.max() < bins.max():
        bins = previous_bins
        offsets = pieces["offset"].to_numpy()
    is_full = np.bincount(bins, lengths) == capacity
    assignments = {
        "partition": pieces["partition"],
        "sequence_id": (pieces["partition"][0].as_py() << 32) + bins,
        "offset": offsets,
        "certified": is_full[bins] | (len(is_full) == lower_bound(lengths, capacity)),
    }
    return pa.table({**{name: pieces[name] for name in PIECE_COLUMNS}, **assignments})


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 32_768,
    max_repacks: int = 3,
) -> DataFrame:
    """Assign each ``tokenize_into_pieces`` row a ``sequence_id`` and a contiguous ``offset``.

    ``certified`` is true if the sequence is full or the ``partition`` that last packed it met its
    lower bound. Up to ``max_repacks`` rounds follow the initial packing; they never increase the
    sequence count, and stop once it no longer decreases. Duplicate rows are packed individually,
    ties in length are broken by the nullable ``doc_id``, and extra columns are dropped.
    """
    ship_package(pieces.sparkSession)
    # Start each piece in its own sequence so that even duplicates spread across all partitions.
    pending_df = checkpointed(
        pieces.selectExpr(
            *PIECE_COLUMNS,
            "0L AS partition",
            "monotonically_increasing_id() AS sequence_id",
            "0L AS offset",
            "false AS certified",
        )
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in pending_df.dtypes)
    certified_dfs, partitions_used = [], 0
    num_pending_pieces = num_pending_sequences = pending_df.count()
    for _ in range(1 + max_repacks):
        if not num_pending_pieces:
            break
        num_partitions = math.ceil(num_pending_pieces / partition_pieces)
        partition_id = partitions_used + F.pmod(
            F.xxhash64("sequence_id"), F.lit(num_partitions)
        )
        partitions_used += num_partitions
        packed_df = checkpointed(
            pending_df.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(lambda table: _pack_partition(capacity, table), schema)
        )
        certified_dfs.append(packed_df.filter("certified"))
        pending_df, num_sequences_before = (
            packed_df.filter("NOT certified"),
            num_pending_sequences,
        )
        num_sequences_after, num_pending_pieces, num_pending_sequences = (
            packed_df.selectExpr(
                "count_if(offset = 0)",
                "count_if(NOT certified)",
                "count_if(offset = 0 AND NOT certified)",
            ).first()
        )
        if num_sequences_after == num_sequences_before:
            break
    result_df = reduce(DataFrame.unionByName, [*certified_dfs, pending_df])
    return result_df.select(
        *PIECE_COLUMNS, "sequence_id", "offset", "partition", "certified"
    )


class Certificate(NamedTuple):
    """A packing's token and sequence counts, with a lower bound on the optimal sequence count."""

    tokens: int
    sequences: int
    lower_bound: int


def certify_packing(packed_df: DataFrame, capacity: int) -> Certificate:
    """Compute totals and a global lower bound for the complete output of ``pack_pieces``.

    Partitions can each meet their own bound and still miss the global one. The bound depends only
    on the length histogram, so at most ``capacity`` rows are collected. All three values are 0 for
    an empty DataFrame.
    """
    histogram_df = packed_df.groupBy("length").agg(
        F.count("*"), F.expr("count_if(offset = 0)")
    )
    sizes, counts, seq_starts = (
        np.array(sorted(histogram_df.collect()), np.int64).reshape(-1, 3).T
    )
    bound = histogram_lower_bound(sizes, counts, capacity)
    return Certificate(int(sizes @ counts), int(seq_starts.sum()), bound)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Build a packing plan for a corpus using ``tokenize_into_pieces`` and ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, eos_id), capacity
    )


def build_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Build packed sequences with columns ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``.

    A document's token IDs start at its offset. Sequences are not padded. Inputs are handled as in
    ``tokenize_into_pieces``. Token IDs are staged in shared storage while the lengths are packed.
    """
    pieces = stage_to_parquet(
        tokenize_into_pieces(docs, tokenizer_path, capacity, eos_id, with_ids=True),
        "tokens",
    )
    join_key = F.struct(*_PIECE_KEY).alias("key")
    packed_df = pack_pieces(pieces, capacity).select(
        join_key, "sequence_id", "offset", "doc_id"
    )
    sequences_df = (
        join_lookup(
            packed_df, pieces.select(join_key, "ids").dropDuplicates(["key"]), ["key"]
        )
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            )
        )
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )

    def deserialize_ids(buffers: pa.Array) -> list[list]:
        return [
            [
                np.frombuffer(ids, ID_TYPE).astype(np.int32)
                for ids in buffers.to_pylist()
            ]
        ]

    return with_arrow_columns(sequences_df, deserialize_ids, "ids array<int>", "ids")

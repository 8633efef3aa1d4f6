"""Exact substring deduplication: find and remove every long passage that occurs more than once.

A corpus-wide suffix array would not fit in a single task, so it is built in independent blocks:

1. Texts are split into overlapping segments so that identical windows of ``min_length`` bytes
   always fall in segments with the same key. Only keys are shuffled; singleton keys are dropped.
2. Identical segments are deduplicated into a single string with an occurrence count.
3. Hot keys with too many distinct segments, such as a common line in many different contexts, are
   split by resegmenting with longer keys, up to the length of a full window.
4. An enhanced suffix array is built per block of keys. Its interval tree gives the maximal repeats
   and all their occurrences. Bytes are compared directly, so key collisions are harmless.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayscope.llm import suffix_array
from stayscope.llm.frames import (
    byte_slices,
    columns_except,
    stage_to_parquet,
    utf8_bytes,
    with_arrow_columns,
)
from stayscope.llm.texts import Texts, indices_within_groups
from stayscope.llm.winnowing import (
    Segments,
    split_into_segments,
    collapse_repeated_segments,
)
from stayscope.operators.joins import join_lookup
from stayscope.session import checkpointed, ship_package

MIN_LENGTH = 200
BLOCK_SEGMENTS = 4096

# ``version`` distinguishes different texts that share a ``doc_id``.
DOCUMENT_KEY = ["doc_id", "version"]
_SEGMENT_SCHEMA = (
    "start bigint, windows bigint, anchor bigint, key bigint, times bigint"
)
_CONTENT_SCHEMA = "segment binary, content binary"
_SUFFIX_TYPE = pa.struct(
    {"segment": pa.binary(), "offset": pa.int32(), "longest": pa.int32()}
)
_REPEAT_TYPE = pa.struct(
    {"length": pa.int32(), "first": pa.int32(), "size": pa.int32()}
)
_TREE_SCHEMA = pa.schema(
    {"suffixes": pa.list_(_SUFFIX_TYPE), "repeats": pa.list_(_REPEAT_TYPE)}
)


def _gram_lengths(window: int) -> list[int]:
    """Return n-gram lengths: short ones give fewer segments, long ones more selective keys."""
    return sorted({math.ceil(window / 4), math.ceil(window * 0.9), window})


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in byte_slices(batch["content"], max_bytes):
            yield batch[row_slice]


def _segment_columns(
    batch: pa.RecordBatch, passthrough: list[str], segments: Segments
) -> dict:
    columns = segments._asdict()
    row_indices = columns.pop("owner")
    return {**{name: batch[name].take(row_indices) for name in passthrough}, **columns}


def _content_columns(segments: Segments, texts: Texts, window: int, gram: int) -> dict:
    contents = segments.contents(texts, window)
    salt = str(gram).encode()
    digests = [
        blake2b(content, digest_size=16, salt=salt).digest() for content in contents
    ]
    return {
        "segment": pa.array(digests, pa.binary()),
        "content": pa.array(contents, pa.binary()),
    }


def _emit_segment_keys(
    window: int, gram: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, 2**21):
        texts = Texts(batch["content"])
        segments = collapse_repeated_segments(
            split_into_segments(texts, window, gram), texts, window
        )
        yield pa.record_batch(_segment_columns(batch, DOCUMENT_KEY, segments))


def _emit_shared_segments(
    window: int, gram: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, 2**21):
        texts = Texts(batch["content"])
        singleton_starts = batch["lone_starts"]
        segments = collapse_repeated_segments(
            split_into_segments(texts, window, gram), texts, window
        )
        is_singleton = np.zeros(len(texts.data), bool)
        row_indices = pc.list_parent_indices(singleton_starts).to_numpy()
        is_singleton[
            texts.offsets[row_indices] + singleton_starts.flatten().to_numpy()
        ] = True
        segments = segments.subset(
            ~is_singleton[texts.offsets[segments.owner] + segments.start]
        )
        columns = _segment_columns(batch, DOCUMENT_KEY, segments)
        yield pa.record_batch(columns | _content_columns(segments, texts, window, gram))


def _resegment(window: int, gram: int, batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, 2**17):
        texts = Texts(batch["content"])
        segments = split_into_segments(texts, window, gram)
        columns = _segment_columns(batch, ["origin", "shift", "copies"], segments)
        yield pa.record_batch(columns | _content_columns(segments, texts, window, gram))


def _suffix_starts(block: pa.Table, window: int) -> Iterator[tuple[int, int]]:
    """Return the (row index, offset) pairs in a block at which a maximal repeat can start.

    Identical windows have the same key and the same distance to their anchor. If such a group has
    only one window, or all its windows are preceded by the same byte, it does not need sorting.
    """
    texts = Texts(block["content"].combine_chunks())
    n_windows = np.diff(texts.offsets) - window + 1
    row_indices = np.repeat(np.arange(len(texts)), n_windows)
    offsets = indices_within_groups(n_windows)
    key_ids = np.unique(block["key"].to_numpy(), return_inverse=True)[1]
    group_ids = (key_ids * window + block["anchor"].to_numpy())[row_indices] - offsets
    prev_bytes = texts.data[texts.offsets[row_indices] + offsets - 1]
    reference_bytes = np.zeros(group_ids.max() + 1, np.uint8)
    reference_bytes[group_ids] = prev_bytes
    mismatches = np.bincount(
        group_ids, (offsets == 0) | (prev_bytes != reference_bytes[group_ids])
    )
    copies = np.bincount(group_ids, block["copies"].to_numpy()[row_indices])
    is_candidate = ((mismatches > 0) & (copies > 1))[group_ids]
    return zip(row_indices[is_candidate].tolist(), offsets[is_candidate].tolist())


def _scan_block(window: int, block: pa.Table) -> pa.Table:
    contents, digests, copies = (
        block[name].to_pylist() for name in ("content", "segment", "copies")
    )
    suffixes = suffix_array.enhanced_suffix_array(
        contents, _suffix_starts(block, window), window
    )
    all_suffixes, all_repeats = [], []
    for entries, repeats in suffix_array.interval_trees(suffixes, copies):
        max_lengths = suffix_array.longest_repeat_lengths(len(entries), repeats)
        all_suffixes.append(
            [
                (digests[entry.string], entry.offset, length)
                for entry, length in zip(entries, max_lengths)
            ]
        )
        all_repeats.append(repeats)
    return pa.table({"suffixes": all_suffixes, "repeats": all_repeats}, _TREE_SCHEMA)


def join_by_document(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` on the document key, using null-safe equality for ``doc_id``."""
    lookup = lookup.withColumnsRenamed(
        {"doc_id": "found_id", "version": "found_version"}
    )
    join_condition = F.expr("doc_id <=> found_id AND version = found_version")
    return df.join(lookup, join_condition, "left").drop("found_id", "found_version")


def _find_shared_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return every segment occurrence whose key appears more than once, with its content."""
    schema = f"doc_id {texts.dtypes[0][1]}, version int, {_SEGMENT_SCHEMA}"
    # Finding singleton keys instead of shared ones avoids a join on potentially skewed keys.
    singletons = (
        texts.mapInArrow(partial(_emit_segment_keys, window, gram), schema)
        .groupBy("key")
        .agg(
            F.sum("times").alias("copies"),
            *(F.max(name).alias(name) for name in [*DOCUMENT_KEY, "start", "windows"]),
        )
        .where("copies = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list("start").alias("lone_starts"),
            F.sum("windows").alias("lone_windows"),
        )
    )
    return (
        join_by_document(texts, singletons)
        .where(f"zeroifnull(lone_windows) <= length(content) - {window}")
        .mapInArrow(
            partial(_emit_shared_segments, window, gram), f"{schema}, {_CONTENT_SCHEMA}"
        )
    )


def _deduplicate_segments(segments: DataFrame, count_column: str) -> DataFrame:
    grouped = segments.groupBy("key", "anchor", "segment", "content")
    return stage_to_parquet(
        grouped.agg(F.sum(count_column).alias("copies")), "distinct-segments"
    )


def _build_interval_trees(
    segments: DataFrame, n_segments: int, window: int, block_segments: int
) -> DataFrame:
    block_id = F.pmod(
        F.xxhash64("key"), F.lit(math.ceil(n_segments / block_segments) or 1)
    )
    blocks = segments.withColumn("block", block_id).groupBy("block")
    return blocks.applyInArrow(
        lambda table: _scan_block(window, table), from_arrow_schema(_TREE_SCHEMA)
    )


@dataclass(frozen=True)
class RepeatIndex:
    """An index of the repeated substrings in a corpus.

    ``trees`` has one row per interval tree, with its sorted suffixes and its repeats as ranges over
    them. ``parts`` maps each subsegment created by resegmenting to its offset in its ``origin``
    segment. ``occurrences`` maps the original segments, split or not, to positions in ``texts``.
    """

    trees: DataFrame
    parts: DataFrame | None
    occurrences: DataFrame
    texts: DataFrame

    def covered_ranges(self) -> DataFrame:
        """Return document byte ranges, possibly overlapping, that cover exactly the repeats."""

        def merge_ranges(ranges: DataFrame) -> DataFrame:
            # A segment is shorter than two windows, so all repeats within it overlap.
            return ranges.groupBy("segment").agg(
                F.expr("min(low) low"), F.expr("max(high) high")
            )

        suffixes = self.trees.selectExpr("inline(suffixes)").where("longest > 0")
        covered = merge_ranges(
            suffixes.selectExpr("segment", "offset AS low", "offset + longest AS high")
        )
        if self.parts is not None:
            covered = checkpointed(covered)
            origin_ranges = join_lookup(self.parts, covered, ["segment"]).selectExpr(
                "origin AS segment", "shift + low AS low", "shift + high AS high"
            )
            covered = merge_ranges(covered.unionByName(origin_ranges))
        return (
            join_lookup(self.occurrences, covered, ["segment"])
            .where("low IS NOT NULL")
            .selectExpr(
                *DOCUMENT_KEY,
                "start + low AS start",
                "start + high + (times - 1) * windows AS end",
            )
        )


def index_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_segments: int = BLOCK_SEGMENTS
) -> RepeatIndex:
    """Index the substrings of at least ``min_length`` UTF-8 bytes that occur more than once.

    Full texts are indexed, with null treated as empty. A repeat never spans documents, but its
    occurrences may overlap within one. Duplicate rows count as separate occurrences. Each suffix
    array holds about ``block_segments`` segments, which bounds memory without affecting the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    ship_package(docs.sparkSession)
    first_gram, *longer_grams = _gram_lengths(min_length)
    version = F.hash("text").alias("version")
    content = utf8_bytes("text").alias("content")
    texts = docs.select("doc_id", version, content)
    occurrences = stage_to_parquet(
        _find_shared_segments(texts, min_length, first_gram), "shared-segments"
    )
    distinct_segments = _deduplicate_segments(occurrences, "times")
    subsegments = distinct_segments.selectExpr("*", "segment AS origin", "0L AS shift")
    trees, parts = [], []
    for gram in [*longer_grams, None]:
        key_counts = distinct_segments.groupBy("key").count()
        hot_keys = checkpointed(key_counts.where(f"count > {block_segments}"))
        n_segments = distinct_segments.count()
        if gram is None or not hot_keys.count():
            trees.append(
                _build_interval_trees(
                    distinct_segments, n_segments, min_length, block_segments
                )
            )
            break
        unskewed_segments = join_lookup(distinct_segments, hot_keys, ["key"]).where(
            "count IS NULL"
        )
        trees.append(
            _build_interval_trees(
                unskewed_segments, n_segments, min_length, block_segments
            )
        )
        schema = f"origin binary, shift bigint, copies bigint, {_SEGMENT_SCHEMA}, {_CONTENT_SCHEMA}"
        subsegments = stage_to_parquet(
            join_lookup(subsegments, hot_keys, ["key"])
            .where("count IS NOT NULL")
            .mapInArrow(partial(_resegment, min_length, gram), schema)
            .withColumn("shift", F.expr("shift + start")),
            "segment-parts",
        )
        parts.append(subsegments.select("segment", "origin", "shift"))
        distinct_segments = _deduplicate_segments(subsegments, "copies")
    return RepeatIndex(
        trees=reduce(DataFrame.unionByName, trees),
        parts=reduce(DataFrame.unionByName, parts) if parts else None,
        occurrences=occurrences.select(
            "segment", *DOCUMENT_KEY, "start", "windows", "times"
        ),
        texts=texts,
    )


def _remove_spans(contents: pa.Array, starts: pa.Array, ends: pa.Array) -> list[list]:
    """Merge each text's sorted ranges and return the merged spans and the bytes outside them."""
    removed_spans, kept_bytes = [], []
    for content, *ranges in zip(
        contents.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        spans: list[tuple[int, int]] = []
        for start, end in zip(*ranges):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        bounds = [0, *(offset for span in spans for offset in span), len(content)]
        kept_bytes.append(
            b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        removed_spans.append(spans)
    return [removed_spans, kept_bytes]


def remove_repeats(docs: DataFrame, index: RepeatIndex) -> DataFrame:
    """Remove every occurrence of every repeat, including the first, from the indexed documents.

    Adds ``removed_spans`` (merged byte ranges) and ``kept_bytes`` (the remaining content),
    replacing existing columns with those names. Removal can split a multibyte character, so decode
    leniently. Null text yields empty ``kept_bytes``, and no rows are dropped.
    """
    ranges = (
        index.covered_ranges()
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    )
    passthrough = F.struct(
        *columns_except(docs, ["removed_spans", "kept_bytes"])
    ).alias("doc")
    deduplicated = with_arrow_columns(
        join_by_document(
            docs.select("doc_id", F.hash("text").alias("version"), passthrough), ranges
        ),
        _remove_spans,
        "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary",
        utf8_bytes("doc.text"),
        F.expr("coalesce(ranges.start, array())"),
        F.expr("coalesce(ranges.end, array())"),
    )
    return deduplicated.select("doc.*", "removed_spans", "kept_bytes")

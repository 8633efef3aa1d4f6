import zlib
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayscope.llm import queries
from stayscope.llm.bin_packing import best_fit_decreasing, lower_bound
from stayscope.llm.packing import build_sequences, certify_packing, pack_pieces
from stayscope.llm.texts import Texts
from stayscope.llm.tokens import Encoder, resolve_tokenizer_path
from stayscope.sources.tables import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, documents, prose

TEXT_FRAGMENTS = [
    *"aJΣİé\u030c\u0301\u00a0\x1c\x0b 7'.,\n#𝄞",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
    "<|",
]
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_text("utf-8"))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(order: tuple[int, ...]) -> int:
        bins = free = 0
        for length in order:
            bins, free = (
                (bins, free - length)
                if length <= free
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer_ids(encoder, texts):
    actual = encoder.encode(Texts(pa.array(texts, pa.string())))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6), st.sampled_from([12, 13]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )
    assert np.bincount(bins, lengths).max() <= capacity


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 5, 7]), 10)
    assert (list(bins), list(offsets)) == ([1, 1, 1, 0], [9, 5, 0, 0])


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 50, 1500).tolist()
    rows = [(7, 0, 0, length, length) for length in lengths]
    pieces = create_local_dataframe(spark, rows, PIECE_SCHEMA)
    single_pass, repacked = (
        pack_pieces(pieces, 100, 40, rounds).collect() for rounds in (0, 3)
    )
    assert Counter(tuple(row[:5]) for row in repacked) == Counter(rows)
    assert count_gapless_sequences(repacked, 100) < count_gapless_sequences(
        single_pass, 100
    )
    partitions = defaultdict(list)
    for row in single_pass:
        partitions[row.partition].append(row)
    assert max(map(len, partitions.values())) < 80
    for partition in partitions.values():
        bound = lower_bound(np.array([row.length for row in partition]), 100)
        assert all(row.certified for row in partition) == (
            count_gapless_sequences(partition, 100) == bound
        )


def test_packing_certificate_reports_partitioning_overhead(spark):
    pieces = create_local_dataframe(
        spark, [(n, 0, 0, 34, 0) for n in range(60)], PIECE_SCHEMA
    )
    baseline = pack_pieces(pieces, 100)
    partitioned = pack_pieces(pieces, 100, partition_pieces=3)
    assert certify_packing(baseline, 100) == (2040, 30, 30)
    assert certify_packing(baseline.limit(0), 100) == (0, 0, 0)
    n_sequences = count_gapless_sequences(partitioned.collect(), 100)
    assert n_sequences > 30 and certify_packing(partitioned, 100) == (
        2040,
        n_sequences,
        30,
    )


def test_packs_edge_case_rows(spark, corpus_dir, ids_of):
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 4096):
            piece_tokens = ids[start : start + 4096]
            expected[
                doc_id,
                start // 4096,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens),
            ] += 1
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert Counter(tuple(row[:5]) for row in rows) == expected
    assert (
        count_gapless_sequences(rows, 4096) < sum(row.length for row in rows) / 4096 + 2
    )


def test_sequences_preserve_document_token_ids(spark, ids_of):
    texts = [prose(i, 3 * i) for i in range(20)] + [None, prose(5, 15)]
    docs = documents(spark, texts, [*range(20), None, 5])
    actual = Counter()
    for row in build_sequences(
        docs, resolve_tokenizer_path(queries.TOKENIZER), capacity=256
    ).collect():
        assert len(row.ids) <= 256
        actual.update(zip(row.doc_ids, map(tuple, np.split(row.ids, row.offsets[1:]))))
    assert actual == Counter(
        (doc_id, tuple(ids_of(text))) for doc_id, text in docs.collect()
    )

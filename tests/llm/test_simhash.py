import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayscope.llm import queries
from stayscope.llm.components import connected_components
from stayscope.llm.gray_index import (
    build_key_masks,
    build_similarity_edges,
    with_gray_rank,
)
from stayscope.llm.simhash import drop_near_duplicates, cluster_fingerprints, simhash
from stayscope.sources.tables import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, documents, prose


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hash_counts = Counter(
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingle_starts)
    )


def brute_force_cluster_leaders(fingerprints: list[int]) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    leaders = np.arange(len(values))
    while (
        (new_leaders := np.where(adjacency, leaders, len(values)).min(axis=1))
        != leaders
    ).any():
        leaders = new_leaders
    return leaders.tolist()


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, bit_positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))


def to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


@given(st.lists(st.none() | st.text("aAbÉé  \n\t", max_size=40), max_size=5))
def test_simhash_matches_reference_implementation(texts):
    actual = simhash(pa.array(texts, pa.string()), 4)
    assert actual.tolist() == to_signed_int64(list(map(fingerprint_by_hand, texts)))


@given(
    st.sampled_from([1, 10**8, 10**10, 10**13]), st.sets(st.integers(0, 63), max_size=4)
)
def test_similar_fingerprints_share_blocking_key_at_any_corpus_size(
    corpus_size, flipped_bits
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in build_key_masks(corpus_size, 4)
    )


def test_adjacent_fingerprints_in_gray_order_differ_by_one_bit(spark):
    ranked = (
        with_gray_rank(spark.range(64).toDF("fingerprint")).orderBy("rank").collect()
    )
    assert {
        (a.fingerprint ^ b.fingerprint).bit_count() for a, b in zip(ranked, ranked[1:])
    } == {1}


@pytest.mark.parametrize("page_size", [37, 65_536])
def test_fingerprint_clusters_match_brute_force(spark, page_size):
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.randint(0, 6))
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[9], rng.randint(0, 9), range(40, 64))
        for _ in range(400)
    ]
    df = create_local_dataframe(
        spark,
        enumerate(to_signed_int64(fingerprints)),
        "member bigint, fingerprint bigint",
    )
    actual = cluster_fingerprints(df, 4, page_size).orderBy("member").collect()
    assert [row.leader for row in actual] == brute_force_cluster_leaders(fingerprints)


def test_dense_cluster_has_linear_edge_count(spark):
    edges_df = build_similarity_edges(spark.range(4096).toDF("fingerprint"), 4)
    assert 4095 <= edges_df.count() < 5 * 4096


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(200)]
        + [(-5, -5)]
    )
    random.Random(0).shuffle(edges)
    edges_df = create_local_dataframe(spark, edges, "left bigint, right bigint")
    components_df = (
        connected_components(edges_df, links_per_task=100)
        .groupBy("root")
        .agg(F.collect_list("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [[-5], list(range(301)), list(range(1000, 1201))]


def test_near_duplicates_handles_edge_case_rows(spark, corpus_dir):
    rows = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint_by_hand(row[1]) for row in rows]
    expected = [
        (row[0], f"{fingerprint:016x}", rows[leader][0])
        for row, fingerprint, leader in zip(
            rows, fingerprints, brute_force_cluster_leaders(fingerprints)
        )
    ]
    assert Counter(
        map(tuple, queries.near_duplicates(spark, corpus_dir).collect())
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 900) for seed in range(4))
    rows = [
        (4, text_a),
        (2, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
    ]
    rows += [(None, text_d), (8, ""), (7, None)]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids).withColumn("member", F.lit("mine"))
    expected = [
        (2, text_a + " more"),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (7, None),
    ]
    actual = drop_near_duplicates(docs_df).collect()
    assert Counter(map(tuple, actual)) == Counter((*row, "mine") for row in expected)

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayscope.llm import queries
from stayscope.llm.cover_tree import CoverTree, DualTreeSearch
from stayscope.llm.top_k import quantize, top_inner_products
from stayscope.sources.tables import create_local_dataframe
from tests.comparison import assert_same_table


def brute_force_top_k(query_rows: list, candidate_rows: list, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(hits)


def search(vectors: np.ndarray, query_stride: int, k: int) -> DualTreeSearch:
    ids = np.arange(len(vectors))
    return DualTreeSearch(
        CoverTree.build(ids[::query_stride], vectors[::query_stride]),
        CoverTree.build(ids, vectors),
        k,
    )


def assert_matches_brute_force(
    tree_search: DualTreeSearch, vectors: np.ndarray, query_stride: int
) -> None:
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(
            rows[::query_stride], rows, tree_search.k
        )
    ]
    assert sorted(zip(*tree_search.run())) == sorted(expected)


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(0, 5),
    st.sampled_from([1, 3, 128, 10**9]),
)
def test_dual_tree_search_matches_brute_force(seed, num_vectors, num_dims, max_abs):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (num_vectors, num_dims)
    )
    assert_matches_brute_force(search(vectors, 2, k=3), vectors, 2)


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 1000, (20, 16))
    vectors = (
        centres[rng.integers(20, size=1500)] + rng.normal(0, 10, (1500, 16))
    ).astype(int)
    tree_search = search(vectors, 25, k=5)
    assert_matches_brute_force(tree_search, vectors, 25)
    assert tree_search.evaluated < 0.2 * 60 * 1500


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(300), np.random.default_rng(0).integers(-9, 9, (300, 3))
    )
    points = tree.vectors.astype(float)
    for node in np.arange(len(tree.radii))[:, None]:
        distances = np.linalg.norm(
            points[tree.members(node)] - points[tree.starts[node]], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node[0]])
        if len(children := tree.children(node)):
            assert list(tree.members(children)) == list(tree.members(node))
            centres = points[tree.starts[children]]
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                centre_distances[np.triu_indices(len(centres), 1)].min()
                > tree.radii[children].max()
            )


def test_top_inner_products_handles_multiple_blocks_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(3)
    valid_rows = [
        (i, rng.integers(-2, 3, 4).tolist() if i % 3 else [2, 2, 2, 2])
        for i in range(150)
    ]
    valid_rows += [(150, []), (151, [9]), (152, [0, 0, 0, 1, 50])]
    invalid_rows = [(None, [9] * 4), (160, None), (161, [9, None]), (162, [2**62, 0])]
    df = create_local_dataframe(
        spark, valid_rows * 2 + invalid_rows, "vec_id bigint, vector array<bigint>"
    )
    df = df.withColumns({"score": F.lit("mine"), "block": F.lit("mine")})
    actual = top_inner_products(df, df, k=4, block_rows=64).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(valid_rows, valid_rows, 4)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [-0.001, 0.999, None, float("nan"), float("-inf")]
    df = create_local_dataframe(spark, [(values,)], "vector array<float>")
    assert df.select(quantize("vector")).first()[0] == [-1, 255, None, None, None]


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_table(queries.nearest_embeddings(spark, medium_dir), expected)

import math

import duckdb
import numpy as np
import pytest

from docketry.llm import queries, search
from docketry.llm.corpus import read_corpus
from docketry.llm.cover_tree import EXPANSION_BASE, CoverTree, DualTreeSearch
from docketry.llm.expected_sql import HIGHEST_INNER_PRODUCTS
from tests.llm.support import to_multiset, with_clashing_columns


def brute_force_knn(
    query_vectors: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors
            if i != query_id
        )
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return neighbours


def make_embeddings_df(spark, rows: list[tuple], element_type: str = "bigint"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (40, dim))
    return centres[rng.integers(0, 40, count)] + rng.integers(-8, 9, (count, dim))


def test_corpus_inner_products_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", read_corpus(spark, data_dir, "embeddings").toArrow()
        )
        expected = connection.sql(HIGHEST_INNER_PRODUCTS).fetchall()
    assert expected and to_multiset(
        queries.highest_inner_products(spark, data_dir)
    ) == to_multiset(expected)


def test_top_k_handles_ties_and_duplicates_across_blocks(spark):
    points = generate_clustered_vectors(1500, 4) // 20
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist()))
    actual_df = search.top_k(
        make_embeddings_df(spark, vectors[::5]),
        make_embeddings_df(spark, vectors),
        7,
        block_components=800,
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_knn(vectors[::5], vectors, 7)
    )


def test_cover_tree_invariants_hold():
    tree = CoverTree.build(generate_clustered_vectors(2000, 8), leaf_points=4)
    for node in np.flatnonzero(tree.children):
        children = tree.children_of(np.array([node]))
        scale = tree.radius[node] / EXPANSION_BASE
        assert (tree.centre[children[0]] == tree.centre[node]).all()
        assert (tree.points_of(children) == tree.points_of(np.array([node]))).all()
        assert (tree.radius[children] <= scale + 1e-9).all()
        distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert (distances[np.triu_indices(len(children), 1)] > scale - 1e-9).all()


@pytest.mark.parametrize("leaf_points", [1, 128])
def test_pruning_skips_most_pairs_of_clustered_data_and_stays_exact(leaf_points):
    points = generate_clustered_vectors(30_000, 8)
    ids = np.arange(30_000)
    query_tree = CoverTree.build(points[:3000], leaf_points)
    data_tree = CoverTree.build(points, 128)
    tree_search = DualTreeSearch(
        query_tree,
        ids[query_tree.order],
        np.full(3000, -np.inf),
        data_tree,
        ids[data_tree.order],
        5,
    )
    query_ids, vec_ids, _ = tree_search.run()
    assert tree_search.compared < 3000 * 30_000 / 4
    for query_id in range(0, 3000, 100):
        expected_ids = [
            i
            for i in np.lexsort((ids, -(points @ points[query_id])))[:6]
            if i != query_id
        ][:5]
        assert vec_ids[query_ids == query_id].tolist() == expected_ids


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 9.0]),
        (4, [-1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    actual_df = search.top_k(
        make_embeddings_df(spark, valid_rows[:3] + invalid_rows, "double"),
        make_embeddings_df(spark, valid_rows + invalid_rows, "double"),
        20,
        4,
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_knn(valid_rows[:3], valid_rows, 20)
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    vectors = [(i, [2**30, i]) for i in range(1, 6)]
    assert to_multiset(
        search.top_k(
            make_embeddings_df(spark, vectors), make_embeddings_df(spark, vectors), 2
        )
    ) == to_multiset(brute_force_knn(vectors, vectors, 2))


def test_handles_empty_input(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        search.top_k(non_empty_df, empty_df, 3).isEmpty()
        and search.top_k(empty_df, non_empty_df, 3).isEmpty()
    )

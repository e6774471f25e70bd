"""Test cover-tree search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from platewise.llm.cover_tree import CoverTree, DualTreeSearch
from platewise.llm.vector_search import quantize, top_inner_products
from tests.llm.samples import with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def generate_clustered_vectors(count, seed):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(0, 1_000, (40, 16))
    return (
        centres[rng.integers(0, 40, count)] + rng.normal(0, 30, (count, 16))
    ).astype(np.int64)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3_000), generate_clustered_vectors(3_000, 1))
    assert sorted(tree.ids) == list(range(3_000))
    for node in np.arange(len(tree.radii))[:, None]:
        distances = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centres(node), axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node][0])
        if not tree.is_leaf(node)[0]:
            children = tree.children(node)
            assert tree.members(children).tolist() == tree.members(node).tolist()
            sibling_distances = np.linalg.norm(
                tree.centres(children)[:, None] - tree.centres(children), axis=2
            )
            assert (
                sibling_distances[sibling_distances > 0].min()
                > tree.radii[children].max()
            )


def test_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    data = generate_clustered_vectors(12_000, 2)
    queries = generate_clustered_vectors(1_500, 3)
    search = DualTreeSearch(
        CoverTree.build(np.arange(1_500), queries), k=5, skip_own_id=False
    )
    for ids in np.arange(12_000).reshape(3, -1):
        search.visit(CoverTree.build(ids, data[ids]))
    query_ids, vec_ids, _ = search.results()
    actual = vec_ids[np.argsort(query_ids, kind="stable")].reshape(-1, 5)
    assert (
        actual[:200]
        == np.argsort(-(queries[:200] @ data.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert search.pairs_scored < 0.15 * len(data) * len(queries)


@pytest.mark.parametrize("spread", [2, 1_000, 2**29])
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, spread):
    points = np.random.default_rng(spread).integers(-spread, spread, (600, 5))
    points[::3] = spread - 1
    data = list(enumerate(points.tolist(), -100))
    dfs = (
        with_colliding_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
        for rows in (data[::7], data)
    )
    actual = top_inner_products(*dfs, k=4, shard_components=200).collect()
    assert sorted(actual) == list(brute_force_top_k(data[::7], data, 4))


def test_matches_brute_force_on_edge_cases(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [5, 5]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    valid_rows = [(1, [2, 1]), (2, [3]), (3, [])]
    assert sorted(top_inner_products(df, df).collect()) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


@pytest.mark.parametrize("repeats", [0, 2_000])
def test_skips_invalid_vectors_regardless_of_id_skew(spark, repeats):
    valid_rows = [(1, [2, 1]), (2, [3, 0]), (3, [-1, 4])]
    rows = [
        *valid_rows,
        (4, None),
        (5, [1, None]),
        *[(1, [2, 1]), (1, [0, None]), (1, [7, 7])] * repeats,
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert sorted(top_inner_products(df, df).collect()) == list(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_scores_saturate_on_int64_overflow():
    search = DualTreeSearch(
        CoverTree.build(np.array([0]), np.array([[2**62]])), k=3, skip_own_id=True
    )
    search.visit(CoverTree.build(np.array([1, 2, 3]), np.array([[-(2**63)], [1], [5]])))
    assert search.results()[2].tolist() == [2**63 - 1, 2**62, 1 - 2**63]


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
        ([],),
    ]
    result = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize("embedding"))
        .collect()
    )
    assert [row[0] for row in result] == [[512, -1], None, None, None, None, []]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert (
        top_inner_products(empty_df, single_row_df).collect()
        == top_inner_products(single_row_df, empty_df).collect()
        == []
    )

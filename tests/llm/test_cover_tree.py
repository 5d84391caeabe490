"""Tests for cover tree invariants, and for top-k search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tillflow.llm import cover_tree


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    def rank_neighbours(query_id):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        return sorted((-score, n) for n, score in scores.items() if n != query_id)[:k]

    return [
        (query_id, rank, neighbour_id, -neg_score)
        for query_id in sorted(query_ids)
        for rank, (neg_score, neighbour_id) in enumerate(rank_neighbours(query_id), 1)
    ]


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(1).normal(size=(600, 3))
    nodes = [cover_tree.build_tree(points, leaf_size=4)]
    for node in nodes:
        distances = np.linalg.norm(points[node.members] - node.centre, axis=1)
        assert distances.max() <= node.radius + 1e-9
        if node.children:
            assert (node.children[0].centre == node.centre).all()
            members = np.concatenate([child.members for child in node.children])
            assert sorted(members) == sorted(node.members)
            max_radius = max(child.radius for child in node.children)
            pairs = combinations(node.children, 2)
            assert all(
                np.linalg.norm(a.centre - b.centre) >= max_radius for a, b in pairs
            )
        nodes += node.children
    assert len(nodes) > 150


@pytest.mark.parametrize("scale", [1, 10**6])
def test_tile_search_prunes_clustered_data_and_is_exact(scale):
    rng = np.random.default_rng(2)
    centres = rng.integers(-300, 300, (25, 6))
    data = (
        centres[rng.integers(25, size=1500)] + rng.integers(-2, 3, (1500, 6))
    ) * scale + 1
    ids = rng.permutation(1500)
    tile = cover_tree.TileSearch(ids[:100], data[:100], ids, data, k=5, leaf_size=8)
    assert tile.compared < 0.25 * 100 * 1500
    actual = [
        (query_id, rank + 1, tile.ids[row, rank], tile.scores[row, rank])
        for row, query_id in enumerate(ids[:100])
        for rank in range(5)
    ]
    assert sorted(actual) == brute_force_top_k(
        dict(zip(ids.tolist(), data.tolist())), ids[:100], 5
    )


def test_build_tree_splits_root_for_small_input():
    assert cover_tree.build_tree(
        np.random.default_rng(1).normal(size=(200, 64))
    ).children


def test_search_prunes_most_cell_pairs_on_clustered_data(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-300, 300, (12, 16))
    data = centres[rng.integers(12, size=1200)] + rng.integers(-9, 10, (1200, 16))
    vectors = dict(enumerate(data.tolist()))
    df = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    result = cover_tree.search(
        df.filter("id % 10 = 0"), df, 5, query_block=8, data_block=80
    )
    assert collect_sorted_rows(result.neighbours) == brute_force_top_k(
        vectors, range(0, 1200, 10), 5
    )
    assert result.pruned_share > 0.8


@pytest.mark.parametrize("k", [7, 1000])
def test_top_k_handles_multiple_tiles_ties_and_edge_case_rows(spark, chance, k):
    vectors = {n: [chance.randint(-2, 2) for _ in range(3)] for n in range(-20, 200)}
    vectors |= {n: [1, 1, 1] for n in range(200, 260)} | {
        300: [],
        310: [2],
        320: [0, 0, 0, 5],
    }
    invalid_rows = [
        (400, None),
        (410, [1, None, 1]),
        (None, [1, 1, 1]),
        (420, [2**40] * 3),
        (310, [3]),
    ]
    df = spark.createDataFrame(
        [*vectors.items(), *invalid_rows], "id long, vector array<long>"
    )
    df = df.selectExpr("*", "'mine' AS score", "'mine' AS data_block")
    result_df = cover_tree.top_k(
        df.filter("id % 10 = 0"), df, k, query_block=10, data_block=70
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, [n for n in vectors if n % 10 == 0], k
    )


def test_top_k_handles_empty_inputs_and_non_finite_values(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, [math.nan, 0.0]),
        (2, [math.inf, 0.0]),
        (3, [1.0, 1.0]),
    ]
    floats_df = with_conflicting_columns(
        spark.createDataFrame(rows, "n long, v array<float>")
    )
    df = floats_df.selectExpr("n AS id", f"{cover_tree.quantize('v', 64)} AS vector")
    assert collect_sorted_rows(cover_tree.top_k(df, df, 3)) == [
        (0, 1, 3, 31 * 64),
        (3, 1, 0, 31 * 64),
    ]
    assert cover_tree.top_k(df, df.limit(0), 3).collect() == []
    assert cover_tree.top_k(df.limit(0), df, 3).collect() == []

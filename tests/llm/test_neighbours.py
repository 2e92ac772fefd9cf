"""Tests for nearest-neighbour search on the sharded graph index, compared against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stormledger.llm.neighbours import build_index, recall, scan_index, search_index
from stormledger.llm.proximity_graph import (
    NO_NODE,
    GraphConfig,
    ProximityGraph,
    robust_prune,
)
from stormledger.llm.vectors import l2_normalise
from tests.llm import brute_force
from tests.llm.corpus import embeddings, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_tuples


def points(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    return l2_normalise(np.random.default_rng(seed).normal(size=(count, dimensions)))


@pytest.mark.parametrize("relaxation", [1.0, 1.2, 2.0])
def test_robust_prune_matches_brute_force(relaxation):
    vectors = points(60, 3)
    config = GraphConfig(degree=9, relaxation=relaxation)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    pruned = robust_prune(
        vectors, np.arange(60), np.tile([*range(60), 5, NO_NODE], (60, 1)), config
    )
    for node in range(60):
        neighbours = []
        for factor in (1, relaxation):
            for candidate in np.argsort(distances[node])[1:]:
                nearer = [
                    n
                    for n in neighbours
                    if distances[node, n] <= distances[node, candidate]
                ]
                if len(neighbours) < 9 and all(
                    factor * distances[n, candidate] > distances[node, candidate]
                    for n in nearer
                ):
                    neighbours.append(candidate)
        assert set(pruned[node]) - {NO_NODE} == set(neighbours)


def test_all_nodes_are_reachable_and_search_expands_few():
    vectors = points(4000, 8)
    queries = points(100, 8, seed=1)
    graph = ProximityGraph.build(vectors, GraphConfig(degree=12, build_beam=24))
    assert graph.edges.shape == (4000, 12) and not len(graph.unreachable())
    result = graph.search(queries, 20)
    assert np.mean(result.beam[:, 0] == (queries @ vectors.T).argmax(axis=1)) > 0.95
    assert (result.expanded != NO_NODE).sum(axis=1).max() < 80


def test_recall_stays_high_with_many_duplicates_and_near_duplicates(spark, tmp_path):
    vectors = points(6000, 32)
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + 0.02 * points(len(vectors[1::9]), 32, seed=2)
    rows = list(enumerate(vectors.tolist()))
    vectors_df = embeddings(spark, rows)
    build_index(vectors_df, shard_rows=2000).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    queries = vectors_df.filter("vec_id % 50 = 0")
    shard_sizes = [size for _, size in index.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 2200

    approx_df = search_index(index, queries, 5, beam=40, block_queries=50)
    exact_df = scan_index(index, queries, 5)
    assert_same_rows(
        exact_df.filter("query_id < 600"),
        brute_force.find_nearest_neighbors(rows, rows[:600:50], 5),
    )
    assert approx_df.count() == 600 and recall(approx_df, exact_df) > 0.95
    assert sorted(
        collect_tuples(approx_df.filter("query_id = 0"), "rank", "vec_id")
    ) == list(enumerate([3, 6, 9, 12, 15], 1))
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(approx_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_recall_drops_without_graph_edges(spark):
    vectors_df = embeddings(spark, enumerate(points(1500, 8).tolist()))
    index = build_index(vectors_df)
    queries = vectors_df.filter("vec_id % 50 = 0")
    edgeless_index = index.selectExpr("* EXCEPT (edges)", "slice(edges, 1, 0) AS edges")
    assert (
        recall(search_index(edgeless_index, queries, 5), scan_index(index, queries, 5))
        < 0.2
    )


@pytest.mark.parametrize("shard_rows", [3, 100])
def test_search_handles_edge_cases_and_skips_invalid_rows(spark, shard_rows):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        *[(3, [1.0, 1.0])] * 9,
        (-(2**63), [1.0, -1.0]),
        (2**63 - 1, [-1.0, 0.0]),
        (4, [0.0, -3.0]),
        (5, [1.0, 2.0, 3.0]),
        (6, [3.0, 2.0, 1.0]),
        (7, [5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    result_df = search_index(
        build_index(vectors_df, shard_rows=shard_rows), vectors_df, 3
    )
    assert_same_rows(
        result_df, brute_force.find_nearest_neighbors(valid_rows, valid_rows, 3)
    )


def test_cosine_similarity_handles_extreme_magnitudes(spark):
    vectors_df = embeddings(spark, [(1, [3e300, 4e300]), (2, [4e-300, 3e-300])])
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df, 5),
        [(1, 1, 2, 0.96), (2, 1, 1, 0.96)],
    )


def test_search_returns_empty_without_queries_or_candidates(spark):
    single_row_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    for candidates, queries in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert search_index(build_index(candidates), queries, 5).isEmpty()

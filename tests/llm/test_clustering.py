"""Tests for k-means with heap-ordered distance bounds, checked against brute-force k-means."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from stormledger.llm.clustering import KMeansConfig, cluster_vectors
from stormledger.llm.gap_heaps import GapHeaps, compute_drift_bounds
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_same_nested_rows,
    embeddings,
    with_conflicting_columns,
)
from tests.support import scalable_plans


def assert_matches_reference_kmeans(clustering, rows, config):
    assignments, centroids = brute_force.kmeans(
        rows, config.clusters, config.iterations, config.scale, config.seed
    )
    assert_same_nested_rows(clustering.assignments.collect(), assignments)
    assert clustering.centroids.tolist() == centroids


@pytest.mark.parametrize(("spread", "clusters"), [(3, 5), (40, 6), (10**8, 4), (40, 1)])
def test_heaps_track_nearest_centroids_under_drift_including_ties(spread, clusters):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (400, 2))
    centroids = rng.integers(-spread, spread, (clusters, 2))
    state = GapHeaps.start(vectors, centroids)
    drift = np.zeros(clusters, np.int64)
    for _ in range(40):
        new_centroids = centroids + rng.integers(-1, 2, centroids.shape) * (
            1 + spread // 50
        )
        centroids, drift = new_centroids, drift + compute_drift_bounds(
            centroids, new_centroids
        )
        state = GapHeaps.from_bytes(state.to_bytes())
        state.advance(vectors, centroids, drift)
        nearest = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert state.clusters().tolist() == nearest.tolist()
        assert state.sums.tolist() == [
            vectors[nearest == n].sum(axis=0).tolist() for n in range(clusters)
        ]


def test_rescans_only_expired_vectors_without_shuffling_vectors(spark):
    rng = np.random.default_rng(1)
    config = KMeansConfig(dimensions=3, clusters=5)
    vectors = rng.normal(size=(1500, 3)) + 4 * rng.integers(0, 2, (1500, 3))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    with scalable_plans(spark) as plans:
        clustering = cluster_vectors(embeddings(spark, rows), config, block_rows=100)
    assert_matches_reference_kmeans(clustering, rows, config)
    assert (
        clustering.rescanned[0] == 1500
        and len(clustering.rescanned) > 4
        and clustering.rescanned[-1] < 300
    )
    iteration_plans = [plan for plan in plans if "FlatMapCoGroups" in plan]
    assert [len(re.findall("Exchange", plan)) for plan in iteration_plans] == [1] * len(
        clustering.rescanned
    )


@pytest.mark.parametrize(("clusters", "iterations"), [(3, 3), (20, 2), (1, 0)])
def test_clusters_edge_case_rows_and_skips_invalid_vectors(spark, clusters, iterations):
    config = KMeansConfig(
        dimensions=2, clusters=clusters, iterations=iterations, scale=1
    )
    valid_rows = [
        (1, [0.0, -0.0]),
        (2, [-0.001, 0.999]),
        *[(3, [2.0, 0.0])] * 3,
        (4, [1.0, 0.0]),
        (-(2**63), [-3.0, 128.0]),
        (2**63 - 1, [-1e9, 5.0]),
        (None, [-2.0, -7.0]),
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(invalid, 10)])
    )
    assert_matches_reference_kmeans(
        cluster_vectors(embeddings_df, config, block_rows=2), valid_rows, config
    )


def test_empty_input_returns_no_clusters(spark):
    assignments_df, centroids, _ = cluster_vectors(embeddings(spark, []))
    assert assignments_df.isEmpty() and centroids.shape == (0, 64)


def test_raises_if_distances_would_overflow(spark):
    with pytest.raises(Exception, match="too long for distances of 64 bits"):
        cluster_vectors(
            embeddings(spark, [(1, [1e7]), (2, [0.0])]), KMeansConfig(dimensions=1)
        )

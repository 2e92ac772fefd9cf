"""k-means over embeddings, using integer arithmetic so that results do not depend on partitioning.

Vectors are packed into equal-sized blocks that are materialized once and never reshuffled. Each iteration
shuffles only the `GapHeaps` state (eight bytes per vector) to its block and materializes the update. Only cluster
totals are collected, so a dominant cluster causes no skew, and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.literals import create_literal_df
from stormledger.layouts import Layout, to_ddl
from stormledger.llm.gap_heaps import (
    GapHeaps,
    compute_drift_bounds,
    serialize_arrays,
    deserialize_arrays,
)
from stormledger.llm.vectors import (
    assign_partition,
    filter_finite_vectors,
    l2_norms,
    to_matrix,
    compute_partition_count,
)
from stormledger.session import SharedSetting, get_shuffle_partitions
from stormledger.workspace import materialize, materialize_with_metric

BLOCK_ROWS = 16_384

# The squared distance between two scaled vectors of at most this norm fits in 64 bits.
MAX_VECTOR_NORM = 1.5e9

ASSIGNMENT_LAYOUT: Layout = {"vec_id": "bigint", "cluster": "int", "distance": "bigint"}

# `totals` holds each cluster's sum and size, followed by the number of vectors rescanned in the iteration.
_STATE_SCHEMA = "block int, heaps binary, totals array<bigint>"

_aqe_setting = SharedSetting("spark.sql.adaptive.enabled")


@dataclass(frozen=True)
class KMeansConfig:
    """Configuration for k-means clustering.

    Attributes:
        dimensions: Required vector dimension; other vectors are excluded.
        clusters: Number of centroids, capped at the number of vectors.
        iterations: Maximum number of assign-and-update iterations before the final assignment.
        scale: Quantization factor; a component x becomes the integer floor(scale * x).
        seed: The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in that order.
    """

    dimensions: int = 64
    clusters: int = 8
    iterations: int = 10
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.dimensions, self.clusters, self.scale) < 1 or self.iterations < 0:
            raise ValueError(
                f"sizes must be positive, and iterations not negative: {self}"
            )

    def whole_numbers(self, vectors: np.ndarray) -> np.ndarray:
        scaled = np.floor(self.scale * vectors)
        if l2_norms(scaled).max() > MAX_VECTOR_NORM:
            raise ValueError(
                f"at the scale {self.scale}, a vector is too long for distances of 64 bits"
            )
        return scaled.astype(np.int64)


DEFAULT_KMEANS_CONFIG = KMeansConfig()


class ClusteringResult(NamedTuple):
    """Cluster assignments (`ASSIGNMENT_LAYOUT`), final centroids, and the rescanned vector count per iteration."""

    assignments: DataFrame
    centroids: np.ndarray
    rescanned: list[int]


class _VectorBlocks(NamedTuple):
    """One materialized row per `block`, with its IDs and vectors in `content`. Blocks are partitioned round-robin."""

    rows: DataFrame
    tasks: int

    def meet(
        self,
        state: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its state row, apply `func`, and materialize the result."""
        grouped_state = state.repartitionById(self.tasks, "block").groupBy("block")
        return materialize(
            self.rows.groupBy("block").cogroup(grouped_state).applyInArrow(func, schema)
        )


def cluster_vectors(
    embeddings: DataFrame,
    config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
    block_rows: int = BLOCK_ROWS,
) -> ClusteringResult:
    """Cluster the vectors that have the configured dimension and no null or non-finite components.

    Each vector is assigned to the nearest centroid by squared Euclidean `distance`, with ties broken by lowest
    cluster index. Each centroid is updated to the floored mean of its vectors; empty clusters keep their centroid.
    Iteration stops early on convergence, which does not affect the result.

    Every valid row is assigned and counted, including duplicates and rows with a null ID; null IDs sort last when
    choosing initial centroids. With no valid rows, the centroids and assignments are empty. Other columns are
    ignored. The job fails if a vector's distances could overflow 64 bits.
    """
    valid_vectors = filter_finite_vectors(embeddings).filter(
        F.size("embedding") == config.dimensions
    )
    vectors, row_count = materialize_with_metric(valid_vectors, F.count("*"))
    if not row_count:
        empty_centroids = np.empty((0, config.dimensions), np.int64)
        return ClusteringResult(
            create_literal_df(embeddings.sparkSession, [], ASSIGNMENT_LAYOUT),
            empty_centroids,
            [],
        )

    blocks = _build_blocks(
        vectors, compute_partition_count(row_count, block_rows), config
    )
    centroids = _init_centroids(vectors, config)
    drift = np.zeros(len(centroids), np.int64)
    state = _run_first_iteration(blocks, centroids)
    rescan_counts = []
    while True:
        sums, sizes, rescan_count = _aggregate_totals(state, len(centroids))
        rescan_counts.append(rescan_count)
        new_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), centroids
        ).astype(np.int64)
        if len(rescan_counts) > config.iterations or np.array_equal(
            new_centroids, centroids
        ):
            return ClusteringResult(
                _assign_clusters(blocks, state, centroids), centroids, rescan_counts
            )
        centroids, drift = new_centroids, drift + compute_drift_bounds(
            centroids, new_centroids
        )
        state = _run_next_iteration(blocks, state, centroids, drift)


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_rows = vectors.orderBy(sample_key.asc_nulls_last(), "embedding").take(
        config.clusters
    )
    return config.whole_numbers(
        np.array([row.embedding for row in sampled_rows], np.float64)
    )


def _build_blocks(
    vectors: DataFrame, num_blocks: int, config: KMeansConfig
) -> _VectorBlocks:
    def pack_block(rows: pa.Table) -> pa.Table:
        quantized = config.whole_numbers(to_matrix(rows["embedding"]))
        ids = rows["vec_id"]
        downcast = quantized.astype(np.min_scalar_type(-np.abs(quantized).max() - 1))
        content = serialize_arrays(
            np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), downcast
        )
        return pa.table({"block": rows["block"][:1], "content": [content]})

    spark = vectors.sparkSession
    num_partitions = min(num_blocks, get_shuffle_partitions(spark))
    partitioned = vectors.withColumn(
        "block", assign_partition(num_blocks)
    ).repartitionById(num_partitions, "block")
    blocks = partitioned.groupBy("block").applyInArrow(
        pack_block, "block int, content binary"
    )
    # A checkpoint preserves its partitioning only with AQE disabled. This saves a shuffle in every iteration.
    with _aqe_setting.held_at(spark, "false"):
        return _VectorBlocks(
            materialize(
                blocks.repartitionById(num_partitions, "block").sortWithinPartitions(
                    "block"
                )
            ),
            num_partitions,
        )


def _run_first_iteration(blocks: _VectorBlocks, centroids: np.ndarray) -> DataFrame:
    def init_state(block: pa.Table) -> pa.Table:
        *_, vectors = deserialize_arrays(block["content"][0].as_py())
        return _build_state_row(block, GapHeaps.start(vectors, centroids), len(vectors))

    return materialize(
        blocks.rows.groupBy("block").applyInArrow(init_state, _STATE_SCHEMA)
    )


def _run_next_iteration(
    blocks: _VectorBlocks, state: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    def update_state(block: pa.Table, previous_state: pa.Table) -> pa.Table:
        *_, vectors = deserialize_arrays(block["content"][0].as_py())
        heaps = GapHeaps.from_bytes(previous_state["heaps"][0].as_py())
        return _build_state_row(block, heaps, heaps.advance(vectors, centroids, drift))

    return blocks.meet(state, update_state, _STATE_SCHEMA)


def _build_state_row(block: pa.Table, heaps: GapHeaps, rescan_count: int) -> pa.Table:
    totals = np.append(np.column_stack([heaps.sums, heaps.sizes()]), rescan_count)
    return pa.table(
        {"block": block["block"], "heaps": [heaps.to_bytes()], "totals": [totals]}
    )


def _aggregate_totals(
    state: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Aggregate cluster sums, cluster sizes and the rescan count across blocks, as arbitrary-precision integers."""
    totals_df = (
        state.select(F.posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28,0)")))
    )
    *cluster_totals, rescan_count = (
        int(total) for _, total in sorted(totals_df.collect())
    )
    matrix = np.array(cluster_totals, object).reshape(num_clusters, -1)
    return matrix[:, :-1], matrix[:, -1:], rescan_count


def _assign_clusters(
    blocks: _VectorBlocks, state: DataFrame, centroids: np.ndarray
) -> DataFrame:
    def build_assignments(block: pa.Table, final_state: pa.Table) -> pa.Table:
        ids, is_null_id, vectors = deserialize_arrays(block["content"][0].as_py())
        clusters = GapHeaps.from_bytes(final_state["heaps"][0].as_py()).clusters()
        distances = ((vectors - centroids[clusters]) ** 2).sum(axis=1)
        return pa.table(
            [pa.array(ids, mask=is_null_id), clusters, distances],
            list(ASSIGNMENT_LAYOUT),
        )

    return blocks.meet(state, build_assignments, to_ddl(ASSIGNMENT_LAYOUT))

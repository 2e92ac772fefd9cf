"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Rows are partitioned into equal-sized shards regardless of content, and one task builds each shard's graph. The
index is a plain DataFrame, so it can be saved, reloaded and searched repeatedly. Queries are partitioned into
blocks; every block is searched against every shard, and the per-shard top-k results are merged. A task holds at
most one shard and one block at a time, and search cost is the number of queries times the number of shards.

Rows are excluded if the id is null or the vector is null, empty, zero, or has a null or non-finite component.
Only vectors of the same dimension are compared. A query never matches a row with its own id. Duplicate rows
count once, and queries with the same id share one result list. Other columns are ignored, and the result is
empty if there are no queries or candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stormledger.llm.arrays import prefix_sums, find_run_starts
from stormledger.llm.proximity_graph import (
    BATCH_SIZE,
    NO_NODE,
    GraphConfig,
    ProximityGraph,
)
from stormledger.llm.vectors import (
    cosine_similarities,
    assign_partition,
    filter_finite_vectors,
    rescale_vectors,
    to_matrix,
    compute_partition_count,
    l2_normalise,
)
from stormledger.session import get_shuffle_partitions
from stormledger.workspace import materialize, materialize_with_metric

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
SEARCH_BEAM_WIDTH = 128
DEFAULT_GRAPH_CONFIG = GraphConfig()

# Given a graph and a batch of unit query vectors, returns the candidate nodes to score for each query.
CandidateGenerator = Callable[[ProximityGraph, np.ndarray], np.ndarray]

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    config: GraphConfig = DEFAULT_GRAPH_CONFIG,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build the index: each valid row with its `shard`, graph `node`, that node's `edges` and an `is_entry` flag.

    Duplicate vectors within a shard share one node, so they cannot saturate each other's adjacency lists.
    """
    valid_embeddings, row_count = materialize_with_metric(
        _filter_valid_embeddings(embeddings), F.count("*")
    )
    num_shards = compute_partition_count(row_count, shard_rows)
    sharded = valid_embeddings.withColumn("shard", assign_partition(num_shards))

    def build_shard(rows: pa.Table) -> pa.Table:
        points, nodes = np.unique(
            rescale_vectors(to_matrix(rows["embedding"])), axis=0, return_inverse=True
        )
        graph = ProximityGraph.build(l2_normalise(points), config)
        edges = graph.edges[nodes]
        offsets = prefix_sums((edges != NO_NODE).sum(axis=1)).astype(np.int32)
        return (
            rows.append_column("node", pa.array(nodes, pa.int32()))
            .append_column(
                "edges", pa.ListArray.from_arrays(offsets, edges[edges != NO_NODE])
            )
            .append_column("is_entry", pa.array(np.isin(nodes, graph.entries)))
        )

    schema = f"{sharded.schema.toDDL()}, node int, edges array<int>, is_entry boolean"
    return materialize(
        _repartition_round_robin(sharded, "shard", num_shards)
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's `k` nearest neighbours by beam search. Returns `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by smaller id.
    A wider `beam` improves recall but takes longer.
    """
    return _find_nearest(
        index,
        queries,
        k,
        block_queries,
        lambda graph, unit_vectors: graph.search(unit_vectors, max(beam, k + 1)).beam,
    )


def scan_index(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Run an exact, brute-force version of `search_index`, used as the ground truth for `recall`."""

    def find_nearest_nodes(
        graph: ProximityGraph, unit_vectors: np.ndarray
    ) -> np.ndarray:
        scores = unit_vectors @ graph.points.T
        # Graph points are rounded to single precision, so also rescore nodes within a tolerance of the cutoff.
        cutoff = np.sort(scores, axis=1)[:, -min(k + 1, scores.shape[1])]
        return np.where(
            scores >= cutoff[:, None] - 1e-6, np.arange(scores.shape[1]), NO_NODE
        )

    return _find_nearest(index, queries, k, block_queries, find_nearest_nodes)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours that were retrieved, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        retrieved.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hits / total if total else 1.0


@dataclass(frozen=True)
class _Shard:
    """In-memory index shard. Node `i` has vector `vectors[i]` and sorted row ids `ids[bounds[i]:bounds[i + 1]]`."""

    graph: ProximityGraph
    vectors: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Shard:
        node_id_pairs, row_indices = np.unique(
            np.column_stack([rows["node"], rows["vec_id"]]), axis=0, return_index=True
        )
        node_starts = find_run_starts(node_id_pairs[:, 0])
        nodes = rows.take(row_indices[node_starts])
        degrees = np.asarray(pc.list_value_length(nodes["edges"]))
        edges = np.full((len(nodes), degrees.max()), NO_NODE, np.int32)
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = np.asarray(
            pc.list_flatten(nodes["edges"])
        )
        vectors = rescale_vectors(to_matrix(nodes["embedding"]))
        graph = ProximityGraph(
            l2_normalise(vectors).astype(np.float32),
            edges,
            np.flatnonzero(nodes["is_entry"]),
        )
        return cls(
            graph,
            vectors,
            node_id_pairs[:, 1],
            np.append(node_starts, len(node_id_pairs)),
        )

    def best(
        self, queries: pa.Table, k: int, get_candidates: CandidateGenerator
    ) -> pa.Table:
        """Rescore the candidate nodes exactly and return the top `k` rows for each query."""
        query_ids = np.asarray(queries["vec_id"])
        query_vectors = rescale_vectors(to_matrix(queries["embedding"]))
        candidates = get_candidates(self.graph, l2_normalise(query_vectors))
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        nodes = candidates[query_idx, candidate_idx]
        scores = cosine_similarities(query_vectors[query_idx], self.vectors[nodes])

        # Duplicate vectors tie, so only a node's first k + 1 ids are needed (one may be the query's own id).
        pair_idx, id_offset = np.nonzero(
            np.arange(k + 1) < np.diff(self.bounds)[nodes, None]
        )
        query_idx = query_idx[pair_idx]
        ids = self.ids[self.bounds[nodes[pair_idx]] + id_offset]
        scores = scores[pair_idx]
        order = np.lexsort((ids, -scores, query_idx))
        ranked = order[(ids != query_ids[query_idx])[order]]
        top_k = ranked[
            np.arange(len(ranked))
            - np.searchsorted(query_idx[ranked], query_idx[ranked])
            < k
        ]
        return pa.table(
            [query_ids[query_idx[top_k]], ids[top_k], scores[top_k]],
            schema=_MATCH_SCHEMA,
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_nonzero = (F.array_min("embedding") < 0) | (F.array_max("embedding") > 0)
    valid_embeddings = filter_finite_vectors(embeddings).filter(
        is_nonzero & F.col("vec_id").isNotNull()
    )
    return valid_embeddings.withColumn("dimensions", F.size("embedding"))


def _repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Spark would otherwise coalesce these small, CPU-heavy groups."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), group_col
    )


def _find_nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int,
    get_candidates: CandidateGenerator,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    valid_queries, query_count = materialize_with_metric(
        _filter_valid_embeddings(queries).distinct(), F.count("*")
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = compute_partition_count(query_count, block_queries)
    num_tasks = min(num_shards * num_blocks, get_shuffle_partitions(index.sparkSession))

    def replicate_and_group(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        task_id = (
            F.col("block").cast("bigint") * num_shards + F.col("shard")
        ) % num_tasks
        repartitioned = _repartition_round_robin(
            replicated.withColumn("task", task_id.cast("int")), "task", num_tasks
        )
        return repartitioned.groupBy("task", "shard", "block", "dimensions")

    def search_shard(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not index_rows or not query_rows:
            return _MATCH_SCHEMA.empty_table()
        shard = _Shard.of(index_rows)
        return pa.concat_tables(
            shard.best(query_rows.slice(start, BATCH_SIZE), k, get_candidates)
            for start in range(0, len(query_rows), BATCH_SIZE)
        )

    grouped_queries = replicate_and_group(
        valid_queries.withColumn("block", assign_partition(num_blocks)),
        "shard",
        num_shards,
    )
    cogrouped = replicate_and_group(index, "block", num_blocks).cogroup(grouped_queries)
    matches = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )

    # Spark also applies the rank limit before the window shuffle, so no task receives all matches for a query.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()

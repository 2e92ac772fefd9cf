"""Proximity graph for approximate nearest neighbour search over one shard of unit vectors.

Follows Subramanya, Devvrit, Kadekodi, Krishnaswamy and Simhadri (2019). A point is inserted by running a greedy
search for it, and the expanded nodes become its candidate neighbours. Robust pruning keeps a candidate only if
no selected neighbour is much closer to it than the point is, so the edges cover different directions. Inserts
and searches run in batches so that NumPy can vectorise the arithmetic.

Distances are cosine distances (1 - cosine similarity), which equal half the squared Euclidean distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stormledger.llm.arrays import find_run_starts

NO_NODE = -1

# The number of searches per batch, and the number of nodes each search expands per iteration.
BATCH_SIZE = 256
STRIDE = 4

# Vectors are gathered and multiplied in chunks that fit in the CPU cache.
PAIRS_IN_CACHE = 1024

# Use many entry nodes, because a search from a single one can get stuck in a cluster of near duplicates.
NUM_ENTRY_NODES = 32


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Attributes:
        degree: Maximum out-degree of a node.
        build_beam: Beam width used when searching for candidate neighbours.
        relaxation: A candidate is pruned if a selected neighbour is this many times closer to it than the node is.
    """

    degree: int = 40
    build_beam: int = 64
    relaxation: float = 1.2

    def __post_init__(self) -> None:
        if self.degree < 1 or self.build_beam < 1 or self.relaxation < 1:
            raise ValueError(f"degree, beam and relaxation must be at least 1: {self}")


class BeamSearchResult(NamedTuple):
    """The final beam (nearest node first) and all expanded nodes for each query."""

    beam: np.ndarray
    expanded: np.ndarray


@dataclass
class ProximityGraph:
    """Directed graph where `edges[i]` is the adjacency list of node `i`, padded with `NO_NODE`."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, config: GraphConfig) -> ProximityGraph:
        """Build a graph from distinct points. The result is deterministic for the same points in the same order."""
        order = np.random.default_rng(0).permutation(len(points))
        # Reserve extra slots for reverse edges to avoid pruning a node every time one is added.
        edges = np.full((len(points), config.degree * 3 // 2), NO_NODE, np.int32)
        graph = cls(points.astype(np.float32), edges, order[:NUM_ENTRY_NODES])
        n_linked = 0
        while n_linked < len(order):
            # Points in the same batch cannot find each other, so keep batches small relative to the current graph.
            batch = order[n_linked : n_linked + min(BATCH_SIZE, 1 + n_linked // 8)]
            graph._link(batch, config)
            n_linked += len(batch)
        overfull_nodes = np.flatnonzero(
            edges[:, config.degree :].max(axis=1, initial=NO_NODE) != NO_NODE
        )
        graph._choose_edges(overfull_nodes, edges[overfull_nodes], config)
        graph.edges = edges[:, : config.degree]
        graph.entries = np.concatenate([graph.entries, graph.unreachable()])
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> BeamSearchResult:
        """Run a beam search for each query, expanding nodes nearest first until the whole beam is expanded."""
        queries, rows = queries.astype(np.float32), np.arange(len(queries))[:, None]
        # The last column is a sentinel for `NO_NODE`. With flat indexing it also serves the following row.
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, self.entries] = seen[:, NO_NODE] = True
        seeds = _pack_beam_entries(
            1 - queries @ self.points[self.entries].T, self.entries
        )
        beam = np.sort(
            np.hstack([seeds, np.full((len(queries), beam_width), _EMPTY_ENTRY)]),
            axis=1,
        )[:, :beam_width]
        expanded = []
        while (is_open := beam & 1 == 0).any():
            slots = np.argsort(~is_open, axis=1, kind="stable")[:, :STRIDE]
            nodes = np.where(is_open[rows, slots], _nodes(beam[rows, slots]), NO_NODE)
            beam[rows, slots] |= 1
            expanded.append(nodes)
            flat_indices = np.concatenate(
                [self._unseen_neighbours(column, seen) for column in nodes.T]
            )
            query_ids = flat_indices // seen.shape[1]
            neighbours = flat_indices - query_ids * seen.shape[1]
            beam = _update_beams(
                beam,
                query_ids,
                _pack_beam_entries(
                    self._distances(neighbours, queries, query_ids), neighbours
                ),
            )
        return BeamSearchResult(_nodes(beam), np.hstack(expanded))

    def unreachable(self) -> np.ndarray:
        """Return the nodes that are not reachable from any entry node."""
        reached = np.zeros(len(self.points) + 1, bool)
        frontier = self.entries
        reached[NO_NODE] = True
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~reached[neighbours]]
        return np.flatnonzero(~reached)

    def _unseen_neighbours(self, nodes: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Mark the neighbours of one node per query as `seen` and return the flat indices of the newly marked ones."""
        query_ids = np.flatnonzero(nodes != NO_NODE)
        seen_flat = seen.reshape(-1)
        flat_indices = (
            self.edges.take(nodes[query_ids], axis=0)
            + query_ids[:, None] * seen.shape[1]
        ).reshape(-1)
        flat_indices = flat_indices.compress(~seen_flat.take(flat_indices))
        seen_flat[flat_indices] = True
        return flat_indices

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Return the cosine distance between each `nodes[i]` and `queries[query_ids[i]]`."""
        cosines = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), PAIRS_IN_CACHE):
            chunk = slice(start, start + PAIRS_IN_CACHE)
            pairs = self.points.take(nodes[chunk], axis=0), queries.take(
                query_ids[chunk], axis=0
            )
            np.einsum("ij,ij->i", *pairs, out=cosines[chunk])
        return 1 - cosines

    def _link(self, nodes: np.ndarray, config: GraphConfig) -> None:
        candidates = self.search(self.points[nodes], config.build_beam).expanded
        self._choose_edges(nodes, np.hstack([candidates, self.edges[nodes]]), config)

        sources, slots = np.nonzero(self.edges[nodes] != NO_NODE)
        targets = self.edges[nodes[sources], slots]
        sources = nodes[sources]
        order = np.argsort(targets, kind="stable")
        run_starts = find_run_starts(targets[order])
        counts = np.diff(run_starts, append=len(order))
        reverse_edges = np.full(
            (len(run_starts), counts.max(initial=0)), NO_NODE, np.int32
        )
        reverse_edges[np.arange(reverse_edges.shape[1]) < counts[:, None]] = sources[
            order
        ]

        targets = targets[order[run_starts]]
        capacity = self.edges.shape[1]
        merged_edges = _distinct(np.hstack([self.edges[targets], reverse_edges]))
        overflows = merged_edges[:, capacity:].max(axis=1, initial=NO_NODE) != NO_NODE
        self.edges[targets] = merged_edges[:, :capacity]
        self._choose_edges(targets[overflows], merged_edges[overflows], config)

    def _choose_edges(
        self, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
    ) -> None:
        for start in range(0, len(nodes), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            neighbours = robust_prune(
                self.points, nodes[batch], candidates[batch], config
            )
            self.edges[nodes[batch]] = NO_NODE
            self.edges[nodes[batch], : neighbours.shape[1]] = neighbours


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to `config.degree` diverse neighbours for each node from its row of candidates.

    Candidates are scanned nearest first, in two passes. The first accepts a candidate if no selected neighbour
    is closer to it than the node is. The second fills any remaining slots, accepting a candidate if no selected
    neighbour is `config.relaxation` times closer.
    """
    candidates = _distinct(np.where(candidates == nodes[:, None], NO_NODE, candidates))
    candidates = candidates[:, : (candidates != NO_NODE).sum(axis=1).max()]
    distances = np.maximum(
        1 - (points.take(candidates, axis=0) @ points[nodes, :, None])[..., 0], 0
    )
    order = np.argsort(distances, axis=1, kind="stable")
    candidates, distances = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, distances)
    )
    factors = np.array([1, config.relaxation**2], distances.dtype)

    is_selected = np.zeros(candidates.T.shape, bool)
    free_slots = np.full(len(nodes), config.degree)
    is_available = candidates.T != NO_NODE
    for prune_mask in _cosine_threshold_mask(
        points, candidates, 1 - distances / factors[:, None, None]
    ):
        for rank, pruned_by in enumerate(prune_mask):
            accepted = (
                is_available[rank]
                & (free_slots > 0)
                & ~(pruned_by[:rank] & is_selected[:rank]).any(axis=0)
            )
            is_selected[rank] |= accepted
            is_available[rank] ^= accepted
            free_slots -= accepted
    return _distinct(np.where(is_selected.T, candidates, NO_NODE))[:, : config.degree]


def _cosine_threshold_mask(
    points: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate pairs whose cosine similarity meets a threshold.

    Element `[k, i, j, row]` is true if the similarity of the row's candidates i and j is at least
    `thresholds[k, row, i]`.
    """
    mask = np.empty((*thresholds.shape, candidates.shape[1]), bool)
    rows_per_chunk = 1 + PAIRS_IN_CACHE // (1 + candidates.shape[1])
    for start in range(0, len(candidates), rows_per_chunk):
        chunk = slice(start, start + rows_per_chunk)
        vectors = points.take(candidates[chunk], axis=0)
        cosines = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
        np.greater_equal(cosines, thresholds[:, chunk, :, None], out=mask[:, chunk])
    return np.ascontiguousarray(np.moveaxis(mask, 1, -1))


def _distinct(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row, right-padding with `NO_NODE`."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes, axis=1)[:, ::-1]


# A beam entry is packed into one int64: the distance bits, the node id, and an "expanded" flag in the lowest bit.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _pack_beam_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        np.abs(distances).view(np.int32).astype(np.int64) << 32
        | nodes.astype(np.int64) << 1
    )


def _update_beams(
    beam: np.ndarray, query_ids: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Merge each entry into its query's beam. Most entries are too distant and are filtered out before sorting."""
    closer = np.flatnonzero(entries < beam[:, -1].take(query_ids))
    closer = closer[np.argsort(query_ids[closer], kind="stable")]
    counts = np.bincount(query_ids[closer], minlength=len(beam))
    new_entries = np.full((len(beam), counts.max()), _EMPTY_ENTRY)
    new_entries[np.arange(new_entries.shape[1]) < counts[:, None]] = entries[closer]
    changed = np.flatnonzero(counts)
    beam[changed] = np.sort(np.hstack([beam[changed], new_entries[changed]]), axis=1)[
        :, : beam.shape[1]
    ]
    return beam


def _nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(
        entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1
    ).astype(np.int32)

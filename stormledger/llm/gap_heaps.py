"""Update k-means assignments for one block of vectors using heap-ordered bounds (Hamerly and Drake, 2015).

A vector's gap is the distance to its second-nearest centroid (the lower bound) minus the distance to its assigned
centroid (the upper bound). When centroids move, the gap shrinks by at most the shift of the assigned centroid plus
the largest shift of any other. This amount is the same for every vector in a cluster, so it is accumulated once as
the cluster's drift. Each heap key is a gap plus the drift at the time it was measured. While the key exceeds the
current drift, the vector's assignment cannot have changed, so it is skipped.

Vectors and centroids have integer coordinates. Gaps are rounded down and shifts are rounded up, so the assignments
exactly match those of a full scan, including ties.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

# Fixed-point scale for gaps and drifts, in steps per unit of distance.
STEPS_PER_UNIT = 16


def compute_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return a per-cluster upper bound on how much a centroid update can shrink the gaps of its vectors."""
    shifts = np.ceil(
        np.sqrt(((new_centroids - old_centroids) ** 2).sum(axis=1)) * STEPS_PER_UNIT
    ).astype(np.int64)
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


@dataclass
class GapHeaps:
    """Per-cluster heaps and vector sums. Each heap entry is encoded as `key * block_size + row_index`."""

    heaps: list[list[int]]
    sums: np.ndarray

    @classmethod
    def start(cls, vectors: np.ndarray, centroids: np.ndarray) -> GapHeaps:
        """Build the initial state by assigning every vector to its nearest centroid, with zero drift."""
        state = cls([[] for _ in centroids], np.zeros_like(centroids))
        state._rescan(
            np.arange(len(vectors)),
            vectors,
            centroids,
            np.zeros(len(centroids), np.int64),
        )
        return state

    @classmethod
    def from_bytes(cls, data: bytes) -> GapHeaps:
        sums, *heaps = deserialize_arrays(data)
        return cls([heap.tolist() for heap in heaps], sums)

    def to_bytes(self) -> bytes:
        return serialize_arrays(
            self.sums, *(np.array(heap, np.int64) for heap in self.heaps)
        )

    def advance(
        self, vectors: np.ndarray, centroids: np.ndarray, drift: np.ndarray
    ) -> int:
        """Pop and reassign the vectors whose key no longer exceeds the accumulated drift, and return their count."""
        stale_rows = []
        for cluster, heap in enumerate(self.heaps):
            min_valid_entry = (int(drift[cluster]) + 1) * len(vectors)
            popped = []
            while heap and heap[0] < min_valid_entry:
                popped.append(heapq.heappop(heap))
            rows = np.array(popped, np.int64) % len(vectors)
            self.sums[cluster] -= vectors[rows].sum(axis=0, dtype=np.int64)
            stale_rows.append(rows)
        rows = np.concatenate(stale_rows)
        self._rescan(rows, vectors, centroids, drift)
        return len(rows)

    def sizes(self) -> list[int]:
        return [len(heap) for heap in self.heaps]

    def clusters(self) -> np.ndarray:
        """Return the cluster assignment of each row."""
        assignments = np.empty(sum(self.sizes()), np.int32)
        for cluster, heap in enumerate(self.heaps):
            assignments[np.array(heap, np.int64) % len(assignments)] = cluster
        return assignments

    def _rescan(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        centroids: np.ndarray,
        drift: np.ndarray,
    ) -> None:
        batch = vectors[rows].astype(np.int64)
        squared_distances = (
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ centroids.T
            + (centroids**2).sum(axis=1)
        )
        nearest = squared_distances.argmin(axis=1)
        bounds = np.sqrt(np.sort(squared_distances, axis=1)[:, :2]) * STEPS_PER_UNIT
        # Subtract one step to allow for rounding error in the square roots.
        gaps = np.floor(bounds[:, -1] - bounds[:, 0]).astype(np.int64) - 1
        entries = (gaps + drift[nearest]) * len(vectors) + rows
        for cluster in np.unique(nearest):
            self.sums[cluster] += batch[nearest == cluster].sum(axis=0)
            for entry in entries[nearest == cluster].tolist():
                heapq.heappush(self.heaps[cluster], entry)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays

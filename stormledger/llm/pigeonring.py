"""Link all 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Arrange the m segments of a fingerprint in a ring. If two fingerprints differ in at most t bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * t / m bits.
Each allowed distribution of differing bits leaves some segments of the chain equal, and these form the
blocking key used to bucket fingerprints. A candidate pair from the same bucket must satisfy the threshold
for every prefix of its chain before the full Hamming distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.literals import typed_literal
from stormledger.llm.arrays import find_run_starts
from stormledger.operators.joins import lookup
from stormledger.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
# Keys with more rows than this are salted into partitions of about this size, with one bucket per partition pair.
ROWS_PER_PARTITION = 4096
# Key length is chosen so that at most roughly this many unrelated fingerprints share a key.
ROWS_PER_KEY = 512
LOOKAHEAD_ROWS = 32


@dataclass(frozen=True)
class Chain:
    """Bit masks for a chain of consecutive segments: one for the blocking key and one for each prefix."""

    key_mask: int
    prefix_masks: tuple[int, ...]


@dataclass(frozen=True)
class RingFilter:
    """Pigeonring filter for a given Hamming distance.

    More `key_segments` give longer keys and fewer candidate pairs, but more keys per row.
    At distance 4, two segments give 18 keys of 21 bits, and three give 42 keys of 27 bits.
    """

    distance: int
    key_segments: int = 2

    def __post_init__(self) -> None:
        if (
            self.distance < 0
            or self.key_segments < 1
            or self.segments > FINGERPRINT_BITS
        ):
            raise ValueError(
                f"no ring has distance {self.distance} and {self.key_segments} key segments"
            )

    @classmethod
    def for_rows(cls, distance: int, num_rows: int) -> RingFilter:
        """Return a filter sized for `num_rows` distinct fingerprints. The choice does not affect which pairs match."""
        rings = [cls(distance, key_segments) for key_segments in (2, 3, 4)]
        eligible = [
            ring
            for ring in rings
            if num_rows
            <= ROWS_PER_KEY << FINGERPRINT_BITS * ring.key_segments // ring.segments
        ]
        return eligible[0] if eligible else rings[-1]

    @property
    def segments(self) -> int:
        return self.distance + self.key_segments

    @property
    def budgets(self) -> list[int]:
        """The distance threshold for each chain prefix, up to the first that guarantees `key_segments` equal segments."""
        thresholds = [
            length * self.distance // self.segments
            for length in range(1, self.segments + 1)
        ]
        chain_length = next(
            length
            for length, threshold in enumerate(thresholds, 1)
            if length - threshold == self.key_segments
        )
        return thresholds[:chain_length]

    @property
    def chains(self) -> list[Chain]:
        bounds = [
            FINGERPRINT_BITS * segment // self.segments
            for segment in range(self.segments + 1)
        ]
        masks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
        thresholds = self.budgets
        mismatch_patterns = [
            mismatches
            for mismatches in combinations(range(len(thresholds)), thresholds[-1])
            if all(count <= thresholds[i] for count, i in enumerate(mismatches, 1))
        ]
        chains = []
        for start in range(self.segments):
            chain_masks = [
                masks[(start + i) % self.segments] for i in range(len(thresholds))
            ]
            for mismatches in mismatch_patterns:
                chains.append(
                    Chain(
                        sum(chain_masks) - sum(chain_masks[i] for i in mismatches),
                        tuple(accumulate(chain_masks)),
                    )
                )
        return chains


def find_spanning_edges(
    fingerprints_df: DataFrame,
    ring: RingFilter,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Return edges (`node`, `neighbour`) spanning the connected components of distinct, matching `fingerprint`s.

    Candidate pairs are compared within tasks and never materialised as rows. Each task merges matches
    incrementally with union-find and emits at most one edge per input row.
    """
    key_masks = (
        np.array([chain.key_mask for chain in ring.chains], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keyed_df = fingerprints_df.select(
        "fingerprint",
        F.posexplode(typed_literal(key_masks, "array<bigint>")).alias("chain", "mask"),
    )
    keyed_df = keyed_df.withColumn(
        "key", F.xxhash64("chain", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )

    partition_count = F.ceil(F.col("count") / rows_per_partition)
    skewed_keys_df = (
        keyed_df.groupBy("key")
        .count()
        .filter(F.col("count") > rows_per_partition)
        .select("key", partition_count.alias("parts"))
    )
    num_salts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    other_salt = F.col("other_part")
    bucketed_df = (
        lookup(keyed_df, skewed_keys_df, "key", "left")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn(
            "meeting",
            F.xxhash64("key", F.least(salt, other_salt), F.greatest(salt, other_salt)),
        )
        .select("meeting", "chain", "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints_df.sparkSession), "meeting")
        .sortWithinPartitions("meeting", "fingerprint")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_bucket(batches):
            fingerprints = table["fingerprint"].to_numpy()
            roots = _find_bucket_components(
                ring,
                table["meeting"].to_numpy(),
                table["chain"].to_numpy(),
                fingerprints.view(np.uint64),
            )
            has_edge = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "node": fingerprints[has_edge],
                    "neighbour": fingerprints[roots][has_edge],
                }
            )

    return bucketed_df.mapInArrow(emit_edges, "node bigint, neighbour bigint")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket (the `meeting` column) is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = find_run_starts(table["meeting"].to_numpy())[-1]
        yield table.slice(0, last_bucket_start)
        buffered = table.slice(last_bucket_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_bucket_components(
    ring: RingFilter,
    bucket_ids: np.ndarray,
    chain_ids: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return each row's root: the lowest row index in its connected component within the bucket.

    The first pass compares each row with the next `LOOKAHEAD_ROWS` rows, which fully resolves small buckets
    and merges most of a near-duplicate cluster. Further edges within a bucket's largest component are
    redundant, so the second pass compares only the rows outside it against all others.
    """
    prefix_masks = np.array([chain.prefix_masks for chain in ring.chains], np.uint64).T
    thresholds = ring.budgets
    row_ids = np.arange(len(fingerprints))
    starts, ends = (
        np.searchsorted(bucket_ids, bucket_ids, side) for side in ("left", "right")
    )

    def filter_matches(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        for masks, threshold in zip(prefix_masks[::-1], thresholds[::-1]):
            candidates = np.flatnonzero(
                np.bitwise_count(diff_bits & masks[chain_ids[left]]) <= threshold
            )
            left = left[candidates]
            right = right[candidates]
            diff_bits = diff_bits[candidates]
        is_match = np.bitwise_count(diff_bits) <= ring.distance
        return left[is_match], right[is_match]

    def merge_matches(
        roots: np.ndarray, order: np.ndarray, positions: np.ndarray, max_offset: int
    ) -> np.ndarray:
        for offset in range(1, max_offset + 1):
            positions = positions[positions + offset < ends[positions]]
            if len(positions) == 0:
                break
            roots = _union_trees(
                roots, *filter_matches(order[positions], order[positions + offset])
            )
        return roots

    roots = merge_matches(row_ids.copy(), row_ids, row_ids, LOOKAHEAD_ROWS)
    size_order = np.lexsort((roots, np.bincount(roots)[roots], bucket_ids))
    outside_largest = roots[size_order] != roots[size_order[ends - 1]]
    return merge_matches(
        roots,
        size_order,
        row_ids[outside_largest & (ends - starts > LOOKAHEAD_ROWS + 1)],
        len(row_ids),
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each pair and apply full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
